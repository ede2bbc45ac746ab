"""Best-fit packing of documents into fixed-length training sequences."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iophase.llm.near_texts import near_clusters

#: Characters of text in a group, where near copies are looked for.
CHARS_PER_GROUP = 1 << 25
_PLACED = ("doc_id bigint, part int, part_start bigint, length bigint, "
           "bin_id bigint, bin_start bigint")


def best_fit(lengths: Sequence[int], sources: Sequence, clusters: Sequence,
             capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item; items are placed in the order given.

    Open bins are ordered by the room left. The search starts at the tightest bin that
    holds the item and goes on to the next wider one until a bin has neither the item's
    source nor its cluster. Both are bitmaps on the bin; a null source or cluster
    conflicts with nothing.
    """
    bit: dict = {}
    flag = lambda kind, v: 0 if pd.isna(v) else 1 << bit.setdefault((kind, v), len(bit))
    room: list[tuple[int, int]] = []
    held: list[int] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        mask = flag("source", source) | flag("cluster", cluster)
        at = bisect_left(room, (length, -1))
        while at < len(room) and held[room[at][1]] & mask:
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(held)
            held.append(0)
        held[number] |= mask
        placed.append((number, capacity - left))
        if left > length:
            insort(room, (left - length, number))
    return placed


def pack_documents(docs: DataFrame, length: Column, capacity: int,
                   source: str | Column = "source", cluster: Column | None = None,
                   rows_per_group: int = 8192, text: Column | None = None) -> DataFrame:
    """Place every document into bins of ``capacity``; one row per placed part.

    Returns ``doc_id``, ``part``, ``part_start`` (where the part begins in its document),
    ``length``, ``bin_id`` and ``bin_start`` (where it begins in its bin). A document
    longer than a bin is cut into full bins and a remainder. Documents of one source, or
    of one ``cluster`` of copies, never share a bin; null sources and clusters may.
    Documents of null or zero length get one part of length 0. Repeated rows are placed
    once each. Other columns are not returned.

    Bins are filled within groups of about ``rows_per_group`` documents dealt by hash, so
    a large source or cluster spreads over all groups and memory stays bounded. Given
    ``text``, clusters are found there instead: texts linked by 80% common 5-word shingles.
    Documents of different groups share no bin, so their texts need no comparison.
    """
    cluster = F.lit(None) if cluster is None else cluster
    size = F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("bigint")
    items = docs.select(F.col("doc_id").cast("string").alias("doc_id"), size.alias("_n"),
                        (F.col(source) if isinstance(source, str) else source)
                        .cast("string").alias("_source"),
                        cluster.cast("string").alias("_cluster"),
                        *([] if text is None else [text.cast("binary").alias("_text")]))
    chars = F.lit(0) if text is None else F.coalesce(F.sum(F.char_length(text)), F.lit(0))
    rows, chars = docs.agg(F.count("*"), chars).first()
    n_groups = max(1, math.ceil(rows / rows_per_group), math.ceil(chars / CHARS_PER_GROUP))
    items = items.withColumn("_group", F.pmod(
        F.xxhash64("doc_id", "_n", "_cluster"), F.lit(n_groups)))

    by_text = text is not None

    def pack(key: tuple[Any, ...], group: pd.DataFrame) -> pd.DataFrame:
        parts = []
        copies = (near_clusters(t or b"" for t in group["_text"]) if by_text
                  else group["_cluster"])
        for doc_id, n, src, copy in zip(group["doc_id"], group["_n"], group["_source"],
                                        copies, strict=True):
            number = None if pd.isna(doc_id) else int(doc_id)
            parts += [(min(capacity, n - s), number, k, s, src, copy)
                      for k, s in enumerate(range(0, n, capacity) or [0])]
        parts.sort(key=lambda p: (-p[0], p[1] is None, p[1] or 0, p[2]))
        lengths, ids, numbers, starts, srcs, copies = zip(*parts, strict=True)
        bins = best_fit(lengths, srcs, copies, capacity)
        return pd.DataFrame({
            "doc_id": pd.array(ids, dtype="Int64"), "part": numbers, "part_start": starts,
            "length": lengths, "bin_id": [(int(key[0]) << 32) + b for b, _ in bins],
            "bin_start": [s for _, s in bins]})

    return items.groupBy("_group").applyInPandas(pack, _PLACED)
