"""Removal of long repeated byte strings across a corpus, by suffix order.

Every string of ``length`` bytes holds an anchor: the one of its grams with the least
hash. Equal strings hold equal anchors, so texts are cut into pieces around their anchors
and pieces are brought together by anchor. Pieces equal in full need no more work. The
others, where a repeated passage begins or ends, are compared in suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iophase.llm.runs import NewKeys, SharedKeys
from iophase.llm.tokens import byte_values, chunks, mix, prefix_hashes, slices, texts_of
from iophase.session import run_folder

GRAM = 64
_BLOCK_BITS = 20
#: Anchors with more distinct pieces are compared string by string. None: as many as fit.
PIECES_PER_ANCHOR: int | None = None
_PIECES = "anchor bigint, content bigint, doc_id bigint, row bigint, low int, high int"
_FOUND = "anchor bigint, row bigint, doc_id bigint, low int, high int"


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(behind[:last], ahead[width - 1: width - 1 + last])


def cut_pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, text number, first and last start of each piece.

    A piece covers the neighbouring ``length``-byte strings that share an anchor.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    gram = min(GRAM, length // 3)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums, inverse = prefix_hashes(data, byte_values())
    hashed = lambda a, b: mix((sums[b] - sums[a]) * inverse[a])
    at = np.arange(len(data) - gram + 1)
    grams = hashed(at, at + gram)
    order = (grams & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    anchors = (_least_in_windows(order, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchors))
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + length <= ends[text]
    starts, anchors, text = starts[inside], anchors[inside], text[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    low = starts[new]
    high = starts[np.append(new[1:], True)] if len(starts) else low
    text, anchors = text[new], anchors[new]
    return (grams[anchors].view(np.int64), hashed(low, high + length).view(np.int64), text,
            low - begins[text], high - begins[text])


def earlier_and_later(data: np.ndarray, starts: np.ndarray,
                      length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the ``length`` bytes at each start also begin at an earlier, a later start.

    This is the longest-previous-factor array, cut off at ``length``, and its mirror
    image. Suffixes are ranked by their first 5, 10, 20, ... bytes and sorted by the first
    ``length``, ties by position. The nearest smaller position among the suffixes before
    and after one in that order is then its direct predecessor, so one comparison of
    neighbours tells whether an earlier match is long enough.

    ``data`` holds fewer than 2**20 bytes; ``starts`` ascend and end ``length`` before it.
    """
    n, shift = len(data), np.uint64(_BLOCK_BITS)
    at = np.arange(n, dtype=np.uint64)
    padded = np.append(data, np.zeros(5, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(5):
        key = key << np.uint64(8) | padded[k: k + n]
    rank, width = np.zeros(2 * n + length, np.uint64), 5

    def ranked(keys: np.ndarray) -> None:
        order = np.sort(keys << shift | at)
        new = np.ones(n, bool)
        new[1:] = order[1:] >> shift != order[:-1] >> shift
        rank[(order & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.int64)] = np.cumsum(new)

    ranked(key)
    while 2 * width <= length:
        ranked(rank[:n] << shift | rank[width: width + n])
        width *= 2
    order = np.sort((rank[starts] << shift | rank[starts + length - width]) << shift
                    | np.arange(len(starts), dtype=np.uint64))
    same = order[1:] >> shift == order[:-1] >> shift
    place = (order & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.int64)
    earlier, later = np.zeros((2, len(starts)), bool)
    earlier[place[1:]] = same
    later[place[:-1]] = same
    return earlier, later


def _pieces(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()
            at = 0
            for texts in chunks(texts_of(batch)):
                anchor, content, text, low, high = cut_pieces(texts, length)
                yield _batch(_PIECES, anchor, content, ids[at + text], rows[at + text], low, high)
                at += len(texts)
    return emit


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    kinds = [pa.int32() if k == "int" else pa.int64() for k in kinds]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _sort_out(keep_first: bool):
    """Of sorted pieces: repeats (anchor null), and one piece per content to compare.

    With ``keep_first`` the first of equal pieces is no repeat.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, heads, unlike = NewKeys(5), NewKeys(2), SharedKeys(1)
        repeated = NewKeys(2, repeats=True) if keep_first else SharedKeys(2)
        for batch in batches:
            rows = np.array([c.to_numpy() for c in batch.columns], np.int64)
            if keep_first:
                rows = once(rows)
            _, _, ids, keys, low, high = repeated(rows)
            found = _batch(_FOUND, keys, keys, ids, low, high)
            yield found.set_column(0, "anchor", pa.nulls(len(keys), pa.int64()))
            anchor, _, ids, keys, low, high = unlike(heads(rows))
            yield _batch(_FOUND, anchor, keys, ids, low, high)
    return emit


def _cut_out(length: int):
    """The bytes of each wanted piece; for crowded anchors a hash of each string in it."""
    schema = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int64()),
                        ("low", pa.int32()), ("piece", pa.binary())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, row in zip(texts_of(batch), batch.select(["row", "wanted"]).to_pylist(),
                                 strict=True):
                crowded = any(w["crowded"] for w in row["wanted"])
                if crowded:
                    data = np.frombuffer(text, np.uint8)
                    sums, inverse = prefix_hashes(data, byte_values())
                for w in row["wanted"]:
                    low, high = w["low"], w["high"]
                    if w["crowded"]:
                        at = np.arange(low, high + 1)
                        names = mix((sums[at + length] - sums[at]) * inverse[at]).view(np.int64)
                        out += [(name, w["doc_id"], row["row"], s, None)
                                for s, name in zip(at.tolist(), names.tolist(), strict=True)]
                    else:
                        out.append((w["anchor"], w["doc_id"], row["row"], low,
                                    text[low: high + length]))
                if len(out) > 20_000:
                    yield pa.record_batch(list(map(list, zip(*out, strict=True))), schema)
                    out = []
            if out:
                yield pa.record_batch(list(map(list, zip(*out, strict=True))), schema)
    return emit


def _match(length: int, keep_first: bool):
    """Repeated strings among rows sorted by bucket, doc_id, row and low.

    Equal strings have one anchor, hence one bucket. Whole buckets fill a block of text.
    """
    schema = "row bigint, low int, high int"

    def block(pieces: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(p[-1] for p in pieces), np.uint8)
        sizes = np.array([len(p[-1]) for p in pieces])
        count = sizes - length + 1
        begins = np.cumsum(sizes) - sizes
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        starts = np.repeat(begins, count) + inner
        earlier, later = earlier_and_later(data, starts, length)
        flags = earlier if keep_first else earlier | later
        piece = np.repeat(np.arange(len(pieces)), count)
        edge = np.zeros(len(flags), bool)
        edge[np.cumsum(count) - count] = True
        first = flags & (edge | ~np.append(False, flags[:-1]))
        last = flags & (np.append(edge[1:], True) | ~np.append(flags[1:], False))
        a, b = np.flatnonzero(first), np.flatnonzero(last)
        rows = np.array([p[2] for p in pieces])[piece[a]]
        lows = np.array([p[3] for p in pieces])[piece[a]]
        return _batch(schema, rows, lows + inner[a], lows + inner[b])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = NewKeys(1, repeats=True) if keep_first else SharedKeys(1)
        held: list[tuple] = []
        bucket: list[tuple] = []
        total = 0
        for batch in batches:
            alone = np.asarray(batch.column("piece").is_null())
            strings = np.array([batch.column(c).to_numpy()[alone]
                                for c in ("bucket", "row", "low")], np.int64)
            _, rows, low = single(strings)
            yield _batch(schema, rows, low, low)
            pieces = batch.filter(pa.array(~alone))
            for piece in zip(*(c.to_pylist() for c in pieces.columns), strict=True):
                if bucket and bucket[-1][0] != piece[0]:
                    size = sum(len(p[-1]) for p in bucket)
                    if total + size >= 1 << _BLOCK_BITS:
                        yield block(held)
                        held, total = [], 0
                    held += bucket
                    total += size
                    bucket = []
                bucket.append(piece)
        for pieces in (held, bucket):
            if pieces:
                yield block(pieces)
    return emit


def _whole_words(text: bytes, low: int, high: int) -> int:
    """Words that lie in a span from end to end."""
    within = lambda k: 0 < k < len(text) and text[k - 1: k + 1].split() == [text[k - 1: k + 1]]
    return len(text[low:high].split()) - within(low) - within(high)


def _long_enough(spans: list[dict], text: bytes, found: int, length: int,
                 words: int) -> list[dict]:
    """Runs of neighbouring ``found``-byte strings with ``length`` bytes or ``words`` words."""
    runs: list[dict] = []
    for s in sorted(spans, key=lambda s: s["low"]):
        if runs and s["low"] <= runs[-1]["high"] + 1:
            runs[-1]["high"] = max(runs[-1]["high"], s["high"])
        else:
            runs.append({"low": s["low"], "high": s["high"]})
    return [s for s in runs if s["high"] + found - s["low"] >= length
            or _whole_words(text, s["low"], s["high"] + found) >= words]


def _without(spans: list[dict], text: bytes, length: int) -> tuple[list[tuple], list[bytes]]:
    """Removed byte spans, merged, and what lies between them."""
    merged: list[list[int]] = []
    for s in sorted((s["low"], s["high"] + length) for s in spans):
        if merged and s[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], s[1])
        else:
            merged.append(list(s))
    edges = [0, *(e for s in merged for e in s), len(text)]
    return merged, [text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True,
                   words: int | None = None) -> DataFrame:
    """Take every byte out that a ``length``-byte string covers which occurs elsewhere too.

    Strings lie within one text, and are judged on the texts as given; the other place may
    be in the same text and may overlap. With ``keep_first`` the first occurrence, by
    ``doc_id`` and place, stays, up to where a later one overlaps it; rows equal in
    ``doc_id`` and ``text`` then count as one.

    Returns all columns of ``docs``, with ``text`` cut (a character cut in half goes as a
    whole; null stays null), and ``kept`` (the remaining bytes), ``n_bytes`` and ``spans``
    (the removed ``low`` to ``high``, exclusive, in bytes). Input columns of these names
    are replaced. Null ids come first. ``length`` is at least 64.

    With ``words``, repeated passages of so many whole words go too, however short the words
    are. Strings of the least length that these can have are then looked for, and runs of
    them are kept that have neither ``length`` bytes nor ``words`` words.

    Documents are read three times. Pieces are shuffled by anchor as hashes; texts only of
    pieces that share an anchor but differ, in blocks of at most 1 MB. An anchor with more
    pieces than a block holds is compared by hashes of single strings instead.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    if words is not None and 2 * words - 1 < GRAM:
        raise ValueError(f"words must be at least {GRAM // 2 + 1}")
    wanted_length = length
    length = length if words is None else min(length, 2 * words - 1)
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-text")
    added = ("kept", "n_bytes", "spans", "_row", "_wanted")
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    row = F.xxhash64(F.col("doc_id").cast("bigint"), "text")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc_id"),
                        row.alias("row"), "text")

    found = (texts.mapInArrow(_pieces(length), _PIECES).repartition("anchor")
             .sortWithinPartitions("anchor", "content", "doc_id", "row", "low")
             .mapInArrow(_sort_out(keep_first), _FOUND))
    found.write.parquet(f"{folder}/pieces")
    found = spark.read.schema(_FOUND).parquet(f"{folder}/pieces")
    unlike = found.where("anchor is not null")
    most = PIECES_PER_ANCHOR or (1 << _BLOCK_BITS) // (2 * length)
    crowded = (unlike.groupBy("anchor").count()
               .where(F.col("count") > most)
               .select("anchor", F.lit(True).alias("crowded")))
    wanted = (unlike.join(crowded, "anchor", "left").groupBy("row").agg(F.collect_list(F.struct(
        "anchor", "doc_id", "low", "high", F.coalesce("crowded", F.lit(False)).alias("crowded")))
        .alias("wanted")))
    matched = (texts.select("row", "text").join(wanted, "row")
               .mapInArrow(_cut_out(length),
                           "bucket bigint, doc_id bigint, row bigint, low int, piece binary")
               .repartition("bucket").sortWithinPartitions("bucket", "doc_id", "row", "low")
               .mapInArrow(_match(length, keep_first), "row bigint, low int, high int"))
    matched.write.parquet(f"{folder}/matched")
    matched = spark.read.schema("row bigint, low int, high int").parquet(f"{folder}/matched")
    repeats = (found.where("anchor is null").select("row", "low", "high").unionByName(matched)
               .groupBy(F.col("row").alias("_row"))
               .agg(F.collect_set(F.struct("low", "high")).alias("_wanted")))

    @F.arrow_udf("text string, kept binary, spans array<struct<low: int, high: int>>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span = pa.struct([("low", pa.int32()), ("high", pa.int32())])
        kind = pa.struct([("text", pa.string()), ("kept", pa.binary()), ("spans", pa.list_(span))])
        for column, wanted in (pair for column, wanted in batches
                               for pair in zip(slices([column]), slices([wanted]), strict=True)):
            out = []
            for text, spans in zip(column.cast(pa.binary()).to_pylist(), wanted.to_pylist(),
                                   strict=True):
                if length < wanted_length:
                    spans = _long_enough(spans or [], text or b"", length, wanted_length, words)
                merged, parts = _without(spans or [], text or b"", length)
                out.append({"text": None if text is None else "".join(
                    p.decode("utf-8", "ignore") for p in parts), "kept": b"".join(parts),
                    "spans": [{"low": a, "high": b} for a, b in merged]})
            yield pa.array(out, kind)

    size = F.octet_length(F.coalesce("text", F.lit("")))
    cut_up = (docs.select(*rest, row.alias("_row")).join(repeats, "_row", "left")
              .select(*rest, size.cast("bigint").alias("n_bytes"),
                      cut("text", "_wanted").alias("_cut")))
    names = [F.col("_cut.text") if c == "text" else F.col(f"`{c}`")
             for c in docs.columns if c not in added]
    return cut_up.select(*names, "_cut.kept", "n_bytes", "_cut.spans")
