"""Similarity join of documents on word shingles, by parity sketches.

A document's sketch is a long string of bits in which each shingle flips one bit, so two
sketches never differ in more bits than there are shingles that only one document has.
Within a band of set sizes that number is bounded for similar documents. The sketch is cut
into more segments than that, so some segments of similar documents are equal: they are the
join's keys. Each document may leave out all but one of the segments that must be equal; it
leaves out those that most documents share, such as segments that lie within a common
passage. Of pairs found that way, those whose whole sketches differ in too many bits are left
out within the join. The others are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iophase.llm.components import components
from iophase.llm.runs import NewKeys, SharedKeys
from iophase.llm.tokens import chunks, mix, shingle_sets, texts_of
from iophase.session import run_folder

MEMBERS_PER_TASK = 1000
#: Segments beyond those that may differ, as a share of these. More of them cost more rows
#: and leave fewer documents that share a segment without being similar.
MORE_SEGMENTS = 1 / 3
#: 64-bit words of the sketch that whole pairs are compared by. It tells sets of up to about
#: 2,000 shingles apart; larger ones are more often left to the comparison of full sets.
SKETCH_WORDS = 32
_KEYS = "key bigint, value bigint, n int, row bigint"
#: Bits that join keys leave at 0, as shuffled rows take most of the join's disk. Different
#: segments with the same key cost comparisons, not results.
_CUT = np.uint64(16)
_BITS = [f"bits{i}" for i in range(SKETCH_WORDS)]
_SEED = np.uint64(0xD6E8FEB86659FD93)


def similar(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a shingle set, the same for equal sets."""
    return int(mix(shingles * _SEED).sum(dtype=np.uint64).astype(np.int64))


def _bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The size bands that a set of ``size`` is compared in, and the segments that may differ.

    Band t holds the sizes from r**(2t) to r**(2t+2), with r = 100 / percent, and the larger
    partners of those sets. Bands in which only equal sets are similar are left out.
    """
    ratio = 2 * math.log(100 / percent)
    for band in sorted({math.floor(math.log(n) / ratio) for n in (size, size * percent / 100)}):
        apart = math.floor((100 / percent - 1) * math.exp(ratio * (band + 1)) + 1e-6)
        if apart:
            yield band, apart


def sketch_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys, the segments of the parity sketch, and how many of them can be spared.

    The bits of a segment are named by the XOR of the hashes of those that are set. Of
    ``alike`` segments that must be equal, all but one can be spared: first those without a
    shingle, then any others, as long as all documents spare them in the same order. The
    second array holds twice the number left to spare, plus a bit that tells the bands of a
    document apart.
    """
    bits = mix(shingles * _SEED)
    keys, spares = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band, apart in _bands(len(shingles), percent):
        count = apart + 4 + int(apart * MORE_SEGMENTS)
        alike = count - min(apart, math.floor((100 / percent - 1) * len(shingles) + 1e-6))
        names = mix(np.arange(count, dtype=np.uint64) + np.uint64((band + 2) << 32))
        # Shingles are sorted, so those of one segment lie side by side.
        segment = (((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(segment, prepend=-1))
        held = segment[starts]
        found = mix(np.bitwise_xor.reduceat(bits, starts) ^ names[held])
        spare = alike - 1 - (count - len(held))
        if spare < 0:
            found = np.append(found, mix(np.delete(names, held)[alike - 1:]))
        keys.append(found >> _CUT << _CUT)
        spares.append(np.full(len(found), 2 * max(spare, 0) + band % 2))
    return np.concatenate(keys), np.concatenate(spares)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """``SKETCH_WORDS`` integers in whose bits each shingle flips one."""
    size = 64 * SKETCH_WORDS
    flips = np.bincount((mix(shingles ^ _SEED) % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.int64)


def _sketches(words: int):
    """Rows (set, n, bits0, bits1, ...) from rows (set, text); n is the set's size."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[len(shingles), *parity_sketch(shingles)] for texts in chunks(texts_of(batch))
                     for shingles in shingle_sets(texts, words)]
            bits = np.array(found, np.int64).reshape(-1, 1 + SKETCH_WORDS)
            yield pa.record_batch([batch.column("set"), *map(pa.array, bits.T.copy())],
                                  ["set", "n", *_BITS])
    return emit


def may_be_similar(percent: int) -> Column:
    """Whether rows ``x`` and ``y`` have sizes and sketches that similar sets can have."""
    apart = reduce(add, (F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in _BITS))
    return ((F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
            & (apart * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)))


def _keys(words: int, percent: int):
    """Rows (segment, set, -1 - spare, 0), and (set, doc_id, size, row) once per document."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            ids, at = batch.column("doc_id").to_pylist(), 0
            own = batch.column("row").to_pylist()
            for texts in chunks(texts_of(batch)):
                parts = []
                for shingles in shingle_sets(texts, words):
                    name, size = set_id(shingles), len(shingles)
                    parts.append(([name], [ids[at]], [size], [own[at]]))
                    at += 1
                    if size and name not in sent:
                        found, spare = sketch_keys(shingles, percent)
                        parts.append((found.view(np.int64), np.full(len(found), name),
                                      -1 - spare, np.zeros(len(found), np.int64)))
                        if len(sent) < 1_000_000:
                            sent.add(name)
                yield _rows(*map(np.concatenate, zip(*parts, strict=True)))
    return emit


def _rows(key: np.ndarray, value: np.ndarray, n: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(key, pa.int64()), pa.array(value, pa.int64()),
                            pa.array(n, pa.int32()), pa.array(row, pa.int64())],
                           ["key", "value", "n", "row"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and value: documents, and segments of two or more sets.

    Holds one row between batches, however many sets share a segment.
    """
    new, shared = NewKeys(2), SharedKeys(1)
    for batch in batches:
        rows = np.array([batch.column(c).to_numpy() for c in batch.schema.names], np.int64)
        yield _rows(*rows[:, rows[2] >= 0])
        yield _rows(*shared(new(rows[:, rows[2] < 0])))


def _verify(words: int, percent: int):
    """Of rows sorted by pivot, each pivot's own text first: the pairs that are similar."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, base = None, np.zeros(0, np.uint64)
        for batch in batches:
            pivots, sets = batch.column("pivot").to_pylist(), batch.column("set").to_pylist()
            links, at = [], 0
            for texts in chunks(texts_of(batch)):
                for shingles in shingle_sets(texts, words):
                    a, b = pivots[at], sets[at]
                    at += 1
                    if a == b:
                        pivot, base = a, shingles
                    elif a == pivot:
                        both = np.concatenate([base, shingles])
                        both.sort()
                        common = int((both[1:] == both[:-1]).sum())
                        if similar(common, len(base), len(shingles), percent):
                            links.append((a, b))
            yield pa.record_batch([pa.array([x[k] for x in links], pa.int64())
                                   for k in (0, 1)], ["a", "b"])
    return emit


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``pivot``, ``set``) whose ``texts`` (``set``, ``text``) are similar.

    Each pivot's partners are compared in streams of about ``MEMBERS_PER_TASK``, so that
    a pivot with very many partners spreads over tasks.
    """
    streams = pairs.groupBy("pivot").agg(
        F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("_streams"))
    dealt = pairs.join(streams, "pivot").select(
        "pivot", "set", F.pmod(F.xxhash64("set"), "_streams").alias("_stream"))
    own = streams.select("pivot", F.col("pivot").alias("set"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("_streams") - 1)).alias("_stream"))
    return (dealt.unionByName(own).join(texts, "set")
            .repartition("pivot", "_stream")
            .sortWithinPartitions("pivot", "_stream", F.col("set") != F.col("pivot"))
            .select("pivot", "set", "text")
            .mapInArrow(_verify(words, percent), "a bigint, b bigint"))


def telling(shared: DataFrame) -> DataFrame:
    """``shared`` segments without those that each set can spare, the most crowded first.

    Adds ``weight``, which is largest for sets in the middle of a large group of near copies.
    """
    crowds = shared.groupBy("key").agg(F.count("*").alias("crowd"))
    own = Window.partitionBy("set", "spare")
    return (shared.join(crowds, "key")
            .withColumn("_place", F.row_number().over(own.orderBy(F.desc("crowd"), "key")))
            .withColumn("weight", F.sum("crowd").over(own))
            .where(F.col("_place") > F.floor(F.col("spare") / 2))
            .select("key", "set", "weight"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Compares the sets of ``words``-word shingles of whole texts; words are lower-cased
    (A-Z) and separated by white space. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the least ``doc_id`` reachable over links. A text with fewer words
    than a shingle is one shingle; null texts and texts without words are linked with
    nothing. Null ids count as the least; rows that share an id, or have none, are still
    compared by their own texts. Repeated rows are returned as often as given, other columns
    not at all.

    Documents with equal sets are one node. Each node is first compared with the central
    node it shares most segments with; only nodes of one segment that are not connected
    by then are compared among each other. No pair within a connected group is listed.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "similar-groups")
    least = -(2**63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(least)).alias("doc_id"),
                       "text", F.xxhash64("doc_id", "text").alias("row"))
    found = (rows.mapInArrow(_keys(words, percent), _KEYS).repartition("key")
             .sortWithinPartitions("key", "value").mapInArrow(_shared, _KEYS))
    found.write.parquet(f"{folder}/found")
    found = spark.read.schema(_KEYS).parquet(f"{folder}/found")
    members = found.where("n >= 0").select(F.col("key").alias("set"),
                                           F.col("value").alias("doc_id"), "n", "row")
    shared = telling(found.where("n < 0").select(
        "key", F.col("value").alias("set"), (-1 - F.col("n")).alias("spare")))
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.schema(shared.schema).parquet(f"{folder}/shared")
    near = shared.select("set").distinct()
    first = members.groupBy("set").agg(F.min("row").alias("row")).join(near, "set")
    # Written, as three steps read them: else each would shuffle the texts of all documents.
    rows.join(first, "row").select("set", "text").write.parquet(f"{folder}/texts")
    texts = spark.read.schema("set bigint, text string").parquet(f"{folder}/texts")

    pivots = shared.groupBy("key").agg(
        F.max(F.struct("weight", "set"))["set"].alias("pivot"))
    tried = (shared.join(pivots, "key").where("set != pivot").groupBy("set", "pivot").count()
             .groupBy("set").agg(F.max_by("pivot", "count").alias("pivot")))
    verified(tried, texts, words, percent).write.parquet(f"{folder}/links/round=0")
    links = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/links/round=0")
    groups = components(links)

    placed = (shared.join(groups, shared["set"] == groups["node"], "left")
              .select("key", "set", F.coalesce("component", "set").alias("component")))
    split = (placed.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b"))
             .where("_a != _b").select("key"))
    placed.join(split, "key").write.parquet(f"{folder}/undecided")
    undecided = spark.read.schema(placed.schema).parquet(f"{folder}/undecided")
    sketches = (texts.join(undecided.select("set").distinct(), "set")
                .mapInArrow(_sketches(words), ", ".join(f"{c} bigint" for c in ["set", "n", *_BITS]))
                .dropDuplicates(["set"]))
    undecided.join(sketches, "set").write.parquet(f"{folder}/sketched")
    sketched = spark.read.parquet(f"{folder}/sketched")
    pairs = (sketched.alias("x").join(sketched.alias("y"), "key")
             .where("x.component < y.component").where(may_be_similar(percent))
             .select(F.col("x.set").alias("pivot"), F.col("y.set").alias("set")).distinct())
    verified(pairs, texts, words, percent).write.parquet(f"{folder}/links/round=1")
    links = spark.read.schema("a bigint, b bigint").parquet(
        f"{folder}/links/round=0", f"{folder}/links/round=1")
    groups = components(links)

    named = members.join(groups, members["set"] == groups["node"], "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "set")).alias("component"))
    names = named.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("_least"))
    return (named.join(names, "component", "left")
            .select(F.nullif("doc_id", F.lit(least)).alias("doc_id"), "n_shingles",
                    F.nullif(F.coalesce("_least", "doc_id"), F.lit(least)).alias("component_id")))
