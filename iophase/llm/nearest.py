"""Exact search for the rows with the highest inner products.

Every query is scored against every candidate, in blocks. No list of scores is kept:
counts of scores by range, added up over all blocks, tell in which range the k-th highest
score of each query lies. That range is divided again until it holds a single value. A last
pass then picks the rows at or above that value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iophase.session import run_folder

#: Vectors in a block of candidates or queries.
CANDIDATES_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 1024
#: Each pass divides a range of scores into ``2**RANGE_BITS`` parts.
RANGE_BITS = 12
#: Integers up to here are exact in floating point.
_EXACT = 2**53
#: Stands for a missing id, and for the score of a row with itself.
_NONE = -(2**63)

_PACKED = "rows bigint, most double, ids array<bigint>, numbers array<bigint>, low array<bigint>, vectors binary"


def quantized(vector: str, scale: int = 256):
    """Components as integers: the floor of ``scale`` times each, as doubles.

    Null for a vector that is null or holds a null, infinite or undefined component.
    """
    column = F.col(vector).cast("array<double>")
    fine = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(fine, F.transform(column, lambda x: F.floor(x * scale)))


def _pack(per_block: int) -> Callable:
    """Rows of ``id``, ``number``, ``low`` and ``vector`` as blocks; short vectors end in zeros.

    ``most`` is the greatest Euclidean length of a vector in the block.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, per_block):
                part = batch.slice(at, per_block)
                vectors = part.column("vector")
                sizes = vectors.value_lengths().to_numpy()
                matrix = np.zeros((len(sizes), max(1, sizes.max())), np.int64)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
                most = np.sqrt((matrix.astype(float) ** 2).sum(axis=1).max())
                kind = next(t for t in (np.int16, np.int32, np.int64)
                            if most < np.iinfo(t).max or t is np.int64)
                lists = [pa.array([part.column(c).to_pylist()], pa.list_(pa.int64()))
                         for c in ("id", "number", "low")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.num_rows]), pa.array([most]), *lists,
                     pa.array([matrix.astype(kind).tobytes()], pa.binary())],
                    names=["rows", "most", "ids", "numbers", "low", "vectors"])

    return pack


def _matrix(rows: int, most: float, vectors: bytes) -> np.ndarray:
    kind = np.int16 if most < 2**15 - 1 else np.int32 if most < 2**31 - 1 else np.int64
    return np.frombuffer(vectors, kind).reshape(rows, -1)


def _ids(ids: list[int | None]) -> np.ndarray:
    return np.array([_NONE if i is None else i for i in ids])


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Query numbers, their lower limits, candidate ids and the scores of all pairs.

    A candidate with the id of the query gets the least possible score.
    """
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            queries = _matrix(row["q_rows"], row["q_most"], row["q_vectors"])
            candidates = _matrix(row["rows"], row["most"], row["vectors"])
            size = min(queries.shape[1], candidates.shape[1])
            kind = float if row["q_most"] * row["most"] < _EXACT else np.int64
            scores = (queries[:, :size].astype(kind) @ candidates[:, :size].T.astype(kind)
                      ).astype(np.int64)
            ids = _ids(row["ids"])
            scores[_ids(row["q_ids"])[:, None] == ids] = _NONE
            yield np.array(row["q_numbers"]), np.array(row["q_low"]), ids, scores


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score in each row, or the least possible one."""
    if scores.shape[1] <= k:
        return np.full(len(scores), _NONE)
    return np.partition(scores, -k, axis=1)[:, -k]


def _count(k: int, width: int, parts: int) -> Callable:
    """Counts of scores by range, ``width`` wide, from each query's lower limit on.

    Ranges below the block's own k-th highest score are left out, as the k-th highest of all
    blocks is not lower. Range ``parts`` holds all higher scores.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, low, _, scores in _scored(batches):
            least = np.maximum(_highest(scores, k), low)
            least = low + (least - low) // width * width
            at, candidate = np.nonzero((scores >= least[:, None]) & (scores != _NONE))
            part = np.minimum((scores[at, candidate] - low[at]) // width, parts)
            keys, n = np.unique(at * (parts + 1) + part, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[keys // (parts + 1)]), pa.array(keys % (parts + 1)), pa.array(n)],
                names=["number", "part", "n"])

    return count


def _pick(k: int) -> Callable:
    """Rows from each query's limit up; of those equal to a block's k-th, the least ids."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, low, ids, scores in _scored(batches):
            least = np.maximum(_highest(scores, k), low)
            at, candidate = np.nonzero((scores >= least[:, None]) & (scores != _NONE))
            found = scores[at, candidate]
            order = np.lexsort((ids[candidate], -found, at))
            at, candidate, found = at[order], candidate[order], found[order]
            place = np.arange(len(at)) - np.searchsorted(at, at)
            first = place < k
            names = ids[candidate[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[at[first]]), pa.array(names, mask=names == _NONE),
                 pa.array(found[first])], names=["number", "id", "score"])

    return pick


def top_matches(queries: DataFrame, candidates: DataFrame, k: int, id: str = "vec_id",
                vector: str = "vector") -> DataFrame:
    """The ``k`` candidates with the highest inner product with each query.

    Vectors are arrays of integers. Returns ``query_id``, ``rank`` (from 1), ``id`` and
    ``score``, by falling score, then rising id; fewer rows if there are fewer candidates.
    Candidates with the query's own id are left out. Rows without a vector take no part; a
    short vector counts as if it ended in zeros. Queries that share an id are answered
    each. Products beyond 64 bits wrap.

    All pairs of a block of queries and a block of candidates are scored once per pass, and
    each block puts out at most ``k`` rows per query. Blocks, and the limits that each pass
    finds, are stored in the session's shared folder.
    """
    spark = queries.sparkSession
    folder = run_folder(spark, "top-matches")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def rows(df: DataFrame, number, low) -> DataFrame:
        return df.where(F.col(vector).isNotNull()).select(
            F.col(id).cast("bigint").alias("id"), number.alias("number"), low.alias("low"),
            F.col(vector).cast("array<bigint>").alias("vector"))

    none = F.lit(None).cast("bigint")
    blocks = stored(rows(candidates, none, none).mapInArrow(_pack(CANDIDATES_PER_BLOCK), _PACKED),
                    "candidates").drop("numbers", "low")
    asked = stored(rows(queries, F.monotonically_increasing_id(), none).drop("low"), "queries")
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def paired(limits: DataFrame) -> DataFrame:
        """Blocks of queries, with their limits, beside every block of candidates."""
        packed = (asked.join(limits, "number").repartition(query_blocks)
                  .mapInArrow(_pack(2 * QUERIES_PER_BLOCK), _PACKED))
        return blocks.crossJoin(packed.select([F.col(c).alias(f"q_{c}") for c in packed.columns]))

    squares = F.aggregate(F.transform("vector", lambda x: x.cast("double") * x),
                          F.lit(0.0), lambda a, b: a + b)
    longest = asked.agg(F.max(F.sqrt(squares))).first()[0], blocks.agg(F.max("most")).first()[0]
    bound = min(2**62, int((longest[0] or 0) * (longest[1] or 0)) + 1)
    bits = (2 * bound).bit_length()
    limits = asked.select("number", F.lit(-bound).cast("bigint").alias("low"))
    while bits:
        width = 1 << max(0, bits - RANGE_BITS)
        counted = (paired(limits).mapInArrow(_count(k, width, (1 << bits) // width),
                                             "number bigint, part bigint, n bigint")
                   .groupBy("number", "part").agg(F.sum("n").alias("n")))
        above = Window.partitionBy("number").orderBy(F.desc("part"))
        reached = (counted.withColumn("n", F.sum("n").over(above)).where(F.col("n") >= k)
                   .groupBy("number").agg(F.max("part").alias("part")))
        limits = stored(limits.join(reached, "number", "left").select(
            "number", (F.col("low") + F.coalesce("part", F.lit(0)) * width).alias("low")),
            f"limits-{bits}")
        bits = max(0, bits - RANGE_BITS)

    found = paired(limits).mapInArrow(_pick(k), "number bigint, id bigint, score bigint")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("number", F.col("id").alias("query_id")), "number").select(
        "query_id", "rank", F.col("id").alias(id), "score")
