"""Gaps and overlaps between consecutive records of each raw trace file.

Files differ widely in size, and one may hold a large share of all lines, so
a window over whole files would put that file in one task. Lines are instead
windowed per (file, chunk of line numbers), which yields the gaps inside each
chunk together with the chunk's first start and last end; the gap across each
chunk boundary then comes from a window over that small per-chunk table. The
records are read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iophase.functions.time import idiv

DEFAULT_CHUNK_LINES = 1 << 20


def _gap_stats(gap, prefix: str = "") -> list:
    return [
        F.sum(F.when(gap > 0, 1).otherwise(0)).alias(f"{prefix}n_gaps"),
        F.sum(F.when(gap > 0, gap)).alias(f"{prefix}gap_us"),
        F.sum(F.when(gap < 0, 1).otherwise(0)).alias(f"{prefix}n_overlaps"),
        F.sum(F.when(gap < 0, -gap)).alias(f"{prefix}overlap_us"),
    ]


def contiguity_by_file(records: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per file: records, gaps and overlaps between consecutive records.

    ``records`` has ``file, line_no, start_us, end_us`` (kept lines only).
    """
    rows = records.select("file", "line_no", "start_us", "end_us",
                          idiv(F.col("line_no"), F.lit(chunk_lines)).alias("chunk"))
    in_chunk = Window.partitionBy("file", "chunk").orderBy("line_no")
    inner_gap = F.col("start_us") - F.lag("end_us").over(in_chunk)
    chunks = (rows.withColumn("gap", inner_gap).groupBy("file", "chunk")
              .agg(F.count(F.lit(1)).alias("n_records"), *_gap_stats(F.col("gap")),
                   F.min_by("start_us", "line_no").alias("first_start"),
                   F.max_by("end_us", "line_no").alias("last_end")))
    # The first record of a chunk follows the last record of the previous
    # non-empty chunk of the same file.
    edge = F.col("first_start") - F.lag("last_end").over(
        Window.partitionBy("file").orderBy("chunk"))
    edges = chunks.withColumn("edge", edge)
    edge_stats = {c.split("_", 1)[1]: c for c in
                  ["e_n_gaps", "e_gap_us", "e_n_overlaps", "e_overlap_us"]}
    totals = edges.groupBy("file").agg(
        F.sum("n_records").alias("n_records"),
        *[F.sum(c).alias(c) for c in ("n_gaps", "gap_us", "n_overlaps", "overlap_us")],
        *_gap_stats(F.col("edge"), "e_"))

    def both(name: str):
        return (F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(edge_stats[name]), F.lit(0))
                ).cast("long").alias(name)

    return totals.select("file", F.col("n_records").cast("long").alias("n_records"),
                         both("n_gaps"), both("gap_us"), both("n_overlaps"), both("overlap_us"))
