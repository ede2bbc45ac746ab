"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iophase.session import run_folder


def _hook(edges: DataFrame, small: bool) -> DataFrame:
    """Link each node's larger (or its not larger) neighbours to its least neighbour."""
    both = edges if small else edges.unionByName(edges.select(
        F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = both.join(least, "a")
    if small:
        own = least.select(F.col("a"), F.col("least").alias("b"))
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
        out = own.unionByName(moved)
    else:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that edges (``a``, ``b``) lead to.

    Alternates large-star and small-star steps, which need few passes and never gather a
    node's neighbours; every pass is written to the session's shared folder. Nodes
    without an edge to another node are left out; null ends are ignored.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    current = edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b")).distinct()
    seen, step = None, 0
    while True:
        current = _hook(_hook(current, small=False), small=True)
        current.write.parquet(f"{folder}/{step}")
        current = spark.read.schema(current.schema).parquet(f"{folder}/{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"),
                                          "component").distinct())
