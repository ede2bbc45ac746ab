"""Top-k with explicit, total tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered 1..k in a ``rank`` column.

    The limit is applied before numbering, so Spark plans a per-partition
    top-k (``TakeOrderedAndProject``) and the numbering window sees k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first k rows of every group, numbered 1..k.

    Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so a hot
    group sends at most k rows per task rather than all of its rows.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))
