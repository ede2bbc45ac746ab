"""Time covered by many overlapping phases.

A job that is active all year appears in a large share of all phases, so no key is merged
in one task. Intervals are grouped by key and by the stretch of time in which they start;
small tables with one row per key and stretch join the results at the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iophase.functions import MICROS_PER_DAY, idiv, is_busy
from iophase.operators.phases import busy, idle

#: Intervals of one key that start in the same ten minutes are merged in one task.
STRETCH_US = 600_000_000


def covering(phases: DataFrame) -> DataFrame:
    """Phases that cover any time, with ``end_us`` derived from their duration."""
    return (phases.where("duration_us > 0")
            .withColumn("end_us", F.col("start_us") + F.col("duration_us")))


def merged_periods(intervals: DataFrame, key: str, stretch_us: int = STRETCH_US) -> DataFrame:
    """``key, start_us, end_us``: the longest stretches of time covered without a break.

    ``intervals`` has ``key``, ``start_us`` and a later ``end_us``, which is not covered
    itself. Intervals of a key that overlap or touch form one period. Rows without a key
    are left out.
    """
    keys = [key, "_stretch"]
    rows = intervals.select(key, "start_us", "end_us",
                            idiv(F.col("start_us"), stretch_us).alias("_stretch"))
    every = Window.partitionBy(key)
    in_order = every.orderBy("_stretch")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # How far intervals that start in earlier stretches reach, and any interval at all.
    reach = (rows.groupBy(*keys).agg(F.max("end_us").alias("_reach"))
             .select(*keys, F.max("_reach").over(earlier).alias("_carried"),
                     F.max("_reach").over(every).alias("_end")))
    within = Window.partitionBy(*keys).orderBy("start_us")
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.join(reach, keys)
              .withColumn("_covered", F.greatest("_carried", F.max("end_us").over(before)))
              .where("_covered is null or start_us > _covered")
              .withColumn("_own", F.lead("_covered").over(within)))
    # A period ends where time is covered up to when the next one starts.
    following = (starts.groupBy(*keys).agg(F.min_by("_covered", "start_us").alias("_first"))
                 .select(*keys, F.lead("_first").over(in_order).alias("_next")))
    return starts.join(following, keys).select(
        key, "start_us", F.coalesce("_own", "_next", "_end").alias("end_us"))


def job_access_periods(phases: DataFrame) -> DataFrame:
    """``job_id, start_us, end_us``: when each job did I/O without a break."""
    rows = covering(busy(phases)).select(F.explode(F.array_distinct("jobs")).alias("job_id"),
                                         "start_us", "end_us")
    return merged_periods(rows, "job_id")


def _day(us: Column) -> Column:
    """The day that holds a moment, also before the start of the trace."""
    return idiv(us - F.pmod(us, F.lit(MICROS_PER_DAY)), MICROS_PER_DAY).cast("int")


def idle_gap_by_day(phases: DataFrame) -> DataFrame:
    """Per day the longest idle phase that starts in it, and the time of no busy phase.

    ``idle_us`` is the time covered by idle phases alone: what all phases cover, less what
    busy ones do. A period past midnight adds its part to each day.
    """
    kinds = F.when(is_busy(), F.array(F.lit("all"), F.lit("busy"))).otherwise(F.array(F.lit("all")))
    rows = covering(phases).select(F.explode(kinds).alias("kind"), "start_us", "end_us")
    start, end, day = F.col("start_us"), F.col("end_us"), F.col("day").cast("bigint")
    parts = merged_periods(rows, "kind").withColumn(
        "day", F.explode(F.sequence(_day(start), _day(end - 1))))
    length = (F.least(end, (day + 1) * MICROS_PER_DAY)
              - F.greatest(start, day * MICROS_PER_DAY))
    covered = parts.groupBy("day").agg(
        F.sum(F.when(F.col("kind") == "all", length).otherwise(-length)).alias("idle_us"))
    longest = (idle(phases).groupBy(_day(start).alias("day"))
               .agg(F.max(F.struct("duration_us", (-start).alias("before"))).alias("top")))
    return (longest.join(covered, "day", "full_outer")
            .where("top is not null or idle_us > 0")
            .select("day", (-F.col("top.before")).alias("longest_start_us"),
                    F.col("top.duration_us").alias("longest_us"),
                    F.coalesce("idle_us", F.lit(0).cast("bigint")).alias("idle_us")))
