"""Rollups by trace day (start_us div one day) and by recorded day id.

A phase counts wholly in the day it starts. Day ids in the ``days`` lists are
opaque log dates and cannot be derived from ``start_us``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iophase.functions import is_busy, trace_day
from iophase.operators.phases import busy, per_day_id, per_job, per_pattern


def busy_idle_by_day(phases: DataFrame) -> DataFrame:
    """``day, n_busy, busy_us, n_idle, idle_us`` for each day holding a phase."""
    b = is_busy("patterns")
    zero = F.lit(0).cast("long")
    return (phases.select(trace_day("start_us").alias("day"), b.alias("b"), "duration_us")
            .groupBy("day").agg(
                F.sum(F.when(F.col("b"), 1).otherwise(0)).cast("long").alias("n_busy"),
                F.coalesce(F.sum(F.when(F.col("b"), F.col("duration_us"))), zero).alias("busy_us"),
                F.sum(F.when(~F.col("b"), 1).otherwise(0)).cast("long").alias("n_idle"),
                F.coalesce(F.sum(F.when(~F.col("b"), F.col("duration_us"))), zero)
                .alias("idle_us")))


def pattern_time_by_day(phases: DataFrame, patterns: DataFrame) -> DataFrame:
    """``day, pattern_id, n_phases, total_us`` for known patterns."""
    per = per_pattern(phases.withColumn("day", trace_day("start_us")), "day", "duration_us")
    agg = (per.groupBy("day", "pattern_id")
           .agg(F.count(F.lit(1)).alias("n_phases"), F.sum("duration_us").alias("total_us")))
    return agg.join(patterns.select("pattern_id"), "pattern_id", "left_semi").select(
        "day", "pattern_id", "n_phases", "total_us")


def busy_time_by_day_id(phases: DataFrame) -> DataFrame:
    """``day_id, n_phases, total_us`` over every phase carrying the day id."""
    return (per_day_id(phases, "duration_us").groupBy("day_id")
            .agg(F.count(F.lit(1)).alias("n_phases"), F.sum("duration_us").alias("total_us")))


def active_jobs_by_day(phases: DataFrame) -> DataFrame:
    """``day, n_jobs``: distinct jobs over all phases starting that day.

    (day, job) pairs are de-duplicated with a map-side combine first, so a job
    active in many phases of one day travels once per task.
    """
    pairs = per_job(phases.withColumn("day", trace_day("start_us")), "day").distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("n_jobs"))


def job_time_by_day(phases: DataFrame) -> DataFrame:
    """``job_id, day, n_phases, total_us`` over busy phases."""
    per = per_job(busy(phases).withColumn("day", trace_day("start_us")), "day", "duration_us")
    return (per.groupBy("job_id", "day")
            .agg(F.count(F.lit(1)).alias("n_phases"), F.sum("duration_us").alias("total_us")))
