"""Time accounted to jobs and patterns.

A phase credits its whole duration to each of its distinct jobs and to each of
its distinct patterns, so per-job or per-pattern totals may add up to more than
the trace's length. Sums are exact 64-bit integers; hours and days are derived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iophase.functions import us_to_days, us_to_hours
from iophase.operators.phases import busy, idle, per_job, per_pattern
from iophase.operators.ranking import top_k


def with_units(df: DataFrame, total: str = "total_us") -> DataFrame:
    return (df.withColumn("total_hours", us_to_hours(F.col(total)))
            .withColumn("total_days", us_to_days(F.col(total))))


def job_totals(phases: DataFrame) -> DataFrame:
    """``job_id, total_us``: summed duration of the busy phases of each job."""
    return (per_job(busy(phases), "duration_us")
            .groupBy("job_id").agg(F.sum("duration_us").alias("total_us")))


def top_jobs(phases: DataFrame, k: int = 10) -> DataFrame:
    """``rank, job_id, total_us`` for the k jobs with the most time, lower id first on ties."""
    ranked = top_k(job_totals(phases), [F.desc("total_us"), F.asc("job_id")], k)
    return ranked.select("rank", "job_id", "total_us")


def top_jobs_named(phases: DataFrame, jobs: DataFrame, k: int = 10) -> DataFrame:
    """Top jobs with the name of each job's trace log (null when unknown).

    The ranked side holds k rows, so Spark broadcasts it into the job dimension.
    """
    ranked = top_jobs(phases, k)
    names = jobs.select("job_id", "job_name").dropDuplicates(["job_id"])
    return (ranked.join(names, "job_id", "left")
            .select("rank", "job_id", "job_name", "total_us").orderBy("rank"))


def _site_and_month(name: Column) -> list[Column]:
    """``site``, ``year`` and ``month`` of a log's path, ``site-year-run/year/month/day/log``."""
    path = F.lower(F.regexp_replace(name, r"^\s+|\s+\z", ""))
    parts = F.split(path, "/", -1)
    year, month = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))
    dated = year.rlike(r"^[0-9]{4}\z") & month.rlike(r"^(0?[1-9]|1[0-2])\z")
    return [F.when(F.instr(path, "-") > 0, F.substring_index(path, "-", 1)).alias("site"),
            F.when(dated, year.try_cast("int")).alias("year"),
            F.when(dated, month.try_cast("int")).alias("month")]


def site_month_usage(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    """``site, year, month, n_jobs, total_us``: access time by where and when jobs ran.

    Both come from the names of the jobs' logs. What a name does not tell is null, and so
    are jobs without one, so the totals add up to those of all jobs.
    """
    names = jobs.select("job_id", "job_name").dropDuplicates(["job_id"])
    named = job_totals(phases).join(names, "job_id", "left")
    return (named.select(*_site_and_month(F.col("job_name")), "total_us")
            .groupBy("site", "year", "month")
            .agg(F.count("*").alias("n_jobs"), F.sum("total_us").alias("total_us")))


def pattern_time(phases: DataFrame) -> DataFrame:
    """``pattern_id, n_phases, total_us`` for every id present, known or not."""
    return (per_pattern(phases, "duration_us").groupBy("pattern_id")
            .agg(F.count(F.lit(1)).alias("n_phases"), F.sum("duration_us").alias("total_us")))


def pattern_totals(phases: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per pattern of the dimension: name, total time in µs, hours and days.

    Aggregation runs before the join, so only one row per pattern id meets the
    dimension. Patterns in no phase keep null totals.
    """
    totals = pattern_time(phases).select("pattern_id", "total_us")
    out = patterns.select("pattern_id", "pattern_name").join(totals, "pattern_id", "left")
    return with_units(out).select("pattern_id", "pattern_name", "total_us",
                                  "total_hours", "total_days")


def known_pattern_totals(phases: DataFrame, patterns: DataFrame) -> DataFrame:
    """Totals of the dimension's patterns that occur in some phase."""
    totals = pattern_time(phases).select("pattern_id", "total_us")
    return patterns.select("pattern_id", "pattern_name").join(totals, "pattern_id")


def pattern_grand_total(phases: DataFrame, patterns: DataFrame) -> DataFrame:
    """One row: the sum of all per-pattern totals (null when none)."""
    out = known_pattern_totals(phases, patterns).agg(F.sum("total_us").alias("total_us"))
    return with_units(out)


def pattern_shares(phases: DataFrame, patterns: DataFrame) -> DataFrame:
    """Each occurring pattern's percentage of the grand total, ranked.

    The window runs over one row per known pattern, a table bounded by the
    pattern dimension.
    """
    totals = known_pattern_totals(phases, patterns)
    order = [F.desc("total_us"), F.asc("pattern_id")]
    return (totals
            .withColumn("pct", F.col("total_us") * F.lit(100.0)
                        / F.sum("total_us").over(Window.partitionBy()))
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "pattern_id", "pattern_name", "total_us", "pct"))


def top_patterns(phases: DataFrame, patterns: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(known_pattern_totals(phases, patterns),
                   [F.desc("total_us"), F.asc("pattern_id")], k)
    return ranked.select("rank", "pattern_id", "pattern_name", "total_us")


def idle_total(phases: DataFrame) -> DataFrame:
    """One row: total idle time in µs, hours and days (nulls when never idle)."""
    return with_units(idle(phases).agg(F.sum("duration_us").alias("total_us")))
