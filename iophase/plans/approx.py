"""Approximate versions of the distribution and ranking questions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from iophase.operators import approx, daily_sketches
from iophase.operators import usage
from iophase.operators.phases import busy
from iophase.session import run_folder
from iophase.sources import tables


def busy_duration_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quartiles(busy(tables.phases(spark, data_dir)), "duration_us")


def job_time_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quartiles(usage.job_totals(tables.phases(spark, data_dir)), "total_us")


def active_jobs_by_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_jobs_by_day(tables.phases(spark, data_dir))


def top_jobs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten jobs with about the most access time, without a total for every job."""
    return approx.approx_top_jobs(tables.phases(spark, data_dir))


def duration_quantiles_by_range(spark: SparkSession, data_dir: str,
                                ranges: Iterable[tuple[int, int]] | None = None,
                                table_dir: str | None = None) -> DataFrame:
    """Quartiles of busy phase duration for ranges of days, from one stored sketch a day.

    By default each day with a busy phase ends a range of 30 days. The sketches stay at
    ``table_dir``; more ranges can be answered from there, and later phases added.
    """
    path = table_dir or run_folder(spark, "daily-sketches")
    daily_sketches.add_to_summaries(tables.phases(spark, data_dir), path, "first")
    summaries = daily_sketches.read_summaries(spark, path)
    return daily_sketches.quartiles_by_range(
        summaries, daily_sketches.trailing_ranges(summaries) if ranges is None else ranges)
