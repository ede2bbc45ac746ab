"""Usage questions: where access time goes, per job and per pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iophase.operators import usage
from iophase.operators.phases import busy, per_job
from iophase.sources import tables


def job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.job_totals(tables.phases(spark, data_dir))


def top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_jobs(tables.phases(spark, data_dir))


def top_jobs_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_jobs_named(tables.phases(spark, data_dir), tables.jobs(spark, data_dir))


def site_month_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.site_month_usage(tables.phases(spark, data_dir), tables.jobs(spark, data_dir))


def idle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.idle_total(tables.phases(spark, data_dir))


def pattern_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.pattern_totals(tables.phases(spark, data_dir), tables.patterns(spark, data_dir))


def pattern_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.pattern_grand_total(tables.phases(spark, data_dir),
                                     tables.patterns(spark, data_dir))


def pattern_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.pattern_shares(tables.phases(spark, data_dir), tables.patterns(spark, data_dir))


def top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_patterns(tables.phases(spark, data_dir), tables.patterns(spark, data_dir))


def job_phase_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per busy phase and distinct job: start, job id, duration."""
    return per_job(busy(tables.phases(spark, data_dir)), "start_us", "duration_us").select(
        "start_us", "job_id", "duration_us")


# DuckDB statements of the same questions, used by the tests.
_JOB_TOTALS = """
SELECT job_id, CAST(sum(duration_us) AS BIGINT) AS total_us
FROM (SELECT unnest(list_distinct(jobs)) AS job_id, duration_us FROM phases WHERE len(patterns) > 0)
GROUP BY job_id"""
_PATTERN_TOTALS = """
SELECT pattern_id, CAST(sum(duration_us) AS BIGINT) AS total_us
FROM (SELECT unnest(list_distinct(patterns)) AS pattern_id, duration_us FROM phases)
WHERE pattern_id IN (SELECT pattern_id FROM patterns) GROUP BY pattern_id"""
JOB_TOTALS_SQL = _JOB_TOTALS
TOP_JOBS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_us DESC, job_id) AS INTEGER) AS rank, job_id, total_us
FROM ({_JOB_TOTALS}) ORDER BY total_us DESC, job_id LIMIT 10"""
TOP_JOBS_NAMED_SQL = f"""
SELECT t.rank, t.job_id, j.job_name, t.total_us FROM ({TOP_JOBS_SQL}) t
LEFT JOIN jobs j ON t.job_id = j.job_id"""
SITE_MONTH_USAGE_SQL = f"""
WITH named AS (
  SELECT total_us, lower(regexp_replace(job_name, '^\\s+|\\s+$', '', 'g')) AS path
  FROM ({_JOB_TOTALS}) LEFT JOIN jobs USING (job_id)),
parts AS (SELECT *, split_part(path, '/', 2) AS y, split_part(path, '/', 3) AS m,
  regexp_full_match(y, '[0-9]{{4}}') AND regexp_full_match(m, '0?[1-9]|1[0-2]') AS dated FROM named)
SELECT CASE WHEN contains(path, '-') THEN split_part(path, '-', 1) END AS site,
  CASE WHEN dated THEN CAST(y AS INTEGER) END AS year,
  CASE WHEN dated THEN CAST(m AS INTEGER) END AS month,
  count(*) AS n_jobs, CAST(sum(total_us) AS BIGINT) AS total_us
FROM parts GROUP BY 1, 2, 3"""
IDLE_TOTAL_SQL = """
SELECT CAST(sum(duration_us) AS BIGINT) AS total_us,
       sum(duration_us) / 3600000000.0 AS total_hours,
       sum(duration_us) / 3600000000.0 / 24 AS total_days
FROM phases WHERE len(patterns) = 0"""
PATTERN_TOTALS_SQL = f"""
SELECT p.pattern_id, p.pattern_name, t.total_us, t.total_us / 3600000000.0 AS total_hours,
       t.total_us / 3600000000.0 / 24 AS total_days
FROM patterns p LEFT JOIN ({_PATTERN_TOTALS}) t ON p.pattern_id = t.pattern_id"""
PATTERN_GRAND_TOTAL_SQL = f"""
SELECT CAST(sum(total_us) AS BIGINT) AS total_us, sum(total_us) / 3600000000.0 AS total_hours,
       sum(total_us) / 3600000000.0 / 24 AS total_days FROM ({_PATTERN_TOTALS})"""
PATTERN_SHARES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t.total_us DESC, t.pattern_id) AS INTEGER) AS rank,
       t.pattern_id, p.pattern_name, t.total_us, t.total_us * 100.0 / sum(t.total_us) OVER () AS pct
FROM ({_PATTERN_TOTALS}) t JOIN patterns p ON p.pattern_id = t.pattern_id"""
TOP_PATTERNS_SQL = f"""
SELECT rank, pattern_id, pattern_name, total_us FROM ({PATTERN_SHARES_SQL}) WHERE rank <= 10"""
JOB_PHASE_EXPAND_SQL = """
SELECT start_us, unnest(list_distinct(jobs)) AS job_id, duration_us
FROM phases WHERE len(patterns) > 0"""


def job_totals_table(spark: SparkSession, path: str):
    """A job totals table at ``path`` that phase batches are merged into by job id."""
    from iophase.sources.merge_table import MergeTable

    return MergeTable(spark, path, "job_id", "total_us", "job_id BIGINT, total_us BIGINT")


def merge_job_totals(table, batch_name: str, phases: DataFrame) -> bool:
    """Merge one batch of phases into a job totals table; False if already merged."""
    return table.merge(batch_name, usage.job_totals(phases))
