"""Data-quality questions over the stored phase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from iophase.operators import quality
from iophase.operators.phases import normalized
from iophase.session import run_folder
from iophase.sources import ingest, tables


def phases_normalize(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Write every stored phase rebuilt from its lists; return the written table."""
    path = out_dir or run_folder(spark, "phases-normalized")
    ingest.write_phase_table(normalized(tables.phases(spark, data_dir)), path)
    return spark.read.parquet(path).select(*ingest.PHASE_COLUMNS)


def phases_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup(tables.phases(spark, data_dir))


def phase_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_checks(tables.phases(spark, data_dir), tables.patterns(spark, data_dir))


def unknown_pattern_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_pattern_ids(tables.phases(spark, data_dir),
                                       tables.patterns(spark, data_dir))


def unknown_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_job_ids(tables.phases(spark, data_dir), tables.jobs(spark, data_dir))


# DuckDB statements of the same questions, used by the tests.
def _sorted_ids(col: str) -> str:
    return f"list_sort(list_distinct({col}))"


PHASES_NORMALIZE_SQL = f"""
SELECT start_us, start_us + duration_us AS end_us, duration_us,
       {_sorted_ids('patterns')} AS patterns,
       CAST(len(list_distinct(patterns)) AS INTEGER) AS npatterns,
       {_sorted_ids('jobs')} AS jobs, CAST(len(list_distinct(jobs)) AS INTEGER) AS njobs,
       {_sorted_ids('days')} AS days, CAST(len(list_distinct(days)) AS INTEGER) AS ndays
FROM phases"""
PHASES_DEDUP_SQL = "SELECT DISTINCT * FROM phases"
PHASE_QUALITY_CHECKS_SQL = """
WITH known AS (SELECT list(pattern_id) AS ids FROM patterns),
f AS (SELECT phases.*,
  len(list_filter(patterns, lambda x: NOT list_contains(known.ids, x))) > 0 AS unk
  FROM phases, known),
t AS (SELECT
  count(*) FILTER (WHERE end_us IS NULL) AS end_null,
  count(*) FILTER (WHERE end_us IS NOT NULL AND end_us <> start_us + duration_us) AS end_mismatch,
  count(*) FILTER (WHERE npatterns <> len(patterns)) AS npatterns_mismatch,
  count(*) FILTER (WHERE njobs <> len(jobs)) AS njobs_mismatch,
  count(*) FILTER (WHERE ndays <> len(days)) AS ndays_mismatch,
  count(*) FILTER (WHERE patterns <> list_sort(list_distinct(patterns))) AS unordered_patterns,
  count(*) FILTER (WHERE len(list_distinct(patterns)) <> len(patterns)) AS repeated_pattern,
  count(*) FILTER (WHERE unk) AS unknown_pattern,
  count(*) FILTER (WHERE duration_us = 0) AS zero_duration,
  count(*) FILTER (WHERE duration_us < 0) AS negative_duration,
  count(*) FILTER (WHERE len(patterns) > 0 AND len(jobs) = 0) AS busy_without_jobs,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM phases)) AS repeated_row
  FROM f)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows FROM t
UNPIVOT (n_rows FOR "check" IN (end_null, end_mismatch, npatterns_mismatch, njobs_mismatch,
  ndays_mismatch, unordered_patterns, repeated_pattern, unknown_pattern, zero_duration,
  negative_duration, busy_without_jobs, repeated_row))"""
UNKNOWN_PATTERN_IDS_SQL = """
SELECT pattern_id, count(*) AS n_phases, CAST(sum(duration_us) AS BIGINT) AS total_us
FROM (SELECT unnest(list_distinct(patterns)) AS pattern_id, duration_us FROM phases)
WHERE pattern_id NOT IN (SELECT pattern_id FROM patterns) GROUP BY pattern_id"""
UNKNOWN_JOB_IDS_SQL = """
SELECT job_id, count(*) AS n_phases, CAST(sum(duration_us) AS BIGINT) AS total_us
FROM (SELECT unnest(list_distinct(jobs)) AS job_id, duration_us FROM phases)
WHERE job_id NOT IN (SELECT job_id FROM jobs) GROUP BY job_id"""
