"""Per-day questions: activity by trace day and by recorded day id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from iophase.operators import calendar, merged_trace, periods
from iophase.session import run_folder
from iophase.sources import tables
from iophase.sources.ingest import PHASE_COLUMNS, write_phase_table


def busy_idle_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.busy_idle_by_day(tables.phases(spark, data_dir))


def pattern_time_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.pattern_time_by_day(tables.phases(spark, data_dir),
                                        tables.patterns(spark, data_dir))


def busy_time_by_day_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.busy_time_by_day_id(tables.phases(spark, data_dir))


def active_jobs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.active_jobs_by_day(tables.phases(spark, data_dir))


def job_time_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.job_time_by_day(tables.phases(spark, data_dir))


def idle_gap_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.idle_gap_by_day(tables.phases(spark, data_dir))


def trace_merge_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge overlapping runs into one trace; ``out_dir`` then serves as a data folder."""
    path = tables.table_path(out_dir or run_folder(spark, "merged-trace"), "phases")
    write_phase_table(merged_trace.merged_trace(tables.phases(spark, data_dir)), path)
    return tables.read_table(spark, path.removesuffix("/phases.parquet"), "phases").select(
        *PHASE_COLUMNS)


def storage_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the storage is busiest, from the merged trace, which is not stored for this."""
    return merged_trace.load_by_hour(merged_trace.merged_trace(tables.phases(spark, data_dir)))


# DuckDB statements of the same questions, used by the tests.
_DAY = "CAST(start_us // 86400000000 AS INTEGER)"
BUSY_IDLE_BY_DAY_SQL = f"""
SELECT {_DAY} AS day,
  count(*) FILTER (WHERE len(patterns) > 0) AS n_busy,
  CAST(coalesce(sum(duration_us) FILTER (WHERE len(patterns) > 0), 0) AS BIGINT) AS busy_us,
  count(*) FILTER (WHERE len(patterns) = 0) AS n_idle,
  CAST(coalesce(sum(duration_us) FILTER (WHERE len(patterns) = 0), 0) AS BIGINT) AS idle_us
FROM phases GROUP BY 1"""
PATTERN_TIME_BY_DAY_SQL = f"""
SELECT day, pattern_id, count(*) AS n_phases, CAST(sum(duration_us) AS BIGINT) AS total_us
FROM (SELECT {_DAY} AS day, unnest(list_distinct(patterns)) AS pattern_id, duration_us
      FROM phases)
WHERE pattern_id IN (SELECT pattern_id FROM patterns) GROUP BY 1, 2"""
BUSY_TIME_BY_DAY_ID_SQL = """
SELECT day_id, count(*) AS n_phases, CAST(sum(duration_us) AS BIGINT) AS total_us
FROM (SELECT unnest(list_distinct(days)) AS day_id, duration_us FROM phases) GROUP BY 1"""
ACTIVE_JOBS_BY_DAY_SQL = f"""
SELECT day, count(DISTINCT job_id) AS n_jobs
FROM (SELECT {_DAY} AS day, unnest(jobs) AS job_id FROM phases) GROUP BY 1"""
JOB_TIME_BY_DAY_SQL = f"""
SELECT job_id, day, count(*) AS n_phases, CAST(sum(duration_us) AS BIGINT) AS total_us
FROM (SELECT unnest(list_distinct(jobs)) AS job_id, {_DAY} AS day, duration_us
      FROM phases WHERE len(patterns) > 0) GROUP BY 1, 2"""
# Cut at every start, end and midnight, time is covered evenly between two cuts.
IDLE_GAP_BY_DAY_SQL = """
WITH rows AS (SELECT start_us AS s, start_us + duration_us AS e, len(patterns) > 0 AS busy
              FROM phases WHERE duration_us > 0),
events AS (SELECT s AS t, busy::INT AS b, (NOT busy)::INT AS i FROM rows
           UNION ALL SELECT e, -busy::INT, -(NOT busy)::INT FROM rows
           UNION ALL SELECT d * 86400000000, 0, 0 FROM range(0, 1000) days(d)),
cuts AS (SELECT t, sum(b) AS b, sum(i) AS i FROM events GROUP BY t),
spans AS (SELECT t, lead(t) OVER w - t AS us, sum(b) OVER w AS b, sum(i) OVER w AS i FROM cuts
          WINDOW w AS (ORDER BY t)),
gaps AS (SELECT t // 86400000000 AS day, sum(us) AS idle_us FROM spans WHERE b = 0 AND i > 0 GROUP BY 1),
longest AS (SELECT start_us // 86400000000 AS day, start_us, duration_us,
              row_number() OVER (PARTITION BY start_us // 86400000000
                                 ORDER BY duration_us DESC, start_us) AS k
            FROM phases WHERE len(patterns) = 0)
SELECT CAST(day AS INTEGER) AS day, start_us AS longest_start_us, duration_us AS longest_us,
  CAST(coalesce(idle_us, 0) AS BIGINT) AS idle_us
FROM (SELECT * FROM longest WHERE k = 1) FULL JOIN gaps USING (day)"""
