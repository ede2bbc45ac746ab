"""Readers for the stored trace tables.

Each table is Parquet at ``<data_dir>/<name>.parquet``. Schemas are given
explicitly so a scan never infers types and column pruning reaches the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PHASES_SCHEMA = (
    "start_us BIGINT, end_us BIGINT, duration_us BIGINT, patterns ARRAY<INT>, "
    "npatterns INT, jobs ARRAY<BIGINT>, njobs INT, days ARRAY<INT>, ndays INT")
PATTERNS_SCHEMA = "pattern_id INT, pattern_name STRING"
JOBS_SCHEMA = "job_id BIGINT, job_name STRING"
PHASE_LINES_SCHEMA = "file STRING, line_no BIGINT, line STRING"
COMBO_REQUESTS_SCHEMA = "request_id BIGINT, submitted_at TIMESTAMP, pattern_ids STRING"

SCHEMAS = {
    "phases": PHASES_SCHEMA,
    "patterns": PATTERNS_SCHEMA,
    "jobs": JOBS_SCHEMA,
    "phase_lines": PHASE_LINES_SCHEMA,
    "combo_requests": COMBO_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phases")


def patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patterns")


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "jobs")


def phase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phase_lines")


def combo_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "combo_requests")
