"""Streaming questions, run to completion over the tables present in a folder.

Each starts a Structured Streaming query with an available-now trigger over the
table's Parquet files, waits for it, and returns the committed result. The
same ``start_*`` functions in :mod:`iophase.streaming.jobs` run continuously
on a live folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from iophase.session import run_folder
from iophase.sources import tables
from iophase.streaming import jobs as S


def pattern_totals_stream(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "pattern-totals-stream")
    S.start_pattern_totals(S.read_stream(spark, data_dir, "phases"), out).awaitTermination()
    return S.read_pattern_totals(spark, out, tables.patterns(spark, data_dir))


def busy_idle_by_day_stream(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "busy-idle-stream")
    S.start_busy_idle_by_day(S.read_stream(spark, data_dir, "phases"), out).awaitTermination()
    return S.read_busy_idle_by_day(spark, out)


def phase_lines_stream_ingest(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "line-ingest-stream")
    S.start_line_ingest(S.read_stream(spark, data_dir, "phase_lines"), out).awaitTermination()
    return S.read_ingested_lines(spark, out)[0]


def combo_requests_stream(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "combo-requests-stream")
    requests = S.read_stream(spark, data_dir, "combo_requests")
    S.start_request_answers(requests, tables.phases(spark, data_dir), out).awaitTermination()
    return S.read_request_answers(spark, out)
