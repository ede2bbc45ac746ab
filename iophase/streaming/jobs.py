"""Streaming versions of ingest, per-pattern totals, per-day rollups and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from iophase.functions import is_busy, trace_day
from iophase.operators import combinations as C
from iophase.operators.phases import per_pattern
from iophase.operators.usage import with_units
from iophase.sources.batches import BatchTable
from iophase.sources.ingest import KEYED_PHASE_COLUMNS, split_lines
from iophase.sources.requests import parse_requests
from iophase.sources.tables import PHASES_SCHEMA, SCHEMAS

KEYED_PHASES_SCHEMA = f"file STRING, line_no BIGINT, {PHASES_SCHEMA}"
REJECTED_SCHEMA = "file STRING, line_no BIGINT, line STRING, reason STRING"
ANSWER_SCHEMA = "request_id BIGINT, combo_key STRING, n_phases BIGINT, total_us BIGINT"


def read_stream(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table (``<table>*.parquet``) in a folder."""
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("pathGlobFilter", f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(df: DataFrame, out_dir: str, sink, mode: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


# Per-pattern active time ---------------------------------------------------

def start_pattern_totals(phases: DataFrame, out_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-pattern total time up to date as phases arrive.

    Each batch stores all totals, one row per pattern, so readers need the last one only.
    """
    totals = (per_pattern(phases, "duration_us").groupBy("pattern_id")
              .agg(F.sum("duration_us").alias("total_us")))
    table = BatchTable(phases.sparkSession, f"{out_dir}/totals")
    return _start(totals, out_dir, lambda df, bid: table.write(df, bid), "complete", available_now)


def read_pattern_totals(spark: SparkSession, out_dir: str, patterns: DataFrame) -> DataFrame:
    totals = BatchTable(spark, f"{out_dir}/totals").read_last("pattern_id INT, total_us BIGINT")
    out = patterns.select("pattern_id", "pattern_name").join(totals, "pattern_id", "left")
    return with_units(out).select("pattern_id", "pattern_name", "total_us",
                                  "total_hours", "total_days")


# Busy and idle time per trace day --------------------------------------------

def start_busy_idle_by_day(phases: DataFrame, out_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Phases and time per trace day, updated as phases arrive.

    Each batch stores all days, so readers need the last one only.
    """
    b = is_busy("patterns")
    rolled = (phases.select(trace_day("start_us").alias("day"), b.alias("b"), "duration_us")
              .groupBy("day").agg(
                  F.sum(F.when(F.col("b"), 1).otherwise(0)).cast("long").alias("n_busy"),
                  F.sum(F.when(F.col("b"), F.col("duration_us")).otherwise(0)).alias("busy_us"),
                  F.sum(F.when(~F.col("b"), 1).otherwise(0)).cast("long").alias("n_idle"),
                  F.sum(F.when(~F.col("b"), F.col("duration_us")).otherwise(0)).alias("idle_us")))
    table = BatchTable(phases.sparkSession, f"{out_dir}/days")
    return _start(rolled, out_dir, lambda df, bid: table.write(df, bid), "complete", available_now)


def read_busy_idle_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchTable(spark, f"{out_dir}/days").read_last(
        "day INT, n_busy BIGINT, busy_us BIGINT, n_idle BIGINT, idle_us BIGINT")


# Raw line ingest ----------------------------------------------------------------

def start_line_ingest(lines: DataFrame, out_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Parse raw lines as they arrive into a phase table and a quarantine."""
    spark = lines.sparkSession
    phases = BatchTable(spark, f"{out_dir}/phases")
    quarantine = BatchTable(spark, f"{out_dir}/quarantine")

    def sink(df: DataFrame, batch_id: int) -> None:
        # Each output reads the batch's files, so no executor has to keep the batch.
        kept, rejected = split_lines(df)
        phases.write(kept, batch_id)
        quarantine.write(rejected, batch_id)

    return _start(lines, out_dir, sink, "append", available_now)


def read_ingested_lines(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    phases = (BatchTable(spark, f"{out_dir}/phases").read(KEYED_PHASES_SCHEMA)
              .select(*KEYED_PHASE_COLUMNS))
    rejected = (BatchTable(spark, f"{out_dir}/quarantine").read(REJECTED_SCHEMA)
                .select("file", "line_no", "line", "reason"))
    return phases, rejected


# Four-pattern requests ------------------------------------------------------------

def start_request_answers(requests: DataFrame, phases: DataFrame, out_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Answer valid four-pattern requests as they are submitted.

    Combination totals are computed once from the stored phases and committed
    beside the output (a restart reuses them only once committed, so a run
    stopped while writing them writes them again); each micro-batch joins its
    requests to that table. Requests repeated in the stream are dropped by id
    (streaming state).
    """
    spark = requests.sparkSession
    totals_table = BatchTable(spark, f"{out_dir}/combo_totals")
    if totals_table.commits().isEmpty():
        totals_table.write(C.combo_totals(phases), "totals")
    answers = BatchTable(spark, f"{out_dir}/answers")
    parsed = parse_requests(requests).where(F.col("status") == "ok").select(
        "request_id", "combo_key")

    def sink(df: DataFrame, batch_id: int) -> None:
        totals = totals_table.read("combo_key STRING, n_phases BIGINT, total_us BIGINT")
        got = (df.join(totals, "combo_key", "left")
               .select("request_id", "combo_key",
                       F.coalesce("n_phases", F.lit(0)).cast("long").alias("n_phases"),
                       F.coalesce("total_us", F.lit(0)).cast("long").alias("total_us")))
        answers.write(got, batch_id)

    return _start(parsed, out_dir, sink, "append", available_now)


def read_request_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return (BatchTable(spark, f"{out_dir}/answers").read(ANSWER_SCHEMA)
            .select("request_id", "combo_key", "n_phases", "total_us"))
