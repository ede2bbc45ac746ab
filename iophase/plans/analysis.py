"""A new trace in one run: from its text files to the answers of all usage questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iophase.operators.combinations import build_index
from iophase.plans import distributions, report, usage
from iophase.sources import tables
from iophase.sources.text import load_trace_files, read_pattern_names

ANSWERS_SCHEMA = (
    "question STRING, id BIGINT, rank INT, n BIGINT, min_value BIGINT, max_value BIGINT, "
    "avg_value DOUBLE, q1 BIGINT, median BIGINT, q3 BIGINT, total_us BIGINT, pct DOUBLE")
#: The question that each per-phase measure answers.
MEASURE_QUESTIONS = {"busy_duration": "q1a", "idle_duration": "q1b", "solo_duration": "q1c",
                     "pattern_count": "q2", "job_count": "q3"}


def _answers(question: str | None, found: DataFrame, id: str | None = None) -> DataFrame:
    """``found`` with the columns of an answer; those that it lacks are null."""
    spark = found.sparkSession
    fields = spark.createDataFrame([], ANSWERS_SCHEMA).schema
    given = {"question": F.lit(question)} if question else {}
    given |= {"id": F.col(id)} if id else {}
    return found.select(*[given.get(f.name, F.col(f.name) if f.name in found.columns else F.lit(None))
                          .cast(f.dataType).alias(f.name) for f in fields])


def usage_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table with the answers of questions 1 to 6, each with the figures it has.

    ``id`` is the job of ``q4b`` and the pattern of ``q1c`` and ``q6``.
    """
    phases, patterns = tables.phases(spark, data_dir), tables.patterns(spark, data_dir)
    question = F.create_map(*[F.lit(x) for pair in MEASURE_QUESTIONS.items() for x in pair])
    per_phase = distributions.phase_measure_summaries(phases, patterns, list(MEASURE_QUESTIONS))
    per_phase = per_phase.select("*", question[F.col("measure")].alias("question"),
                                 F.when(F.col("measure") == "solo_duration", F.col("key")).alias("id"))
    shares = usage.pattern_shares(spark, data_dir).select("pattern_id", "rank", "pct")
    per_pattern = usage.pattern_totals(spark, data_dir).join(shares, "pattern_id", "left")
    parts = [_answers(None, per_phase),
             _answers("q4a", distributions.job_time_summary(spark, data_dir)),
             _answers("q4b", usage.top_jobs(spark, data_dir), "job_id"),
             _answers("q5", usage.idle_total(spark, data_dir)),
             _answers("q6", per_pattern, "pattern_id")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def analyse_trace(spark: SparkSession, text_dir: str, patterns_file: str, out_dir: str) -> DataFrame:
    """Load the trace files below ``text_dir`` and answer every question; return the answers.

    Below ``out_dir``, which then serves as the data folder of any single question:
    ``phases.parquet`` and ``patterns.parquet``, ``quarantine.parquet`` with the lines that are
    no phases, ``combo_index`` for four-pattern lookups, ``answers.parquet``, and the same
    answers with their histograms as a text in ``report``.
    """
    load_trace_files(spark, text_dir, tables.table_path(out_dir, "phases"),
                     tables.table_path(out_dir, "quarantine"))
    read_pattern_names(spark, patterns_file).write.parquet(tables.table_path(out_dir, "patterns"))
    build_index(tables.phases(spark, out_dir), f"{out_dir}/combo_index")
    usage_answers(spark, out_dir).write.parquet(tables.table_path(out_dir, "answers"))
    report.write_report(report.report_lines(spark, out_dir), f"{out_dir}/report")
    return spark.read.schema(ANSWERS_SCHEMA).parquet(tables.table_path(out_dir, "answers"))
