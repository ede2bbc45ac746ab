"""Plain-text reports of the questions, and the per-question command entry point.

A report is built as a DataFrame of ``(section, item, part, pos, line)`` rows
from the small result tables (summaries, histograms, rankings), then written
as one ordered text file. Its size is bounded by the pattern dimension and the
bin count, never by the number of phases, so one output task suffices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iophase.plans import combinations, distributions as D, usage as U
from iophase.session import run_folder
from iophase.sources import tables

ORDER = ["section", "item", "part", "pos"]


def _s(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("none"))


def _lines(df: DataFrame, section: int | Column, texts: list[Column],
           item: Column | None = None, part: int = 0, pos: Column | None = None) -> DataFrame:
    """One output line per non-null text expression of each row, in the given order."""
    item = item if item is not None else F.lit(0)
    base = pos if pos is not None else F.lit(0)
    section = F.lit(section) if isinstance(section, int) else section
    texts_col = F.filter(F.array(*texts), lambda t: t.isNotNull())
    return df.select(
        section.cast("int").alias("section"), item.cast("long").alias("item"),
        F.lit(part).alias("part"),
        F.posexplode(texts_col).alias("k", "line"), base.cast("long").alias("base")
    ).select("section", "item", "part",
             (F.col("base") * 100 + F.col("k")).alias("pos"), "line")


def _title(spark: SparkSession, section: int, text: str) -> DataFrame:
    return spark.createDataFrame([(section, -1, -1, 0, f"===== {text} =====")],
                                 "section int, item long, part int, pos long, line string")


def _summary_texts() -> list[Column]:
    return [
        F.concat(F.lit("Count : "), _s("n")), F.concat(F.lit("Min : "), _s("min_value")),
        F.concat(F.lit("Max : "), _s("max_value")), F.concat(F.lit("Avg : "), _s("avg_value")),
        F.concat(F.lit("First quartile : "), _s("q1")),
        F.concat(F.lit("Median : "), _s("median")),
        F.concat(F.lit("Third quartile : "), _s("q3"))]


def _summary(df: DataFrame, section: int, item: Column | None = None) -> DataFrame:
    return _lines(df, section, _summary_texts(), item=item, part=0)


def _bin_text(groups: list[str]) -> Column:
    last = F.col("bin") == F.max("bin").over(Window.partitionBy(*groups))
    return F.concat(F.lit("["), _s("lo"), F.lit(", "), _s("hi"),
                    F.when(last, F.lit("]")).otherwise(F.lit(")")),
                    F.lit(" : "), _s("n"), F.lit(" ("), _s("pct"), F.lit("%)"))


def _histogram(df: DataFrame, section: int, item: Column | None = None) -> DataFrame:
    return _lines(df.withColumn("_t", _bin_text([])), section, [F.col("_t")], item=item,
                  part=1, pos=F.col("bin"))


# Report section of each per-phase measure, and the measures each question shows.
MEASURE_SECTIONS = {"busy_duration": 11, "idle_duration": 12, "solo_duration": 13,
                    "pattern_count": 20, "job_count": 30}
QUESTION_MEASURES = {"q1": ("busy_duration", "idle_duration", "solo_duration"),
                     "q1a": ("busy_duration",), "q1b": ("idle_duration",),
                     "q1c": ("solo_duration",),
                     "q2": ("pattern_count",), "q3": ("job_count",)}


def _measure_lines(spark: SparkSession, d: str, measures: list[str]) -> list[DataFrame]:
    """Summary and histogram lines of several per-phase measures, from one scan.

    Every measure is rendered from the same two fused results (no filter per
    measure), so the plan reads the phases once and shares one shuffle.
    """
    phases, patterns = tables.phases(spark, d), tables.patterns(spark, d)
    measure = F.col("measure")
    section = F.lit(None)
    for name, number in MEASURE_SECTIONS.items():
        section = F.when(measure == name, number).otherwise(section)
    solo = measure == "solo_duration"
    item = F.when(solo, F.col("key")).otherwise(0)
    label = F.when(solo, F.concat(F.lit("Pattern "), _s("key"), F.lit(" alone")))
    summaries = D.phase_measure_summaries(phases, patterns, measures)
    histograms = D.phase_measure_histograms(phases, patterns, measures)
    return [
        _lines(summaries, section, [label, *_summary_texts()], item=item, part=0),
        _lines(histograms.withColumn("_t", _bin_text(["measure", "key"])), section,
               [F.col("_t")], item=item, part=1, pos=F.col("bin")),
    ]


def _ranked(df: DataFrame, section: int, text: Column) -> DataFrame:
    return _lines(df, section, [text], pos=F.col("rank"))


def _q1a(spark, d):
    return [_title(spark, 11, "Q1a duration of busy phases")]


def _q1b(spark, d):
    return [_title(spark, 12, "Q1b duration of idle phases")]


def _q1c(spark, d):
    return [_title(spark, 13, "Q1c duration of phases with one pattern alone")]


def _q1(spark, d):
    return [*_q1a(spark, d), *_q1b(spark, d), *_q1c(spark, d)]


def _q2(spark, d):
    return [_title(spark, 20, "Q2 distinct patterns per busy phase")]


def _q3(spark, d):
    return [_title(spark, 30, "Q3 distinct jobs per busy phase")]


def _q4(spark, d):
    top = U.top_jobs(spark, d)
    return [_title(spark, 41, "Q4a total access time per job"),
            _summary(D.job_time_summary(spark, d), 41),
            _histogram(D.job_time_histogram(spark, d), 41),
            _title(spark, 42, "Q4b top ten jobs by total access time"),
            _ranked(top, 42, F.concat(_s("rank"), F.lit(" : "), _s("job_id"),
                                      F.lit(" ("), _s("total_us"), F.lit(")")))]


def _q5(spark, d):
    idle = U.idle_total(spark, d)
    return [_title(spark, 50, "Q5 total idle time"),
            _lines(idle, 50, [F.concat(F.lit("Duration (us) : "), _s("total_us")),
                              F.concat(F.lit("Duration (hours) : "), _s("total_hours")),
                              F.concat(F.lit("Duration (days) : "), _s("total_days"))])]


def _q6(spark, d):
    totals = U.pattern_totals(spark, d)
    grand = U.pattern_grand_total(spark, d)
    shares = U.pattern_shares(spark, d)
    top = U.top_patterns(spark, d)
    return [
        _title(spark, 61, "Q6a time per pattern, alone or with others"),
        _lines(totals, 61, [F.concat(F.lit("Pattern "), _s("pattern_id"), F.lit(" ("),
                                     _s("pattern_name"), F.lit(") : "), _s("total_hours"),
                                     F.lit(" hours"))], pos=F.col("pattern_id")),
        _lines(grand, 61, [F.concat(F.lit("All patterns : "), _s("total_hours"),
                                    F.lit(" hours"))], part=1),
        _ranked(shares, 62, F.concat(_s("rank"), F.lit(" : pattern "), _s("pattern_id"),
                                     F.lit(" "), _s("pct"), F.lit("%"))),
        _title(spark, 63, "Q6b top ten patterns by time"),
        _ranked(top, 63, F.concat(_s("rank"), F.lit(" : "), _s("pattern_name"),
                                  F.lit(" ("), _s("total_us"), F.lit(")"))),
    ]


SECTIONS: dict[str, Callable[[SparkSession, str], list[DataFrame]]] = {
    "q1": _q1, "q2": _q2, "q3": _q3, "q4": _q4, "q5": _q5, "q6": _q6,
}
QUESTIONS = (*SECTIONS, "q7")
#: Parts of the first question that can be asked alone.
PARTS = {"q1a": _q1a, "q1b": _q1b, "q1c": _q1c}
COMMANDS = (*PARTS, *QUESTIONS)


def report_lines(spark: SparkSession, data_dir: str,
                 questions: Iterable[str] = tuple(SECTIONS)) -> DataFrame:
    questions = list(questions)
    parts = [df for q in questions for df in (SECTIONS | PARTS)[q](spark, data_dir)]
    measures = [m for q in questions for m in QUESTION_MEASURES.get(q, ())]
    if measures:
        parts += _measure_lines(spark, data_dir, measures)
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines, in order, as a single text file under ``path``."""
    (lines.repartition(1).sortWithinPartitions(*ORDER).select("line")
     .write.mode("errorifexists").text(path))


def report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the distribution, usage and idle answers as one report; return its lines."""
    path = out_dir or run_folder(spark, "report")
    write_report(report_lines(spark, data_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def run_question(spark: SparkSession, question: str, data_dir: str, out_dir: str,
                 ids: Iterable[int] | str = combinations.DEFAULT_IDS,
                 index_path: str | None = None) -> str:
    """Run one named question (q1 to q7, q1a to q1c) and write its text to ``out_dir``.

    All but q7 write a report; q7 writes the intervals of a four-pattern query as
    ``[start,end]`` lines, from the combination index at ``index_path`` if given.
    """
    question = question.lower()
    if question not in COMMANDS:
        raise ValueError(f"unknown question {question!r}; expected one of {COMMANDS}")
    if question == "q7":
        combinations.intervals_export(spark, data_dir, ids, out_dir=out_dir,
                                      index_path=index_path)
    else:
        write_report(report_lines(spark, data_dir, [question]), out_dir)
    return out_dir


def question_commands(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Run every question through the command entry point; return ``question, line``."""
    root = out_dir or run_folder(spark, "questions")
    frames = []
    for q in QUESTIONS:
        path = run_question(spark, q, data_dir, f"{root}/{q}")
        frames.append(spark.read.text(path).select(F.lit(q).alias("question"),
                                                   F.col("value").alias("line")))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
