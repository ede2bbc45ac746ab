"""Distribution questions: how long phases last and how crowded they are.

Each comes as a summary (count, min, max, exact mean and quartiles) and a
ten-bin histogram; see :mod:`iophase.operators.distribution` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iophase.functions import id_count, id_set
from iophase.operators import distribution as dist
from iophase.operators.phases import busy, idle, per_pattern
from iophase.operators.usage import job_totals
from iophase.plans.sql_templates import histogram_sql, summary_sql
from iophase.sources import tables

BINS = 10


def _solo(phases: DataFrame) -> DataFrame:
    """Phases whose pattern set is exactly one id, tagged with that id."""
    ids = F.array_distinct("patterns")
    return (phases.where(F.size(ids) == 1)
            .select(ids[0].alias("pattern_id"), "duration_us"))


def busy_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.summary_of_all(busy(tables.phases(spark, data_dir)), "duration_us")


def busy_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(busy(tables.phases(spark, data_dir)), "duration_us", bins=BINS)


def idle_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.summary_of_all(idle(tables.phases(spark, data_dir)), "duration_us")


def idle_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(idle(tables.phases(spark, data_dir)), "duration_us", bins=BINS)


def pattern_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.summary_of_all(busy(tables.phases(spark, data_dir)), id_count("patterns"))


def pattern_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(busy(tables.phases(spark, data_dir)), id_count("patterns"), bins=BINS)


def job_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.summary_of_all(busy(tables.phases(spark, data_dir)), id_count("jobs"))


def job_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(busy(tables.phases(spark, data_dir)), id_count("jobs"), bins=BINS)


def day_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.summary_of_all(busy(tables.phases(spark, data_dir)), id_count("days"))


def job_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.summary_of_all(job_totals(tables.phases(spark, data_dir)), "total_us")


def job_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(job_totals(tables.phases(spark, data_dir)), "total_us", bins=BINS)


def solo_pattern_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pattern of the dimension, durations of phases where it is the only pattern."""
    phases, patterns = tables.phases(spark, data_dir), tables.patterns(spark, data_dir)
    return dist.summary_per_key(patterns, "pattern_id", _solo(phases), "duration_us")


def solo_pattern_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    phases, patterns = tables.phases(spark, data_dir), tables.patterns(spark, data_dir)
    solo = _solo(phases).join(patterns.select("pattern_id"), "pattern_id", "left_semi")
    return dist.histogram(solo, "duration_us", by=["pattern_id"], bins=BINS)


def pattern_presence_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pattern of the dimension, durations of all phases in which it is active."""
    phases, patterns = tables.phases(spark, data_dir), tables.patterns(spark, data_dir)
    present = per_pattern(phases, "duration_us")
    return dist.summary_per_key(patterns, "pattern_id", present, "duration_us")


def duration_by_pattern_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy phase durations summarized separately for each number of patterns."""
    phases = busy(tables.phases(spark, data_dir)).withColumn(
        "npatterns", id_count("patterns"))
    return dist.summarize(phases, "duration_us", by=["npatterns"])


def pattern_set_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy phase durations summarized separately for each exact set of patterns."""
    phases = busy(tables.phases(spark, data_dir))
    return dist.summarize(phases.select(id_set("patterns").alias("pattern_set"), "duration_us"),
                          "duration_us", by=["pattern_set"])


# Measures read straight off each phase, for computing several distributions in
# one pass: busy and idle durations, durations of phases with one pattern alone
# (keyed by that pattern), and distinct patterns and jobs per busy phase.
PHASE_MEASURES = ("busy_duration", "idle_duration", "solo_duration", "pattern_count",
                  "job_count")


def expected_measure_keys(patterns: DataFrame, measures=PHASE_MEASURES) -> DataFrame:
    """``measure, key``: the rows a fused summary reports, present even when empty.

    Key 0 for the unkeyed measures; every pattern of the dimension for
    ``solo_duration``. At most a handful of rows plus the dimension.
    """
    spark = patterns.sparkSession
    plain = [(m, 0) for m in measures if m != "solo_duration"]
    out = spark.createDataFrame(plain, "measure STRING, key INT")
    if "solo_duration" in measures:
        out = out.unionByName(patterns.select(F.lit("solo_duration").alias("measure"),
                                              F.col("pattern_id").cast("int").alias("key"))
                              .distinct())
    return out


def phase_measures(phases: DataFrame, patterns: DataFrame,
                   measures=PHASE_MEASURES) -> DataFrame:
    """``measure, key, v, c``: how often each value of each requested measure occurs.

    One scan serves every measure. Values are counted before anything else, first
    within each task, so only distinct values are shuffled; solo durations are then
    kept for patterns of the dimension alone.
    """
    ids = F.array_distinct("patterns")
    busy_ = F.size("patterns") > 0
    dur, zero = F.col("duration_us"), F.lit(0)
    cases = {
        "busy_duration": (busy_, zero, dur),
        "idle_duration": (~busy_, zero, dur),
        "solo_duration": (F.size(ids) == 1, ids[0], dur),
        "pattern_count": (busy_, zero, F.size(ids)),
        "job_count": (busy_, zero, id_count("jobs")),
    }
    entries = F.array(*[
        F.when(cases[m][0], F.struct(F.lit(m).alias("measure"),
                                     cases[m][1].cast("int").alias("key"),
                                     cases[m][2].cast("long").alias("v")))
        for m in measures])
    rows = (phases.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull())
            .select("e.measure", "e.key", "e.v"))
    counts = dist.value_counts(rows, "v", ["measure", "key"])
    return counts.join(expected_measure_keys(patterns, measures), ["measure", "key"], "left_semi")


def phase_measure_summaries(phases: DataFrame, patterns: DataFrame,
                            measures=PHASE_MEASURES) -> DataFrame:
    """``measure, key, n, min_value, max_value, avg_value, q1, median, q3``.

    Every expected (measure, key) has a row; one with no values has n = 0 and
    nulls, like :func:`iophase.operators.distribution.summary_of_all`.
    """
    got = dist.summarize_counts(phase_measures(phases, patterns, measures), ["measure", "key"])
    return (expected_measure_keys(patterns, measures).join(got, ["measure", "key"], "left")
            .select("measure", "key", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    *dist.SUMMARY_COLUMNS[1:]))


def phase_measure_histograms(phases: DataFrame, patterns: DataFrame,
                             measures=PHASE_MEASURES) -> DataFrame:
    """``measure, key, bin, lo, hi, n, pct`` for every (measure, key) with values."""
    return dist.histogram_counts(phase_measures(phases, patterns, measures),
                                 ["measure", "key"], BINS)


def phase_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of every per-phase measure (busy and idle durations, solo
    durations per pattern, patterns and jobs per busy phase) from one scan."""
    return phase_measure_summaries(tables.phases(spark, data_dir),
                                   tables.patterns(spark, data_dir))


def phase_distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of every per-phase measure from one scan."""
    return phase_measure_histograms(tables.phases(spark, data_dir),
                                    tables.patterns(spark, data_dir))


# DuckDB statements of the same questions, used by the tests.
_BUSY = "FROM phases WHERE len(patterns) > 0"
_IDLE = "FROM phases WHERE len(patterns) = 0"
_SOLO = ("SELECT list_distinct(patterns)[1] AS pattern_id, duration_us AS v FROM phases "
         "WHERE len(list_distinct(patterns)) = 1 "
         "AND list_distinct(patterns)[1] IN (SELECT pattern_id FROM patterns)")
_JOB_TOTALS = ("SELECT sum(duration_us) AS v FROM (SELECT unnest(list_distinct(jobs)) AS job_id, "
               f"duration_us {_BUSY}) GROUP BY job_id")
BUSY_DURATION_SUMMARY_SQL = summary_sql(f"SELECT duration_us AS v {_BUSY}")
BUSY_DURATION_HISTOGRAM_SQL = histogram_sql(f"SELECT duration_us AS v {_BUSY}")
IDLE_DURATION_SUMMARY_SQL = summary_sql(f"SELECT duration_us AS v {_IDLE}")
IDLE_DURATION_HISTOGRAM_SQL = histogram_sql(f"SELECT duration_us AS v {_IDLE}")
PATTERN_COUNT_SUMMARY_SQL = summary_sql(f"SELECT len(list_distinct(patterns)) AS v {_BUSY}")
PATTERN_COUNT_HISTOGRAM_SQL = histogram_sql(f"SELECT len(list_distinct(patterns)) AS v {_BUSY}")
JOB_COUNT_SUMMARY_SQL = summary_sql(f"SELECT len(list_distinct(jobs)) AS v {_BUSY}")
JOB_COUNT_HISTOGRAM_SQL = histogram_sql(f"SELECT len(list_distinct(jobs)) AS v {_BUSY}")
DAY_COUNT_SUMMARY_SQL = summary_sql(f"SELECT len(list_distinct(days)) AS v {_BUSY}")
JOB_TIME_SUMMARY_SQL = summary_sql(_JOB_TOTALS)
JOB_TIME_HISTOGRAM_SQL = histogram_sql(_JOB_TOTALS)
SOLO_PATTERN_DURATION_SUMMARY_SQL = summary_sql(
    _SOLO, key="pattern_id", keys_from="SELECT pattern_id FROM patterns")
SOLO_PATTERN_DURATION_HISTOGRAM_SQL = histogram_sql(_SOLO, key="pattern_id")
PATTERN_PRESENCE_DURATION_SUMMARY_SQL = summary_sql(
    "SELECT pattern_id, duration_us AS v FROM (SELECT unnest(list_distinct(patterns)) "
    "AS pattern_id, duration_us FROM phases) WHERE pattern_id IN (SELECT pattern_id FROM patterns)",
    key="pattern_id", keys_from="SELECT pattern_id FROM patterns")
DURATION_BY_PATTERN_COUNT_SQL = summary_sql(
    f"SELECT CAST(len(list_distinct(patterns)) AS INTEGER) AS npatterns, duration_us AS v {_BUSY}",
    key="npatterns")


def _labelled(parts: dict[str, str], keyed: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{m}' AS measure, {'pattern_id' if m == keyed else '0'} AS key, * "
        f"{'EXCLUDE (pattern_id) ' if m == keyed else ''}FROM ({sql})"
        for m, sql in parts.items())


PHASE_DISTRIBUTIONS_SQL = _labelled({
    "busy_duration": BUSY_DURATION_SUMMARY_SQL,
    "idle_duration": IDLE_DURATION_SUMMARY_SQL,
    "solo_duration": SOLO_PATTERN_DURATION_SUMMARY_SQL,
    "pattern_count": PATTERN_COUNT_SUMMARY_SQL,
    "job_count": JOB_COUNT_SUMMARY_SQL,
}, "solo_duration")
PHASE_DISTRIBUTION_HISTOGRAMS_SQL = _labelled({
    "busy_duration": BUSY_DURATION_HISTOGRAM_SQL,
    "idle_duration": IDLE_DURATION_HISTOGRAM_SQL,
    "solo_duration": SOLO_PATTERN_DURATION_HISTOGRAM_SQL,
    "pattern_count": PATTERN_COUNT_HISTOGRAM_SQL,
    "job_count": JOB_COUNT_HISTOGRAM_SQL,
}, "solo_duration")
PATTERN_SET_DURATIONS_SQL = summary_sql(
    "SELECT list_sort(list_distinct(patterns)) AS pattern_set, duration_us AS v FROM phases "
    "WHERE len(patterns) > 0", key="pattern_set")
