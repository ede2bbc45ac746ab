import random

import pytest
from pyspark.sql import functions as F

from iophase.operators import distribution as dist
from iophase.plans import distributions as D
from iophase.operators.distribution import HISTOGRAM_COLUMNS, SUMMARY_COLUMNS
from tests.oracle import assert_same

CASES = [
    (D.busy_duration_summary, D.BUSY_DURATION_SUMMARY_SQL),
    (D.busy_duration_histogram, D.BUSY_DURATION_HISTOGRAM_SQL),
    (D.idle_duration_summary, D.IDLE_DURATION_SUMMARY_SQL),
    (D.idle_duration_histogram, D.IDLE_DURATION_HISTOGRAM_SQL),
    (D.pattern_count_summary, D.PATTERN_COUNT_SUMMARY_SQL),
    (D.pattern_count_histogram, D.PATTERN_COUNT_HISTOGRAM_SQL),
    (D.job_count_summary, D.JOB_COUNT_SUMMARY_SQL),
    (D.job_count_histogram, D.JOB_COUNT_HISTOGRAM_SQL),
    (D.day_count_summary, D.DAY_COUNT_SUMMARY_SQL),
    (D.job_time_summary, D.JOB_TIME_SUMMARY_SQL),
    (D.job_time_histogram, D.JOB_TIME_HISTOGRAM_SQL),
    (D.solo_pattern_duration_summary, D.SOLO_PATTERN_DURATION_SUMMARY_SQL),
    (D.solo_pattern_duration_histogram, D.SOLO_PATTERN_DURATION_HISTOGRAM_SQL),
    (D.pattern_presence_duration_summary, D.PATTERN_PRESENCE_DURATION_SUMMARY_SQL),
    (D.duration_by_pattern_count, D.DURATION_BY_PATTERN_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("query,sql", CASES[:6], ids=[q.__name__ for q, _ in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def plain_quartiles(values):
    """The quartile rule written out directly on a sorted Python list."""
    v = sorted(values)
    n = len(v)
    if n % 2 == 1:
        return v[n // 4], v[n // 2], v[(3 * n) // 4]

    def avg(i):
        s = v[i - 1] + v[i]
        return abs(s) // 2 * (1 if s >= 0 else -1)
    q1 = v[0] if n == 2 else avg(n // 4)
    q3 = v[1] if n == 2 else avg(3 * (n // 4))
    return q1, avg(n // 2), q3


def test_quartiles_random_groups(spark):
    rng = random.Random(7)
    data = []
    for g in range(12):
        n = g + 1 if g < 8 else rng.randint(50, 400)
        spread = rng.choice([3, 1000, 10**9])
        data += [(g, rng.randint(-spread, spread)) for _ in range(n)]
    # one hot group holding most of the rows, with heavy ties
    data += [(99, rng.choice([5, 5, 5, 7, 1 << 40])) for _ in range(3000)]
    df = spark.createDataFrame(data, "g int, v long").repartition(7)
    got = {r.g: r for r in dist.summarize(df, "v", ["g"]).collect()}
    for g in {k for k, _ in data}:
        vals = [v for k, v in data if k == g]
        r = got[g]
        assert r.n == len(vals)
        assert (r.min_value, r.max_value) == (min(vals), max(vals))
        assert r.avg_value == pytest.approx(sum(vals) / len(vals))
        assert (r.q1, r.median, r.q3) == plain_quartiles(vals), g


def test_small_cases(spark):
    """Hand-checked: n = 6 keeps the low third quartile, n = 2 and n = 1 special cases."""
    rows = [(1, x) for x in (100, 200, 300, 400, 500, 600)] + [(2, 100), (2, 200), (3, 300)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: (r.q1, r.median, r.q3) for r in dist.summarize(df, "v", ["g"]).collect()}
    assert got == {1: (150, 350, 350), 2: (100, 150, 200), 3: (300, 300, 300)}


def test_empty_summary_has_one_row(spark):
    df = spark.createDataFrame([], "v long")
    r = dist.summary_of_all(df, "v").collect()
    assert len(r) == 1 and r[0].n == 0 and r[0].median is None


def test_histogram_laws(spark):
    df = spark.createDataFrame([(x,) for x in (100, 200, 300, 400, 500, 600)], "v long")
    h = sorted(dist.histogram(df, "v").collect(), key=lambda r: r.bin)
    assert [r.n for r in h] == [1, 0, 1, 0, 1, 0, 1, 0, 1, 1]
    assert sum(r.pct for r in h) == pytest.approx(100.0)
    assert h[-1].hi == 600.0 and h[0].lo == 100.0
    one = dist.histogram(spark.createDataFrame([(7,), (7,)], "v long"), "v").collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in one] == [(0, 7.0, 7.0, 2)]
    assert dist.histogram(spark.createDataFrame([], "v long"), "v").count() == 0


def test_no_python_evaluation(spark, small_dir):
    plan = D.busy_duration_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


FUSED = {
    "busy_duration": (D.busy_duration_summary, D.busy_duration_histogram),
    "idle_duration": (D.idle_duration_summary, D.idle_duration_histogram),
    "solo_duration": (D.solo_pattern_duration_summary, D.solo_pattern_duration_histogram),
    "pattern_count": (D.pattern_count_summary, D.pattern_count_histogram),
    "job_count": (D.job_count_summary, D.job_count_histogram),
}


def _as_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fused_measures_match_single_queries(spark, small_dir, odd_dir, which):
    from iophase.sources import tables
    d = small_dir if which == "small" else odd_dir
    phases, patterns = tables.phases(spark, d), tables.patterns(spark, d)
    summaries = D.phase_measure_summaries(phases, patterns)
    histograms = D.phase_measure_histograms(phases, patterns)
    for measure, (summary, histogram) in FUSED.items():
        keyed = measure == "solo_duration"
        s_cols = (["pattern_id"] if keyed else []) + list(SUMMARY_COLUMNS)
        h_cols = (["pattern_id"] if keyed else []) + list(HISTOGRAM_COLUMNS)
        fs = summaries.where(F.col("measure") == measure).withColumnRenamed("key", "pattern_id")
        fh = histograms.where(F.col("measure") == measure).withColumnRenamed("key", "pattern_id")
        assert _as_rows(fs, s_cols) == _as_rows(summary(spark, d), s_cols), measure
        assert _as_rows(fh, h_cols) == _as_rows(histogram(spark, d), h_cols), measure
