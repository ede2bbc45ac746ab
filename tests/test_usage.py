import pytest

from iophase.plans import usage as U
from tests.oracle import assert_same

CASES = [
    (U.job_totals, U.JOB_TOTALS_SQL),
    (U.top_jobs, U.TOP_JOBS_SQL),
    (U.top_jobs_named, U.TOP_JOBS_NAMED_SQL),
    (U.idle_total, U.IDLE_TOTAL_SQL),
    (U.pattern_totals, U.PATTERN_TOTALS_SQL),
    (U.pattern_grand_total, U.PATTERN_GRAND_TOTAL_SQL),
    (U.pattern_shares, U.PATTERN_SHARES_SQL),
    (U.top_patterns, U.TOP_PATTERNS_SQL),
    (U.job_phase_expand, U.JOB_PHASE_EXPAND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_shares_sum_to_100(spark, small_dir):
    rows = U.pattern_shares(spark, small_dir).collect()
    assert sum(r.pct for r in rows) == pytest.approx(100.0)
