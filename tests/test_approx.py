"""Approximate answers stay within their stated bounds of the exact ones."""

import random

from iophase.operators.approx import approx_active_jobs_by_day, approx_top_jobs
from iophase.operators.daily_sketches import (
    add_to_summaries, daily_sketches, quartiles_by_range, read_summaries,
)
from iophase.plans import approx, calendar, usage
from tests.oracle import duck


def _rank_ok(values, x, p, tol=0.01):
    n = len(values)
    le = sum(1 for v in values if v <= x)
    lt = sum(1 for v in values if v < x)
    return le >= (p - tol) * n and lt <= (p + tol) * n and min(values) <= x <= max(values)


def test_busy_duration_quartiles(spark, small_dir):
    values = list(duck(small_dir, "SELECT duration_us AS v FROM phases WHERE len(patterns) > 0").v)
    r = approx.busy_duration_approx_quantiles(spark, small_dir).collect()[0]
    assert r.n == len(values)
    for p, x in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        assert _rank_ok(values, x, p)


def test_job_time_quartiles(spark, small_dir):
    values = [r.total_us for r in usage.job_totals(spark, small_dir).collect()]
    r = approx.job_time_approx_quantiles(spark, small_dir).collect()[0]
    assert r.n == len(values)
    for p, x in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        assert _rank_ok(values, x, p)


def test_active_jobs_within_five_percent(spark, small_dir):
    exact = {r.day: r.n_jobs for r in calendar.active_jobs_by_day(spark, small_dir).collect()}
    got = {r.day: r.n_jobs_approx for r in approx.active_jobs_by_day_approx(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_days_with_few_jobs_are_counted_within_five_percent(spark):
    day = 86_400_000_000
    rows = spark.range(1, 401).selectExpr(
        f"id * {day} as start_us", "array(0) as patterns",
        "transform(sequence(1, id % 20 + 1), k -> xxhash64(id, k)) as jobs", "id % 20 + 1 as n")
    want = {r.day: r.n for r in rows.selectExpr(f"start_us div {day} as day", "n").collect()}
    got = {r.day: r.n_jobs_approx for r in approx_active_jobs_by_day(rows).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in want.items())


def test_top_jobs_bounds(spark, small_dir):
    totals = {r.job_id: r.total_us for r in usage.job_totals(spark, small_dir).collect()}
    g = sum(totals.values())
    t10 = sorted(totals.values(), reverse=True)[9]
    got = approx.top_jobs_approx(spark, small_dir).collect()
    assert [r.rank for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.total_us_approx - totals[r.job_id]) <= 0.001 * g
        assert totals[r.job_id] >= t10 - 0.002 * g
    must = {j for j, t in totals.items() if t > t10 + 0.002 * g}
    assert must <= {r.job_id for r in got}


def test_top_jobs_in_crowded_groups(spark):
    rng = random.Random(8)
    rows = spark.createDataFrame(
        [([1], [rng.randint(0, 3000), rng.randint(0, 40)], rng.randint(-5, 100)) for _ in range(4000)],
        "patterns array<int>, jobs array<bigint>, duration_us bigint")
    totals = {}
    for _, jobs, us in rows.collect():
        for job in set(jobs):
            totals[job] = totals.get(job, 0) + us
    tenth = sorted(totals.values())[-10]
    for groups in (7, 64, 1 << 16):
        found = approx_top_jobs(rows, groups=groups).collect()
        assert len(found) == 10 and all(totals[r.job_id] == r.total_us_approx for r in found)
        assert min(r.total_us_approx for r in found) >= tenth - 0.002 * sum(totals.values())
    assert approx_top_jobs(rows.where("false")).count() == 0
    assert approx_top_jobs(rows.limit(1)).count() <= 2


def test_quartiles_of_any_range_of_days(spark, small_dir, scratch):
    days = {}
    for r in duck(small_dir, "SELECT start_us // 86400000000 AS d, duration_us AS v FROM phases "
                             "WHERE len(patterns) > 0").itertuples():
        days.setdefault(r.d, []).append(r.v)
    found = approx.duration_quantiles_by_range(spark, small_dir, table_dir=f"{scratch}/days").collect()
    assert {(r.first_day, r.last_day) for r in found} == {(d - 29, d) for d in days}
    stored = read_summaries(spark, f"{scratch}/days")
    ranges = [(0, 400), (3, 3), (-5, -1), (min(days), min(days))]
    for r in found + quartiles_by_range(stored, ranges).collect():
        values = [v for d in range(r.first_day, r.last_day + 1) for v in days.get(d, [])]
        assert r.n == len(values)
        for p, x in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(values, x, p) if values else x is None


def test_later_phases_join_the_sketches_of_earlier_ones(spark, small_dir, scratch):
    phases = spark.read.parquet(f"{small_dir}/phases.parquet")
    early = phases.where("start_us % 2 = 0")
    for batch, rows in (("a", early), ("b", phases.where("start_us % 2 = 1")), ("b", phases)):
        add_to_summaries(rows, f"{scratch}/days", batch)
    whole = quartiles_by_range(daily_sketches(phases), [(0, 400)]).first()
    assert quartiles_by_range(read_summaries(spark, f"{scratch}/days"), [(0, 400)]).first().n == whole.n
