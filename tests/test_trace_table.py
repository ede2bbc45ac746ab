from iophase.operators.phases import busy
from iophase.plans import release, usage
from iophase.sources import tables
from iophase.sources.tables import PHASES_SCHEMA
from tests.test_periods import phase


def listed(df):
    return sorted(map(tuple, df.collect()), key=str)


def totals_of(phases):
    return busy(phases).selectExpr("explode(jobs) AS job_id", "duration_us").groupBy("job_id").agg(
        {"*": "count", "duration_us": "sum"}).selectExpr(
        "job_id", "`count(1)` AS n_phases", "`sum(duration_us)` AS total_us")


def test_release_hides_jobs_and_keeps_answers(spark, small_dir, scratch):
    key = release.trace_release(spark, small_dir, f"{scratch}/out", f"{scratch}/key", secret="s")
    rows = sorted(key.collect())
    assert sorted(r.released_id for r in rows) == list(range(1, len(rows) + 1))
    assert [r.released_id for r in rows] != sorted(r.released_id for r in rows)
    want = {r.job_id: r.total_us for r in usage.job_totals(spark, small_dir).collect()}
    assert {r.job_id: r.total_us for r in rows if r.total_us is not None} == want
    known = {r.job_id for r in tables.jobs(spark, small_dir).collect()}
    assert {r.job_id for r in rows} == known | set(want)

    text = [r.value for r in spark.read.text(f"{scratch}/out").collect()]
    lines = [line for line in text if not line.startswith("start;")]
    assert len(lines) == tables.phases(spark, small_dir).count() < len(text)
    assert all(len(line.split(";")) == 9 for line in text)
    used = {i for line in lines for i in line.split(";")[5].split(",")}
    assert not used & {str(i) for i in known if i > len(rows)}
    again = release.released_ids(key.select("job_id"), "s")
    assert listed(again) == listed(key.select("job_id", "released_id"))
    assert listed(release.released_ids(key.select("job_id"), "t")) != listed(again)


def test_released_lines_are_not_joined_by_lists_of_jobs(spark):
    rows = [phase(3, 2, [4, 1], [30, 10, 30]), phase(5, 1, [], []), phase(6, 1, [1], [20])]
    key = spark.createDataFrame([(10, 2), (20, 3), (30, 1)], "job_id BIGINT, released_id BIGINT")
    found = release.release_lines(spark.createDataFrame(rows, PHASES_SCHEMA), key)
    assert "[jobs#" not in found._jdf.queryExecution().executedPlan().toString().split("Join")[1][:20]
    assert sorted(r.jobs for r in found.collect()) == ["-1", "1,2,1", "3"]
