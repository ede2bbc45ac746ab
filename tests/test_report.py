import re

import pytest

from iophase.plans import distributions, report, usage

SUMMARIES = {"Q1a": "busy_duration", "Q1b": "idle_duration", "Q2 ": "pattern_count",
             "Q3 ": "job_count", "Q4a": "job_time"}


def test_report_is_ordered_and_complete(spark, small_dir, scratch):
    lines = [r.line for r in report.report_export(spark, small_dir, f"{scratch}/r").collect()]
    titles = [x for x in lines if x.startswith("=====")]
    assert titles[0].startswith("===== Q1a") and titles[-1].startswith("===== Q6b")
    first = lines.index(titles[0])
    assert lines[first + 1].startswith("Count : ")
    hist = [x for x in lines[first:lines.index(titles[1])] if x.startswith("[")]
    assert len(hist) == 10 and hist[-1].split(" : ")[0].endswith("]")
    assert all(h.split(" : ")[0].endswith(")") for h in hist[:-1])


def by_title(lines):
    sections = {}
    for line in lines:
        if line.startswith("====="):
            sections[line[6:9]] = held = []
        else:
            held.append(line)
    return sections


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_report_shows_the_numbers_of_the_queries(spark, tables, request, scratch):
    data_dir = request.getfixturevalue(tables)
    got = by_title(r.line for r in report.report_export(spark, data_dir, f"{scratch}/n").collect())
    for title, name in SUMMARIES.items():
        numbers = getattr(distributions, f"{name}_summary")(spark, data_dir).first()
        assert [x.split(" : ")[1] for x in got[title][:7]] == [str(numbers[c]) for c in (
            "n", "min_value", "max_value", "avg_value", "q1", "median", "q3")]
        bins = getattr(distributions, f"{name}_histogram")(spark, data_dir).orderBy("bin").collect()
        assert [[float(v) for v in re.findall(r"-?[\d.]+(?:E-?\d+)?", x)]
                for x in got[title][7:]] == [[b.lo, b.hi, b.n, b.pct] for b in bins]
    top = usage.top_jobs(spark, data_dir).orderBy("rank").collect()
    assert got["Q4b"] == [f"{r['rank']} : {r.job_id} ({r.total_us})" for r in top]
    assert got["Q5 "][0] == f"Duration (us) : {usage.idle_total(spark, data_dir).first().total_us}"
    top = usage.top_patterns(spark, data_dir).orderBy("rank").collect()
    assert got["Q6b"] == [f"{r['rank']} : {r.pattern_name} ({r.total_us})" for r in top]


def test_one_part_of_a_question(spark, small_dir, scratch):
    path = report.run_question(spark, "q1b", small_dir, f"{scratch}/q1b")
    lines = [r.value for r in spark.read.text(path).collect()]
    idle = distributions.idle_duration_summary(spark, small_dir).first()
    assert lines[0].startswith("===== Q1b") and lines[1] == f"Count : {idle.n}"
    assert sum(x.startswith("=====") for x in lines) == 1


def test_question_commands(spark, small_dir, scratch):
    out = report.run_question(spark, "q7", small_dir, f"{scratch}/q7", "10,2,0,1")
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert all(x.startswith("[") and x.endswith("]") for x in got)
    with pytest.raises(ValueError):
        report.run_question(spark, "q9", small_dir, f"{scratch}/q9")
    lines = report.question_commands(spark, small_dir, f"{scratch}/all")
    assert {r.question for r in lines.select("question").distinct().collect()} >= {
        "q1", "q2", "q3", "q4", "q5", "q6"}
