"""Ingest, data quality, per-day and per-job questions against reference SQL."""

import re

import pytest

from iophase.operators import quality
from iophase.sources.tables import PHASES_SCHEMA
from tests.test_periods import phase


@pytest.fixture()
def copies(spark, monkeypatch):
    """60 different phases, 20 of them twice, and one that comes 50 times."""
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 30)
    rows = [phase(i, 1, [1], [i]) for i in range(60)]
    rows += rows[:20] + [phase(99, 1, [2], [5])] * 50
    return spark.createDataFrame(rows, PHASES_SCHEMA)


def test_copies_are_found_in_tasks_of_bounded_size(copies):
    single = quality.dedup(copies)
    assert single.count() == single.distinct().count() == 61
    plan = single._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(start_us.*, 5\), REPARTITION_BY_NUM", plan)


def test_checks_do_not_group_whole_rows(spark, copies):
    patterns = spark.createDataFrame([(1, "a")], "pattern_id INT, pattern_name STRING")
    found = quality.quality_checks(copies, patterns)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "copies" not in plan
    counts = {r.check: r.n_rows for r in found.collect()}
    assert counts["repeated_row"] == 69 and counts["unknown_pattern"] == 50
