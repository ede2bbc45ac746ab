import random
import re

import numpy as np
import pytest
from iophase.operators.jobs import job_activity
from iophase.plans import usage
from iophase.sources.tables import PHASES_SCHEMA
from tests.test_periods import phase


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_patterns_of_a_job_are_counted_without_a_row_for_each(spark):
    ids = [0, 1, 63, 64, 65, 127, 128, 5000, 2**31 - 1]
    rows = [phase(i, 2, [p, 1], [7]) for i, p in enumerate(ids)]
    names = spark.createDataFrame([(7, "log")], "job_id BIGINT, job_name STRING")
    found = job_activity(spark.createDataFrame(rows, PHASES_SCHEMA), names)
    assert not re.search(r"hashpartitioning\([^)]*pattern_id", plan_of(found))
    assert [tuple(r) for r in found.collect()] == [
        (7, "log", len(ids), 2 * len(ids), 0, len(ids) + 1, len(ids))]


def spread(points, weights, groups):
    """Squared distances to the groups' means, and the share of points nearer to another."""
    means = np.array([np.average(points[groups == g], axis=0, weights=weights[groups == g])
                      for g in range(groups.max() + 1)])
    away = ((points[:, None] - means) ** 2).sum(axis=2)
    own = away[np.arange(len(points)), groups]
    astray = (own > away.min(axis=1) + 1e-9) @ weights / weights.sum()
    return own @ weights, astray, means


def best_of_many(points, weights, k, rng):
    """The least spread that plain k-means reaches from many random starts."""
    least = np.inf
    for _ in range(60):
        means = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            groups = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
            means = np.array([np.average(points[groups == g], axis=0, weights=weights[groups == g])
                              if (groups == g).any() else means[g] for g in range(k)])
        least = min(least, ((points - means[groups]) ** 2).sum(axis=1) @ weights)
    return least


def test_times_add_up_to_those_of_all_jobs(spark, odd_dir):
    by_site = usage.site_month_usage(spark, odd_dir).groupBy().sum("total_us").first()[0]
    assert by_site == usage.job_totals(spark, odd_dir).groupBy().sum("total_us").first()[0]
