import os
import random

from iophase.operators.merged_trace import _segments, load_by_hour, merged_trace
from iophase.plans import calendar
from iophase.session import checkpoint_root
from iophase.sources import tables
from iophase.sources.tables import PHASES_SCHEMA

HOUR = 3_600_000_000


def moments(rows):
    """Patterns and jobs of every covered moment, and the day ids of its phases."""
    found = {}
    for start, _, duration, patterns, _, jobs, _, days, _ in rows:
        for t in range(start, start + max(duration, 0)):
            p, j, d = found.setdefault(t, (set(), set(), set()))
            if patterns:
                p.update(patterns)
                j.update(jobs)
                d.update(days)
    return found


def brute_force(rows):
    found, merged = moments(rows), []
    for t in sorted(found):
        p, j, d = found[t]
        if merged and merged[-1][1] == t and merged[-1][2:4] == [p, j]:
            merged[-1][1] = t + 1
            merged[-1][4] |= d
        else:
            merged.append([t, t + 1, p, j, set(d)])
    return [(s, e, e - s, sorted(p), len(p), sorted(j), len(j), sorted(d), len(d))
            for s, e, p, j, d in merged]


def listed(df):
    return sorted(map(tuple, df.collect()))


def test_merged_trace_equals_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(60):
        patterns = rng.choice([[], [1], [2, 1], [3, 3]])
        rows.append((rng.randrange(400), None, rng.choice([-3, 0, 1, 5, 20, 90]), patterns, 0,
                     rng.choices([7, 8, 9], k=rng.randint(0, 2)) if patterns else [], 0,
                     rng.choices([1, 2], k=1) if patterns else [], 0))
    table = spark.createDataFrame(rows + rows[:5], PHASES_SCHEMA)
    for stretch in (7, 50, 10_000):
        merged = merged_trace(table, stretch)
        assert listed(merged) == brute_force(rows)
    assert listed(merged_trace(merged)) == brute_force(rows)
    assert merged_trace(table.where("false")).count() == 0


def test_load_is_split_by_hour(spark):
    rows = [(HOUR - 10, 2 * HOUR + 5, HOUR + 15, [1], 1, [7, 8], 2, [], 0),
            (2 * HOUR + 5, 2 * HOUR + 9, 4, [], 0, [], 0, [], 0),
            (2 * HOUR + 9, 2 * HOUR + 10, 1, [1], 1, [], 0, [], 0)]
    found = load_by_hour(spark.createDataFrame(rows, PHASES_SCHEMA))
    assert listed(found) == [(0, 10, 20, 2), (1, HOUR, 2 * HOUR, 2), (2, 6, 10, 2)]


def test_load_does_not_store_the_merged_trace(spark, small_dir, scratch):
    want = listed(load_by_hour(calendar.trace_merge_sources(spark, small_dir, scratch)))
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    assert listed(calendar.storage_load_by_hour(spark, small_dir)) == want != []
    made = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert made == {"merged-stretches"}


def test_phases_are_shuffled_once_to_their_stretches(spark, small_dir):
    segments = _segments(tables.phases(spark, small_dir), 600_000_000)
    plan = segments._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
