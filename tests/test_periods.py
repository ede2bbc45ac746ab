import random

import pytest

from iophase.operators.periods import idle_gap_by_day, job_access_periods, merged_periods
from iophase.sources.tables import PHASES_SCHEMA

DAY = 86_400_000_000


def brute_force(rows):
    """Periods by marking every single moment."""
    moments = {}
    for key, start, end in rows:
        moments.setdefault(key, set()).update(range(start, end))
    found = []
    for key, covered in moments.items():
        starts = sorted(t for t in covered if t - 1 not in covered)
        ends = sorted(t + 1 for t in covered if t + 1 not in covered)
        found += [(key, a, b) for a, b in zip(starts, ends, strict=True)]
    return sorted(found)


def test_periods_across_stretches_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [("a", 0, 90), ("a", 100, 101), ("b", 5, 6), ("b", 5, 6), ("b", 6, 45), ("b", 46, 47)]
    for key in "cdefgh":
        rows += [(key, s, s + rng.choice([1, 2, 3, 40])) for s in rng.sample(range(300), 25)]
    table = spark.createDataFrame(rows, "k string, start_us bigint, end_us bigint")
    for stretch in (1, 10, 1000):
        found = merged_periods(table, "k", stretch_us=stretch)
        assert sorted(map(tuple, found.collect())) == brute_force(rows)


def phase(start, duration, patterns, jobs):
    return (start, None, duration, patterns, len(patterns), jobs, len(jobs), [], 0)


def test_idle_time_is_split_at_midnight_and_counted_once(spark):
    rows = [phase(DAY - 100, 300, [], []), phase(DAY - 100, 300, [], []),
            phase(DAY - 50, 60, [1], [7]), phase(DAY + 150, 100, [], []),
            phase(3 * DAY + 5, 0, [], []), phase(4 * DAY, 10, [1], [7, 7])]
    table = spark.createDataFrame(rows, PHASES_SCHEMA)
    assert sorted(map(tuple, idle_gap_by_day(table).collect())) == [
        (0, DAY - 100, 300, 50), (1, DAY + 150, 100, 240), (3, 3 * DAY + 5, 0, 0)]
    assert sorted(map(tuple, job_access_periods(table).collect())) == [
        (7, DAY - 50, DAY + 10), (7, 4 * DAY, 4 * DAY + 10)]
    none = table.where("false")
    assert job_access_periods(none).count() == idle_gap_by_day(none).count() == 0
