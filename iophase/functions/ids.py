"""Expressions over the id lists of a phase (patterns, jobs, days).

Stored lists may be unordered and may repeat an id; every question reads them as
sets, so these helpers de-duplicate before counting or combining.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_set(c: Column | str) -> Column:
    """The list as an ascending array without repeats."""
    return F.array_sort(F.array_distinct(_col(c)))


def id_count(c: Column | str) -> Column:
    """Number of distinct ids in the list, 0 for an empty list."""
    return F.size(F.array_distinct(_col(c)))


def is_busy(patterns: Column | str = "patterns") -> Column:
    """A phase is busy when at least one access pattern is active."""
    return F.size(_col(patterns)) > 0


def is_idle(patterns: Column | str = "patterns") -> Column:
    return F.size(_col(patterns)) == 0


def combo_key(ids: Column | str) -> Column:
    """Canonical key of an id set: ids in ascending numeric order joined by 'p'.

    ``[10, 2, 0, 1]`` gives ``'0p1p2p10'``.
    """
    return F.array_join(F.array_sort(_col(ids)).cast("array<string>"), "p")
