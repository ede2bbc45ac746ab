"""Equal keys in sorted rows that arrive in batches."""

from __future__ import annotations

import numpy as np


class SharedKeys:
    """Picks the rows whose key occurs in two rows or more.

    Rows are columns of an integer array, sorted by their first ``width`` entries, the
    key. Between batches one row is held, however long the run of a key is.
    """

    def __init__(self, width: int):
        self.width = width
        self.last: np.ndarray | None = None
        self.told = False

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        if self.last is not None:
            rows = np.hstack([self.last, rows])
        if not rows.shape[1]:
            return rows
        same = (rows[: self.width, 1:] == rows[: self.width, :-1]).all(axis=0)
        several = np.zeros(rows.shape[1], bool)
        several[1:] |= same
        several[:-1] |= same
        told = bool(several[-1]) or (self.told and rows.shape[1] == 1)
        several[0] &= not self.told
        self.last, self.told = rows[:, -1:], told
        return rows[:, several]


class NewKeys:
    """Picks the first row of every key, or with ``repeats`` all but the first."""

    def __init__(self, width: int, repeats: bool = False):
        self.width, self.repeats = width, repeats
        self.last: np.ndarray | None = None

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        if not rows.shape[1]:
            return rows
        keys = rows[: self.width]
        new = np.ones(rows.shape[1], bool)
        new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        new[0] = self.last is None or (self.last != keys[:, 0]).any()
        self.last = keys[:, -1].copy()
        return rows[:, ~new if self.repeats else new]
