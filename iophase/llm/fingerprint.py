"""Threshold-scaled document sketches, built from column functions alone.

A sketch keeps every word-shingle hash below a fixed share of the hash range. Sketches
of parts therefore merge to the sketch of their union, and a short document can be
compared with a very long one that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _settle(hashes: Column, share: float) -> Column:
    """The hashes below the threshold; if there are none, the smallest of all."""
    limit = int(-(2**31) + share * 2**32)
    return _let(F.array_sort(F.array_distinct(hashes)), lambda h: _let(
        F.filter(h, lambda x: x < limit),
        lambda low: F.when(F.size(low) > 0, low).otherwise(F.slice(h, 1, 1))))


def sketch(text: Column, words: int = SHINGLE_WORDS, share: float = KEPT_SHARE) -> Column:
    """Sorted distinct 32-bit shingle hashes in the lowest ``share`` of the range.

    Words are separated by white space and lower-cased. A text with fewer words than a
    shingle is one shingle. If no hash lies below the threshold, the smallest one is kept,
    so only a null text or one without words has an empty sketch.
    """
    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.hash(
            *[F.get(w, i + k) for k in range(words)]))

    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return _let(found, lambda w: F.when(F.size(w) == 0, F.array().cast("array<int>"))
                .otherwise(_settle(hashes(w), share)))


def merge(a: Column, b: Column, share: float = KEPT_SHARE) -> Column:
    """The sketch of two documents taken together, from their sketches."""
    return _settle(F.concat(a, b), share)


def similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches are equal."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a`` that ``b`` holds; an empty ``a`` is held by all."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(fingerprint: Column) -> Column:
    """A sketch as a string of 8 hexadecimal digits per hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(
        F.hex(h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
