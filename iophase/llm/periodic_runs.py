"""Stretches of text that repeat one group of words over and over.

A run is a stretch of consecutive words with a smallest period: words that lie so far
apart are identical, and no neighbouring word continues the pattern. Such loops come from
generated pages, broken exports and models that got stuck.

Runs of one text are found from its suffixes, in order. Neighbouring suffixes are joined by
decreasing length of what they share, so that at each length a class holds the positions
where one passage begins. When two classes meet, positions that become neighbours and lie
closer together than their common passage is long are one period of a run apart.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iophase.llm.tokens import chunks, mix

#: A run has at least so many words, and repeats its period at least so often.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Words shared by two places of a run one period apart, at the least.
_SHARED = LEAST_WORDS - 1

Run = tuple[int, int, int]


def _repeating(words: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Numbers of texts in which some ``_SHARED`` consecutive words occur twice.

    A few others may be among them, as words are compared by 64 bits less those that hold
    the text's number.
    """
    if len(words) < _SHARED:
        return np.zeros(0, np.int64)
    count = len(words) - _SHARED + 1
    grams = np.zeros(count, np.uint64)
    for k in range(_SHARED):
        grams = mix(grams + words[k: k + count].astype(np.uint64) + np.uint64(1))
    bits = np.uint64(max(1, texts.bit_length()))
    whole = text[:count] == text[_SHARED - 1:]
    grams = ((grams >> bits) | (text[:count].astype(np.uint64) << (np.uint64(64) - bits)))[whole]
    grams.sort()
    twice = grams[1:][grams[1:] == grams[:-1]]
    return np.unique(twice >> (np.uint64(64) - bits)).astype(np.int64)


def shared_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``symbols`` in order, and how many symbols each shares with the next.

    ``symbols`` are numbers from 0 up; the last one occurs only there. Suffixes are sorted
    by their first few symbols, then by twice as many at a time, as long as some are equal.
    """
    size = len(symbols)
    bits = int(symbols.max()).bit_length() + 1
    width = max(1, 62 // bits)
    padded = np.append(symbols + 1, np.zeros(width, np.int64))
    keys = np.zeros(size, np.int64)
    for k in range(width):
        keys = (keys << bits) | padded[k: k + size]

    rank = np.empty(size, np.int64)
    active = np.arange(size)
    base = np.zeros(size, np.int64)
    levels = []
    length = width
    while True:
        order = np.argsort(keys, kind="stable")
        active, base, keys = active[order], base[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
        # A group keeps its place among all suffixes: the place of its first member.
        group = np.ones(len(keys), bool)
        group[1:] = base[1:] != base[:-1]
        start = np.maximum.accumulate(np.where(group, np.arange(len(keys)), 0))
        rank[active] = base + first - start
        levels.append((length, rank.copy()))
        several = ~new
        several[:-1] |= ~new[1:]
        active = active[several]
        if not len(active):
            break
        base = rank[active]
        keys = base * (size + 1) + rank[np.minimum(active + length, size - 1)]
        length *= 2

    order = np.argsort(rank)
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size - 1, np.int64)
    for length, ranks in reversed(levels):
        same = ranks[np.minimum(left, size - 1)] == ranks[np.minimum(right, size - 1)]
        same &= (left < size) & (right < size)
        step = same * length
        shared, left, right = shared + step, left + step, right + step
    for _ in range(width - 1):
        same = symbols[np.minimum(left, size - 1)] == symbols[np.minimum(right, size - 1)]
        shared, left, right = shared + same, left + same, right + same
    return order, shared


def runs_of(symbols: np.ndarray) -> list[Run]:
    """``start, length, period`` of every run in ``symbols``, by start, then period.

    Any symbol that may not be part of a run, such as a mark between texts, must be unique.
    """
    order, shared = shared_prefixes(symbols)
    edges = np.flatnonzero(shared >= _SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    owner: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    found: dict[tuple[int, int], int] = {}

    def root(x: int) -> int:
        while (up := owner.setdefault(x, x)) != x:
            owner[x] = x = owner[up]
        return x

    for a, b, common in zip(order[edges].tolist(), order[edges + 1].tolist(),
                            shared[edges].tolist(), strict=True):
        a, b = root(a), root(b)
        large, small = places.pop(a, None) or [a], places.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        furthest = common // (LEAST_REPEATS - 1)
        for x in small:
            at = bisect_left(large, x)
            near = [(y, x) for y in large[at - 1: at]] + [(x, y) for y in large[at: at + 1]]
            for low, high in near:
                if high - low <= furthest:
                    key = high + common, high - low
                    found[key] = min(found.get(key, low), low)
        for x in small:
            insort(large, x)
        owner[b] = a
        places[a] = large

    # Of places not yet neighbours when their classes met, some lie several periods apart.
    runs, earliest = [], {}
    for (end, period), start in sorted(found.items()):
        if start < earliest.get(end, start + 1) and end - start >= LEAST_WORDS:
            runs.append((start, end - start, period))
        earliest[end] = min(start, earliest.get(end, start))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def loops(texts: list[bytes]) -> Iterator[tuple[list[Run], bytes]]:
    """For each text its runs and what is left when each run keeps its first period."""
    split = [t.split() for t in texts]
    counts = np.array([len(w) for w in split])
    text = np.repeat(np.arange(len(split)), counts)
    flat = pa.array([w for words in split for w in words], pa.binary())
    words = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(counts)
    chosen = _repeating(words, text, len(texts)).tolist()
    runs: dict[int, list[Run]] = {}
    for number in chosen:
        own = words[ends[number] - counts[number]: ends[number]]
        _, own = np.unique(own, return_inverse=True)
        runs[number] = runs_of(np.append(own, own.max() + 1))
    for number, parts in enumerate(split):
        found = runs.get(number, [])
        if found:
            edges = np.zeros(len(parts) + 1, np.int64)
            for start, length, period in found:
                edges[start + period] += 1
                edges[start + length] -= 1
            parts = compress(parts, (np.cumsum(edges[:-1]) == 0).tolist())
        yield found, b" ".join(parts)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_LOOPS = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def find_loops(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row, from its whole text.

    Words are separated by blanks, tabs and line breaks (bytes 9 to 13 and 32). ``runs`` are
    all stretches of at least six words that repeat a group of words at least four times:
    ``start`` (word number from 0), ``length`` and ``period`` in words, by start, then
    period. ``collapsed`` is the text in which every run keeps its first period only, with
    one blank between words. Null texts and texts without words have no runs and an empty
    ``collapsed``. Input columns of these two names are replaced.

    Every text is handled where it is read, without a shuffle; a task needs about a hundred
    times the memory of its longest text's words.
    """

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                 "collapsed string")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (value.as_py() or b"" for value in batch.cast(pa.binary()))
            rows = [{"runs": [dict(zip(("start", "length", "period"), run, strict=True))
                              for run in found], "collapsed": left.decode()}
                    for chunk in chunks(texts) for found, left in loops(chunk)]
            yield pa.array(rows, _LOOPS)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    column = F.col(text) if isinstance(text, str) else text
    out = docs.select(*kept, scan(column).alias("_loops"))
    return out.select(*kept, "_loops.runs", "_loops.collapsed")
