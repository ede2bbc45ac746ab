"""Words of many texts at once as numpy arrays: where they lie and their 64-bit hashes."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this size; a task needs some hundred times as much.
CHUNK_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A random 64-bit value per byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


@lru_cache(maxsize=2)
def powers(count: int, base: int = _ODD) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64."""
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def prefix_hashes(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums H and inverse powers R: (H[e] - H[s]) * R[s] hashes data[s:e]."""
    size = max(CHUNK_BYTES, 1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(size)[: len(data)], out=sums[1:])
    return sums, powers(size, pow(_ODD, -1, 1 << 64))[: len(data) + 1]


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch in UTF-8; null counts as empty."""
    return [v or b"" for v in batch.column(column).cast(pa.binary()).to_pylist()]


@lru_cache(maxsize=1)
def _trim():
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda pad: None)


def give_back() -> None:
    """Return freed memory to the system: workers live on, and others may need it."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def slices(batches: Iterable, rows: int = 1000) -> Iterator:
    """The same rows in smaller batches, so that results are handed on sooner."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
        give_back()


def chunks(texts: Iterable[bytes], size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Runs of whole texts of about ``size`` bytes; a longer text is alone."""
    held, total = [], 0
    for text in texts:
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text)
    if held:
        yield held
    del held
    give_back()


def _lower_values() -> np.ndarray:
    values = byte_values().copy()
    values[65:91] = values[97:123]
    return values


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where each text's words begin (and end).

    Words are separated by blanks, tabs and line breaks (bytes 9 to 13 and 32).
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    blank = _SPACE[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums, inverse = prefix_hashes(data, _lower_values())
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``words``-word shingles of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, at = word_hashes(texts)
    short = max(0, len(hashes) - words + 1)
    rolled = np.zeros(short, np.uint64)
    for k in range(words):
        rolled = rolled * np.uint64(_ODD) + hashes[k: k + short]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(rolled[a: b - words + 1]))
        else:
            value = b - a
            for h in hashes[a:b].tolist():
                value = (value * _ODD + h) & _MASK
            sets.append(mix(np.array([value] * (b > a), np.uint64)))
    return sets
