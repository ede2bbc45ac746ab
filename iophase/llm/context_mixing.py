"""A byte model that mixes bit predictors of several context lengths with gated weights.

Each byte is predicted bit by bit. For every bit and context length, the corpus counts tell
how often it was 0 or 1 after the same last bytes. Their predictions, as log odds, are
summed with weights that depend on the bit's place and on how long a context is known. A
last table, read by the byte's bits so far, corrects the mixed odds. Weights and corrections
are learned on texts that the counts leave out in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Contexts: so many of the last bytes.
ORDERS = (1, 2, 3, 4)
_LIMIT = 12.0
_STEPS = 33
_BLOCK = 1 << 20
_AT_ONCE = 1 << 17
_PRIOR = 0.3
_ROUNDS = 3


def codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the four before it as one number, and where each text begins.

    Each text is followed by an end mark, byte 0, and preceded by nothing.
    """
    data = np.frombuffer(b"".join([b"\0\0\0\0" + t + b"\0" for t in texts]), np.uint8)
    wide = data.astype(np.uint64)
    found = np.zeros(len(data), np.uint64)
    for back in range(max(ORDERS) + 1):
        found[4:] |= wide[4 - back: len(data) - back] << np.uint64(8 * back)
    sizes = np.array([len(t) + 5 for t in texts])
    begins = np.cumsum(sizes) - sizes
    keep = np.ones(len(data), bool)
    keep[(begins[:, None] + np.arange(4)).ravel()] = False
    return found[keep], np.cumsum(sizes - 4) - (sizes - 4)


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of up to 2**20 codes: where each first stands, how often, and each one's rank."""
    shift = np.uint64(20)
    order = np.sort(names << shift | np.arange(len(names), dtype=np.uint64))
    new = np.append(True, order[1:] >> shift != order[:-1] >> shift)
    place = (order & np.uint64(_BLOCK - 1)).astype(np.int64)
    which = np.empty(len(names), np.int64)
    which[place] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    return place[first], np.diff(first, append=len(names)), which


def tally(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The different codes of ``texts`` and how often each occurs, block by block."""
    found, _ = codes(texts)
    names, often = [], []
    for k in range(0, len(found), _BLOCK):
        part = found[k: k + _BLOCK]
        first, n, _ = distinct(part)
        names.append(part[first])
        often.append(n)
    return np.concatenate(names), np.concatenate(often)


def add_up(names: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different names in order, and the sum of ``often`` of each."""
    if not len(names):
        return names, often
    order = np.argsort(names)
    names = names[order]
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    return names[first], np.add.reduceat(often[order], first)


def gram(found: np.ndarray, order: int) -> np.ndarray:
    """Names of each code's last byte with the ``order`` bytes before it.

    Names that differ in their last 8 bits alone share a context.
    """
    return found & np.uint64((1 << 8 * (order + 1)) - 1) | np.uint64(order << 40)


def grams(found: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names for all context lengths, and how often each occurs."""
    parts = [add_up(gram(found, n), often) for n in ORDERS]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


class Counts:
    """How often each byte followed each context, for the contexts that are asked for."""

    def __init__(self, names: np.ndarray, often: np.ndarray):
        order = np.argsort(names)
        self.names = names[order]
        self.sums = np.append(0, np.cumsum(often[order], dtype=np.int64))

    def bits(self, found: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per bit of the last byte: its place, the bits before it, how often it was 0 and
        1 after each context, and the bit."""
        byte = (found & np.uint64(255)).astype(np.int64)
        start = np.array([gram(found, n) & ~np.uint64(255) for n in ORDERS])
        low = np.searchsorted(self.names, start)
        high = np.searchsorted(self.names, start + np.uint64(256))
        for place in range(8):
            before = byte >> (8 - place)
            split = ((2 * before + 1) << (7 - place)).astype(np.uint64)
            middle = np.searchsorted(self.names, start + split)
            bit = (byte >> (7 - place)) & 1
            seen = np.array([self.sums[middle] - self.sums[low], self.sums[high] - self.sums[middle]])
            yield place, (1 << place) | before, seen, bit
            low, high = np.where(bit, middle, low), np.where(bit, high, middle)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -_LIMIT, _LIMIT)))


def _inputs(place: int, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight set that applies, by how well the longest contexts are known, and the
    log odds after each context."""
    known = np.digitize(seen[:, -2:].sum(axis=0), (1, 8, 64))
    odds = np.clip(np.log((seen[1] + 0.05) / (seen[0] + 0.05)), -_LIMIT, _LIMIT)
    return (place * 4 + known[0]) * 4 + known[1], odds


class Mixer:
    """Turns the log odds after all contexts into one probability.

    ``values`` holds the weight sets and then the corrections.
    """

    def __init__(self, values: np.ndarray | None = None):
        self.grid = np.linspace(-_LIMIT, _LIMIT, _STEPS)
        n = 8 * 16 * len(ORDERS)
        self.values = np.append(np.full(n, _PRIOR), np.tile(self.grid, 256)) if values is None else values
        self.weights = self.values[:n].reshape(-1, len(ORDERS))
        self.refined = self.values[n:].reshape(256, _STEPS)

    def mixed(self, gate: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return np.clip(sum(self.weights[gate, n] * row for n, row in enumerate(inputs)),
                       -_LIMIT, _LIMIT)

    def corrected(self, so_far: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Corrected odds; the lower of the two neighbouring entries used, the upper's share."""
        at = (odds + _LIMIT) * ((_STEPS - 1) / (2 * _LIMIT))
        low = np.minimum(at.astype(np.int64), _STEPS - 2)
        share = at - low
        return (self.refined[so_far, low] * (1 - share) + self.refined[so_far, low + 1] * share,
                low, share)

    def learn(self, counts: Counts, found: np.ndarray, often: np.ndarray) -> np.ndarray:
        """Fit to codes that occur ``often``; returns how many bits each value has seen.

        A bit's odds depend on its code alone, so equal codes are worked out once and weigh
        as often as they occur. Each bit is taken out of the counts before it is predicted.
        """
        told = np.zeros(len(self.values))
        told_weights = told[:self.weights.size].reshape(self.weights.shape)
        told_refined = told[self.weights.size:]
        for place, so_far, seen, bit in counts.bits(found):
            seen[bit, :, np.arange(len(bit))] -= 1
            gate, inputs = _inputs(place, np.maximum(seen, 0))
            self._fit_weights(gate, inputs, bit, often)
            told_weights += np.bincount(gate, often, len(self.weights))[:, None]
            odds = self.mixed(gate, inputs)
            for _ in range(_ROUNDS):
                fixed, low, share = self.corrected(so_far, odds)
                chance = _squash(fixed)
                at = np.concatenate([so_far * _STEPS + low, so_far * _STEPS + low + 1])
                part = np.concatenate([1 - share, share]) * np.tile(often, 2)
                total = lambda x: np.bincount(at, part * np.tile(x, 2), self.refined.size)
                step = total(bit - chance) / (total(chance * (1 - chance)) + 5)
                self.refined += np.clip(step, -1, 1).reshape(self.refined.shape)
            told_refined += np.bincount(at, part, self.refined.size)
        return told

    def _fit_weights(self, gate: np.ndarray, inputs: np.ndarray, bit: np.ndarray,
                     often: np.ndarray) -> None:
        """Newton's method for all weight sets at once, held to where they began."""
        n = len(inputs)
        for _ in range(_ROUNDS):
            chance = _squash(self.mixed(gate, inputs))
            off, bend = often * (bit - chance), often * chance * (1 - chance)
            slope = np.array([np.bincount(gate, off * x, len(self.weights)) for x in inputs]).T
            curve = np.empty((len(self.weights), n, n))
            for a in range(n):
                bent = bend * inputs[a]
                for b in range(a + 1):
                    curve[:, a, b] = curve[:, b, a] = np.bincount(
                        gate, bent * inputs[b], len(self.weights))
            used = np.unique(gate)
            slope = slope[used] + 5 * (_PRIOR - self.weights[used])
            step = np.linalg.solve(curve[used] + 5 * np.eye(n), slope[:, :, None])[:, :, 0]
            self.weights[used] += np.clip(step, -0.3, 0.3)


class Scorer:
    """Probabilities of texts, from the counts after their contexts and a mixer."""

    def __init__(self, counts: Counts, mixer: Mixer):
        self.counts, self.mixer = counts, mixer
        self.recent_codes = np.full(_BLOCK, np.iinfo(np.uint64).max, np.uint64)
        self.recent = np.zeros(_BLOCK)

    def of_codes(self, found: np.ndarray) -> np.ndarray:
        """log10 of the probability of each code's last byte after the others."""
        total = np.zeros(len(found))
        for place, so_far, seen, bit in self.counts.bits(found):
            odds = self.mixer.mixed(*_inputs(place, seen))
            chance = (_squash(odds) + _squash(self.mixer.corrected(so_far, odds)[0])) / 2
            total += np.log10(np.where(bit == 1, chance, 1 - chance))
        return total

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """log10 of the probability of each whole text with its end mark.

        A byte's probability depends on it and the four before it only, so it is worked
        out once and looked up again while its place in the table is not taken over.
        """
        found, begins = codes(texts)
        scores = np.empty(len(found))
        for k in range(0, len(scores), _BLOCK):
            part = found[k: k + _BLOCK]
            slot = (part * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
            score = self.recent[slot]
            new = np.flatnonzero(self.recent_codes[slot] != part)
            if len(new):
                first, _, which = distinct(part[new])
                codes_of = part[new[first]]
                score[new] = np.concatenate([self.of_codes(codes_of[a: a + _AT_ONCE]) for a in
                                             range(0, len(codes_of), _AT_ONCE)])[which]
                self.recent_codes[slot[new]] = part[new]
                self.recent[slot[new]] = score[new]
            scores[k: k + _BLOCK] = score
        return np.add.reduceat(scores, begins) if len(begins) else scores
