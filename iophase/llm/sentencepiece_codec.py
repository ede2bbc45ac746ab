"""Encoding and decoding with a SentencePiece BPE model, many words at a time.

Distinct words are merged together in rounds on flat arrays: each round finds the best
pair of every word, merges its occurrences from the left, and drops finished words.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from iophase.llm.tokens import slices

BLANK = "▁"
#: Merged words that a worker remembers, about 80 MB.
CACHED_WORDS = 300_000
CHUNK_CHARS = 1 << 19
_NEVER = np.iinfo(np.int64).max
_SLOT_BITS = 20
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def _slot(keys: np.ndarray) -> np.ndarray:
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class Codec:
    """Exact ``encode`` and ``decode`` of a BPE model with plain white-space rules.

    Models that rewrite characters, trim white space or do not mark it are refused.
    """

    def __init__(self, model: bytes):
        spm = SentencePieceProcessor(model_proto=model)
        probe = " a  Åﬁ "
        if spm.normalize(probe) != BLANK + probe.replace(" ", BLANK):
            raise ValueError("the model normalizes its input")
        size = spm.vocab_size()
        self.pieces = [spm.id_to_piece(i) for i in range(size)]
        special = [spm.is_control(i) or spm.is_unknown(i) or spm.is_byte(i)
                   for i in range(size)]
        plain = {p: i for i, (p, s) in enumerate(zip(self.pieces, special, strict=True)) if not s}
        if any(BLANK in p.lstrip(BLANK) for p in plain):
            raise ValueError("the model has pieces that span words")
        self.byte_ids = np.array([spm.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(spm.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError("the model has no byte pieces")

        # Letters that occur in pieces only, not on their own, follow the vocabulary.
        self.symbols = dict(plain)
        for letter in sorted({c for p in plain for c in p} - plain.keys()):
            self.symbols[letter] = len(self.pieces) + len(self.symbols) - len(plain)
        self.letters = {c: i for c, i in self.symbols.items() if len(c) == 1}
        self.n_symbols = size + len(self.symbols) - len(plain)
        _, order = np.unique([-spm.get_score(i) for i in range(size)], return_inverse=True)
        pairs = [(self.symbols[p[:k]] << 32 | self.symbols[p[k:]], i)
                 for p, i in plain.items() for k in range(1, len(p))
                 if p[:k] in self.symbols and p[k:] in self.symbols]
        pairs.sort()
        self.pair_keys = np.array([k for k, _ in pairs] + [_NEVER])
        self.pair_ids = np.array([i for _, i in pairs] + [0])
        self.pair_ranks = np.append(order[self.pair_ids[:-1]], _NEVER)

        # Letters that stand side by side in some piece, and the end of the list.
        self.neighbours = np.array(sorted({self.symbols[a] << 32 | self.symbols[b] for p in plain
                                           for a, b in zip(p, p[1:], strict=False)}) + [_NEVER])

        slot = _slot(self.pair_keys[:-1])
        self.slots = np.full(1 << _SLOT_BITS, len(pairs))
        self.slots[slot] = np.where(np.bincount(slot)[slot] == 1, np.arange(len(pairs)), -1)

        spoken = [p.replace(BLANK, " ").encode() for p in self.pieces]
        for i, is_special in enumerate(special):
            if is_special:
                spoken[i] = b""
        spoken[spm.unk_id()] = " ⁇ ".encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            spoken[i] = bytes([b])
        self.spoken = spoken
        self.silent = {i for i in range(size) if spm.is_control(i)}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 32 | right
        at = self.slots[_slot(keys)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.searchsorted(self.pair_keys, keys[shared])
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER), self.pair_ids[at]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words laid end to end in ``symbols``; returns both arrays anew."""
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        words = np.arange(len(sizes))
        while len(words):
            starts = np.cumsum(sizes) - sizes
            word = np.repeat(np.arange(len(sizes)), sizes)
            rank, merged = self._rank(symbols, np.append(symbols[1:], 0))
            rank[starts + sizes - 1] = _NEVER
            best = np.minimum.reduceat(rank, starts)
            over = best == _NEVER
            if over.any():
                done.append((words[over], sizes[over], symbols[over[word]]))
                keep = ~over[word]
                symbols, rank, merged = symbols[keep], rank[keep], merged[keep]
                words, sizes, best = words[~over], sizes[~over], best[~over]
                if not len(words):
                    break
                word = np.repeat(np.arange(len(sizes)), sizes)
            hits = np.flatnonzero(rank == best[word])
            # Of overlapping pairs, every other one from the left.
            fresh = np.append(True, np.diff(hits) > 1)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            # A merge can make a pair that is better still. Where one would, merge only the
            # leftmost pair of that word in this round.
            new = merged[hits]
            padded = np.append(symbols, 0)
            after = np.minimum(hits + 2, len(symbols))
            follows = (after < len(symbols)) & (np.append(word, -1)[after] == word[hits])
            before = hits - 1
            left = symbols[before]
            joined = np.append(False, hits[1:] - hits[:-1] == 2)
            left = np.where(joined, np.append(0, new[:-1]), left)
            leads = (hits > 0) & (word[before] == word[hits])
            limit = best[word[hits]]
            better = ((self._rank(new, padded[after])[0] <= limit) & follows) | (
                (self._rank(left, new)[0] <= limit) & leads)
            if better.any():
                careful = np.zeros(len(words), bool)
                careful[word[hits[better]]] = True
                first = np.append(True, word[hits[1:]] != word[hits[:-1]])
                hits = hits[first | ~careful[word[hits]]]
            symbols = symbols.copy()
            symbols[hits] = merged[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            sizes = sizes - np.bincount(word[hits], minlength=len(sizes))
            symbols = symbols[keep]
        order = np.concatenate([w for w, _, _ in done])
        counts = np.concatenate([n for _, n, _ in done])
        flat = np.concatenate([s for _, _, s in done])
        place = np.argsort(order)
        return _gather(flat, np.cumsum(counts) - counts, counts, place), counts[place]

    def _learn(self, words: list[str]) -> None:
        """Merge new words and remember their ids."""
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters, at = np.unique(codes, return_inverse=True)
        # Letters that no piece has get numbers above all symbols: their code points.
        symbols = np.array([self.letters.get(chr(c), self.n_symbols + c)
                            for c in letters.tolist()], np.int64)[at]
        sizes = np.array([len(w) for w in words])
        # No merge crosses two letters that no piece has side by side. Cut there, text without
        # blanks takes few rounds, too.
        keys = symbols[:-1] << 32 | symbols[1:]
        cut = np.append(self.neighbours[np.searchsorted(self.neighbours, keys)] != keys, True)
        cut[np.cumsum(sizes) - 1] = True
        ends = np.flatnonzero(cut) + 1
        parts = np.searchsorted(ends, np.cumsum(sizes) - sizes, side="right")
        merged, sizes = self.merge(symbols, np.diff(ends, prepend=0))
        sizes = np.add.reduceat(sizes, parts)
        if merged.max() >= len(self.pieces):
            merged, sizes = self._spell(merged, sizes)
        first = len(self.known)
        self.known.update(zip(words, range(first, first + len(words)), strict=True))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, merged.astype(np.int32))

    def _spell(self, merged: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace letters without a piece by the ids of their bytes."""
        alone = {i: c for c, i in self.letters.items()}
        parts, lengths = [], np.ones(len(merged), np.int64)
        for k in np.flatnonzero(merged >= len(self.pieces)).tolist():
            symbol = int(merged[k])
            letter = alone[symbol] if symbol < self.n_symbols else chr(symbol - self.n_symbols)
            spelled = self.byte_ids[list(letter.encode("utf-8", "replace"))]
            parts.append((k, spelled))
            lengths[k] = len(spelled)
        flat = np.repeat(merged, lengths)
        starts = np.cumsum(lengths) - lengths
        for k, spelled in parts:
            flat[starts[k]: starts[k] + len(spelled)] = spelled
        return flat, np.add.reduceat(lengths, np.cumsum(sizes) - sizes)

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many each text has."""
        flat, counts = [np.zeros(0, np.int32)], []
        for part in _runs(texts):
            words = [_WORD.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in part]
            every = [w for ws in words for w in ws]
            new = list(set(every).difference(self.known))
            if len(self.known) + len(new) > CACHED_WORDS:
                self._forget()
                new = list(set(every))
            if new:
                self._learn(new)
            at = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
            sizes = np.diff(self.ends)
            flat.append(_gather(self.ids, self.ends[:-1], sizes, at))
            total = np.append(0, np.cumsum(sizes[at]))
            counts.append(np.diff(total[np.cumsum([0, *map(len, words)])]))
        return np.concatenate(flat), np.concatenate([np.zeros(0, np.int64), *counts])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not UTF-8 become U+FFFD each."""
        first = next((i for i in ids if i not in self.silent), None)
        said = b"".join(map(self.spoken.__getitem__, ids))
        text = said.decode("utf-8", "each_byte")
        return text[1:] if first is not None and self.pieces[first].startswith(BLANK) else text


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The runs number ``at`` of ``flat``, end to end."""
    take = sizes[at]
    return flat[np.repeat(starts[at] - np.cumsum(take) + take, take) + np.arange(take.sum())]


def _runs(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text or "")
        if total > CHUNK_CHARS:
            yield held
            held, total = [], 0
    if held:
        yield held


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _shared_model(df: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def with_token_ids(docs: DataFrame, model_file: str, text: str | Column = "text",
                   name: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array, without begin or end ids.

    Null and empty texts have no ids. A column called ``name`` is replaced. The driver
    reads ``model_file`` and broadcasts it (its size is that of the vocabulary).
    """
    model = _shared_model(docs, model_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, counts = _codec(model.value).encode(batch.to_pylist())
            ends = np.append(0, np.cumsum(counts)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

    return docs.withColumn(name, encode(text))


def with_round_trip(docs: DataFrame, model_file: str, text: str | Column = "text",
                    ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add both the token ids of each text and the text that they decode to, in one step.

    As ``with_token_ids`` and ``with_decoded_text``, but each task needs one worker only.
    """
    model = _shared_model(docs, model_file)

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            codec = _codec(model.value)
            flat, counts = codec.encode(batch.to_pylist())
            ends = np.append(0, np.cumsum(counts)).astype(np.int32)
            texts = pa.array((codec.decode(flat[a:b].tolist())
                              for a, b in zip(ends[:-1], ends[1:], strict=True)), pa.string())
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), texts],
                names=["ids", "decoded"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (ids, decoded)]
    column = F.col(text) if isinstance(text, str) else text
    return docs.select(*kept, both(column).alias("_both")).select(
        *kept, F.col("_both.ids").alias(ids), F.col("_both.decoded").alias(decoded))


def with_decoded_text(docs: DataFrame, model_file: str, ids: str | Column = "ids",
                      name: str = "text") -> DataFrame:
    """Add the text of each array of token ids; null for a null array."""
    model = _shared_model(docs, model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codec = _codec(model.value)
            yield pa.array([None if not row.is_valid else codec.decode(row.values.to_numpy().tolist())
                            for row in batch], pa.string())

    return docs.withColumn(name, decode(ids))
