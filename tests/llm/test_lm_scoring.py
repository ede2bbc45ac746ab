import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from iophase.llm import context_mixing
from iophase.llm.lm_scoring import _learn_mixer, score_documents
from iophase.sources.tables import read_table


def test_base_scores_equal_plain_counting(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    rows = [(r["doc_id"], (r["text"] or "").encode().lower().split() + [None]) for r in docs.collect()]
    counts = Counter(w for i, words in rows if i % 5 for w in words)
    total = sum(counts.values())
    got = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    assert len(got) == len(rows)
    for doc_id, words in rows:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        row = got[doc_id]
        assert abs(row["base_score"] - base) < 1e-6 * len(words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(words), sum(counts[w] > 0 for w in words), total)
    held = [r for r in got.values() if not r["learn"]]
    bits = -sum(r["score"] for r in held) / math.log10(2) / sum(r["n_bytes"] for r in held)
    assert 1 < bits < 3.2


def test_next_byte_probabilities_add_up_to_one():
    texts = [b"the cat sat on the mat", b"the dog sat on the log"] * 20
    found, often = context_mixing.add_up(*context_mixing.tally(texts))
    counts = context_mixing.Counts(*context_mixing.grams(found, often))
    mixer = context_mixing.Mixer()
    mixer.learn(counts, found, often)
    start = np.uint64(int.from_bytes(b"the ", "big") << 8)
    after = context_mixing.Scorer(counts, mixer).of_codes(start + np.arange(256, dtype=np.uint64))
    assert abs((10**after).sum() - 1) < 1e-6
    assert after.argmax() in b"cdml"


def test_contexts_keep_their_own_counts_however_many_there_are():
    names = np.arange(3 << 20, dtype=np.uint64) << np.uint64(8) | np.uint64(65)
    often = np.full(len(names), 5 << 32)
    counts = context_mixing.Counts(*context_mixing.grams(names, often))
    asked = names[:: 1 << 10]
    for place, _, seen, bit in counts.bits(asked):
        assert (seen[bit, -1, np.arange(len(bit))] == 5 << 32).all()
        assert (seen[1 - bit, -1, np.arange(len(bit))] == 0).all()


def test_mixer_learns_from_whole_texts():
    text = b"one and the same line, then others. " * 3000 + bytes(range(32, 127)) * 50
    found, often = context_mixing.add_up(*context_mixing.tally([text]))
    names, n = context_mixing.grams(found, often)
    longest = names >> np.uint64(40) == max(context_mixing.ORDERS)
    own = pa.table({"name": names[longest].view(np.int64), "n": n[longest]})
    got = _learn_mixer(own, pa.table({"name": names.view(np.int64), "c": n}))
    seen = dict(zip(got["at"].to_pylist(), got["seen"].to_pylist(), strict=True))
    sets = range(0, 8 * 16 * len(context_mixing.ORDERS), len(context_mixing.ORDERS))
    assert sum(seen.get(k, 0) for k in sets) == 8 * (len(text) + 1)


def test_odd_rows(odd_docs, no_docs):
    for learn in (F.lit(True), F.lit(None).cast("boolean"), F.col("lang") == "en"):
        got = score_documents(odd_docs, learn).collect()
        assert len(got) == 13 and all(r["score"] < 0 for r in got)
    assert score_documents(no_docs, F.lit(True)).count() == 0
