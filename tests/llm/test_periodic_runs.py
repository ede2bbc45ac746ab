import random

import numpy as np

from iophase.llm.periodic_runs import find_loops, loops, shared_prefixes


def brute_force(words):
    """Runs as (start, length, period), by trying every period at every place."""
    runs = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and not any(
                    words[start: end + period - p] == words[start + p: end + period]
                    for p in range(1, period)):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    while len(words) < rng.choice([5, 20, 60]):
        words += [rng.choice("abc") for _ in range(rng.randint(1, 4))] * rng.randint(1, 7)
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(800):
        words = made_up_words(rng)
        text = " ".join(words).encode()
        first, empty, again = loops([text, b"", text])
        assert first == again and empty == ([], b"")
        runs = brute_force(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert first == (runs, " ".join(w for i, w in enumerate(words) if i not in gone).encode())


def test_suffixes_in_order_with_shared_lengths():
    rng = random.Random(2)
    for _ in range(50):
        symbols = [rng.randint(0, 2) for _ in range(rng.randint(1, 80))] + [3]
        order, shared = shared_prefixes(np.array(symbols))
        assert sorted(range(len(symbols)), key=lambda i: symbols[i:]) == order.tolist()
        for a, b, n in zip(order[:-1], order[1:], shared, strict=True):
            assert symbols[a: a + n] == symbols[b: b + n] and symbols[a + n] != symbols[b + n]


def test_texts_do_not_run_into_each_other():
    assert [found for found, _ in loops([b"a a a a a", b"a a a a a", b"a a a a a a"])] == [
        [], [], [(0, 6, 1)]]


def test_long_loop():
    (runs, left), = loops([b"one two three " * 40_000])
    assert runs == [(0, 120_000, 3)] and left == b"one two three"


def test_odd_rows(odd_docs, no_docs):
    clash = odd_docs.withColumnRenamed("source", "runs")
    found = find_loops(clash)
    assert found.columns == ["doc_id", "text", "lang", "score", "runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.collapsed == b" ".join(row.collapsed.encode().split()).decode()
        assert (row.runs == []) or "again and again" in row.text
    assert find_loops(no_docs).count() == 0
