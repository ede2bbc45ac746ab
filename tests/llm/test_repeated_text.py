import random
from collections import defaultdict

import pytest

from iophase.llm import repeated_text
from iophase.llm.queries import repeated_strings
from iophase.llm.repeated_text import remove_repeats


def brute_force(rows, length, keep_first):
    places = defaultdict(list)
    for doc_id, text in sorted(rows):
        data = text.encode()
        for at in range(len(data) - length + 1):
            places[data[at: at + length]].append((doc_id, at))
    covered = defaultdict(set)
    for found in places.values():
        for doc_id, at in found[1:] if keep_first else found * (len(found) > 1):
            covered[doc_id].update(range(at, at + length))
    return {i: bytes(b for k, b in enumerate(t.encode()) if k not in covered[i]) for i, t in rows}


def made_up_corpus():
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdé fgh", k=n))
    shared = [text(n) for n in (90, 100, 150, 400, 900)]
    rows = [text(rng.randint(0, 300)) + rng.choice(shared)[rng.randint(0, 20):] + text(50)
            + rng.choice(shared) for _ in range(60)]
    return list(enumerate([*rows, "ab" * 300, "ab" * 200, rows[0], rows[0], shared[2]]))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowded", [True, False])
def test_bytes_equal_brute_force(spark, monkeypatch, keep_first, crowded):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    if crowded:
        monkeypatch.setattr(repeated_text, "PIECES_PER_ANCHOR", 2)
    got = remove_repeats(docs, 100, keep_first).collect()
    want = brute_force(rows, 100, keep_first)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want
    assert all(r["n_bytes"] - sum(s["high"] - s["low"] for s in r["spans"]) == len(r["kept"])
               for r in got)


def test_passages_of_400_bytes_go_and_sizes_stay_those_of_the_input(spark, scratch):
    rng = random.Random(7)
    rows = []
    for size in (399, 400, 401):
        passage = "".join(rng.choices("abcdefgh", k=size))  # made up for the test
        rows += [(size, f"<{passage}>"), (size + 1000, f"({passage})")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["text"])
           for r in repeated_strings(spark, scratch).collect()}
    assert got == {399: (401, 0, 0, rows[0][1]), 1399: (401, 0, 0, rows[1][1]),
                   400: (402, 400, 1, "<>"), 1400: (402, 400, 1, "()"),
                   401: (403, 401, 1, "<>"), 1401: (403, 401, 1, "()")}


def test_odd_rows(odd_docs, no_docs):
    got = remove_repeats(odd_docs).collect()
    by_id = {r["doc_id"]: r["text"] for r in got if r["doc_id"] is not None}
    assert len(got) == 13
    assert by_id[0] is None and by_id[1] == "" and by_id[9] == ""
    assert by_id[6] == "é" and by_id[7] == "x"
    assert remove_repeats(no_docs).count() == 0
