import random
from itertools import combinations

import numpy as np

from iophase.llm.components import components
from iophase.llm.jaccard_join import parity_sketch, similar, similar_groups, sketch_keys
from iophase.llm.near_texts import near_clusters


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i: i + words]) for i in range(len(w) - words + 1)}
                    if len(w) >= words else ({tuple(w)} if w else set()))
    group = {i: i for i in range(len(rows))}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            x, y = sorted((root(i), root(j)), key=lambda k: rows[k][0])
            group[y] = x
    return sorted((rows[i][0], len(sets[i]), rows[root(i)][0]) for i in range(len(rows)))


def near_copies():
    """Made-up texts of all lengths with chains of edits."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for size in (1, 2, 3, 4, 5, 6, 8, 12, 20, 40, 90, 200, 500):
        for _ in range(3):
            text = rng.choices(words, k=size)
            for _ in range(rng.randint(1, 8)):
                rows.append((len(rows), " ".join(text)))
                if rng.random() < 0.8:
                    for _ in range(max(1, size // 60)):
                        text[rng.randrange(size)] = rng.choice(words)
                else:
                    text = text + rng.choices(words, k=1)
    return rows


def test_groups_equal_brute_force(spark):
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for words, percent in ((4, 85), (5, 80)):
        got = sorted(map(tuple, similar_groups(docs, words, percent).collect()))
        assert got == brute_force(rows, words, percent)


def test_clusters_within_a_task_equal_brute_force():
    rows = near_copies()
    # Made-up texts that are unlike but for one passage, so that they share join keys.
    common = " ".join(f"c{i}" for i in range(60))
    rows += [(len(rows) + k, f"{common} " + " ".join(f"{k}x{i}" for i in range(40))) for k in range(80)]
    rows += [(len(rows), None), (len(rows) + 1, " ")]
    for words, percent in ((4, 85), (5, 80)):
        found = near_clusters([(t or "").encode() for _, t in rows], words, percent)
        least = {}
        for (doc_id, _), cluster in zip(rows, found, strict=True):
            least.setdefault(cluster, doc_id)
        got = [doc_id if c is None else least[c] for (doc_id, _), c in zip(rows, found, strict=True)]
        assert got == [group for _, _, group in brute_force(rows, words, percent)]
    assert near_clusters([]) == [] and near_clusters([b"", b" "]) == [None, None]


def test_rows_with_missing_or_shared_ids_keep_their_links(spark):
    words = [f"w{i}" for i in range(90)]
    near = [" ".join([*words[:k * 7], f"edit{k}", *words[k * 7 + 1:]]) for k in range(12)]
    other = [" ".join(f"{k}y{i}" for i in range(30)) for k in range(12)]
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, t) for t in near + other] + [(k, t) for k, t in (
            (-5, near[0]), (-4, near[3] + " more"))], "doc_id bigint, text string")
        got = similar_groups(docs).where("n_shingles > 26").collect()
        assert len(got) == 14 and len({r["component_id"] for r in got}) == 1


def test_similar_sets_share_a_key_they_do_not_spare():
    """Whatever the order in which segments are spared, as long as it is the same for all."""
    rng = np.random.default_rng(3)

    def left(shingles, percent, order):
        keys, spare = sketch_keys(np.sort(shingles), percent)
        kept = set()
        for s in np.unique(spare):
            own = keys[spare == s]
            kept |= set(own[np.argsort(own * order)][s // 2:].tolist())
        return kept

    tried = 0
    for percent in (50, 80, 85):
        for size in (3, 5, 7, 8, 12, 20, 47, 100, 300):
            for _ in range(60):
                both = rng.integers(0, 2**63, size, np.uint64)
                a, b = (np.append(both, rng.integers(0, 2**63, rng.integers(0, size // 5 + 2), np.uint64))
                        for _ in range(2))
                if len(a) + len(b) > 2 * size and similar(size, len(a), len(b), percent):
                    order = rng.integers(0, 2**63, dtype=np.uint64) | np.uint64(1)
                    assert left(a, percent, order) & left(b, percent, order)
                    tried += 1
    assert tried > 300


def test_sketches_never_differ_in_more_bits_than_sets_differ():
    rng = np.random.default_rng(4)
    for size in (0, 1, 30, 300, 5000):
        both = rng.integers(0, 2**63, size, np.uint64)
        for more in (0, 1, 20, 400):
            other = np.append(both, rng.integers(0, 2**63, more, np.uint64))
            bits = parity_sketch(both) ^ parity_sketch(other)
            apart = int(np.bitwise_count(bits.view(np.uint64)).sum())
            assert apart <= more and apart % 2 == more % 2
            assert apart > 0.7 * more - 1


def test_odd_rows(odd_docs, no_docs):
    got = similar_groups(odd_docs).collect()
    assert len(got) == 13
    by_id = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got}
    assert by_id[0] == (0, 0) and by_id[1] == (0, 1) and by_id[4] == (1, 4)
    assert by_id[9][1] == 8
    assert similar_groups(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)],
                                  "a bigint, b bigint")
    got = dict(map(tuple, components(edges).collect()))
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
