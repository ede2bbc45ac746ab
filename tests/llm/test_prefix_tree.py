import hashlib
import random

from iophase.llm import prefix_tree as module
from iophase.llm.prefix_tree import STEP, PrefixTrie, fattest, prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force(conversations):
    """Every node by looking at all conversations for each sequence of first turns."""
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {n: [c for c, turns in conversations.items() if tuple(turns[:len(n)]) == n]
               for n in nodes}
    rows = []
    for node in nodes:
        below = [n for n in nodes if n[:len(node)] == node]
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None,
            len(members[node]), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(count, seed):
    """Conversations of a few words, many of which begin alike."""
    rng = random.Random(seed)
    return {c: [(rng.choice(["user", "assistant"]) if rng.random() < .2 else "user",
                 rng.choice(["", "yes", "né", "a longer answer"]) if rng.random() < .4 else "hello")
                for _ in range(rng.choice([0, 1, 3, 5, 12]))] for c in rng.sample(range(10**6), count)}


def found(spark, conversations, parts=3):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(parts), ids)
    return sorted(map(tuple, tree.collect()), key=str)


def test_tree_equals_brute_force(spark, monkeypatch):
    conversations = made_up(120, 1)
    assert found(spark, conversations) == brute_force(conversations)
    monkeypatch.setattr(module, "IDS_PER_BLOCK", 3)
    copies = {c: [("user", "the same")] * 3 for c in range(70)}
    assert found(spark, copies) == brute_force(copies)


def test_trie_locates_where_paths_leave_it():
    rng = random.Random(4)

    def path():
        said = [rng.choice("ab") if rng.random() < .3 else "a" for _ in range(rng.randint(0, 40))]
        return b"".join(hashlib.sha256("".join(said[:d + 1]).encode()).digest()[:STEP]
                        for d in range(len(said)))

    for _ in range(30):
        trie, known = PrefixTrie(1), []
        for _ in range(4):
            batch = [path() for _ in range(12)]
            trie.insert([(p, i, [1]) for i, p in enumerate(batch)])
            known += batch
        seen = {p[:d] for p in known for d in range(0, len(p) + 1, STEP)}
        for new in [path() for _ in range(40)]:
            shared = max(d for d in range(0, len(new) + 1, STEP) if new[:d] in seen) // STEP
            edge = trie.locate(new)
            assert edge.top < shared <= edge.end or (edge.end, shared) == (0, 0)
            assert edge.path[:shared * STEP] == new[:shared * STEP]
        nodes = {n[0]: n[-1] for n in trie.nodes()}
        assert len(nodes) == len(seen)
        for prefix in seen:
            assert nodes[prefix[-STEP:]] == sum(p.startswith(prefix) for p in known)


def test_fattest():
    for low in range(20):
        for high in range(low + 1, 40):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 0, None, "x"), (1, 0, None, "x"), (2, None, "user", ""),
            (None, 1, "user", "of no conversation"), (3, 5, "user", ""), (4, 1, "user", "y" * 10**6)]
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA))
    expected = {1: [("user", ""), ("", "x"), ("", "x")], 2: [("user", "")], 3: [("user", "")],
                4: [("user", "y" * 10**6)]}
    assert sorted(map(tuple, tree.collect()), key=str) == brute_force(expected)
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
