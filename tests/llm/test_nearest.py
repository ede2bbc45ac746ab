import random

import pytest

from iophase.llm import nearest
from iophase.llm.nearest import quantized, top_matches

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries, rows, k):
    found = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i)
                        for i, y in rows if i != q and y is not None and x is not None)
        found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("size, most", [(3, 2), (8, 300), (4, 2**28)])
def test_equals_brute_force(spark, monkeypatch, size, most):
    monkeypatch.setattr(nearest, "CANDIDATES_PER_BLOCK", 16)
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", 8)
    rng = random.Random(size)
    rows = [(i, [rng.randint(-most, most) for _ in range(size)]) for i in range(150)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)] + [(2000, None), (2001, [])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = top_matches(table.where("vec_id % 10 = 0"), table, k=5)
    assert sorted(map(tuple, found.collect())) == brute_force(
        [r for r in rows if r[0] % 10 == 0 and r[1] is not None], rows, 5)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (None, [1, 1])], SCHEMA)
    found = top_matches(table.where("vec_id = 1"), table, k=5)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 2, 11), (1, 2, None, 3)]
    assert top_matches(table, table.where("false"), k=5).count() == 0
    assert top_matches(table.where("false"), table, k=5).count() == 0


def test_quantized_takes_finite_vectors_only(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(quantized("v")).collect()] == [
        [128, -1], None, None, None, None, []]
