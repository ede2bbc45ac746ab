from collections import Counter

import numpy as np

from iophase.llm.queries import document_shards
from iophase.llm.sharding import communication_matrix, shard_rows


def test_matrix_keeps_both_margins_and_the_exact_law():
    draws = [communication_matrix([6, 4], [5, 5], seed)[0][0] for seed in range(4000)]
    # Of 10 places, 5 in the first shard: the law of 6 draws.
    want = {1: 5, 2: 50, 3: 100, 4: 50, 5: 5}
    got = Counter(draws)
    for k, ways in want.items():
        assert abs(got[k] / 4000 - ways / 210) < 0.03
    big = np.array(communication_matrix([10**10, 3, 0, 10**9], [11 * 10**8] * 10 + [3], 1))
    assert big.sum(axis=1).tolist() == [10**10, 3, 0, 10**9]
    assert big.sum(axis=0).tolist() == [11 * 10**8] * 10 + [3]


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(1000).selectExpr("if(id < 300, null, id) as id", "id % 7 as shard")
    got = shard_rows(rows, ["id"], 24, rows_per_block=15).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == 1000 and set(sizes) == set(range(24))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert shard_rows(rows.where("false"), ["id"], 24).count() == 0


def test_texts_go_to_their_shards(spark, scratch):
    spark.range(100).selectExpr("id AS doc_id", "repeat(cast(id AS string), 9) AS text").write.parquet(
        f"{scratch}/documents.parquet")
    plan = document_shards(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    moved = [line for line in plan.splitlines() if "Window [row_number()" in line]
    below = plan[plan.index(moved[0]):].splitlines()[1]
    assert "text#" in below
