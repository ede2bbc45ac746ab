from collections import defaultdict

from pyspark.sql import functions as F

from iophase.llm.packing import best_fit, pack_documents
from iophase.llm.queries import packed_sequences


def test_tightest_compatible_bin_is_taken():
    lengths, sources = [7, 6, 5, 3, 2, 4], ["a", "b", "c", "a", None, "c"]
    assert best_fit(lengths, sources, [None] * 6, 10) == [
        (0, 0), (1, 0), (2, 0), (1, 6), (0, 7), (3, 0)]
    assert best_fit([2, 2, 2], [None] * 3, [1, 1, 2], 10) == [(0, 0), (1, 0), (0, 2)]


def test_everything_is_placed_once_without_conflicts(spark):
    docs = spark.range(2000).selectExpr(
        "id as doc_id", "cast(pmod(xxhash64(id), 250) as int) as n",
        "if(id % 3 = 0, 'hot', if(id % 5 = 0, null, string(id % 50))) as source", "id % 90 as copy")
    got = pack_documents(docs, F.col("n"), 100, cluster=F.col("copy"), rows_per_group=300).collect()
    parts, bins = defaultdict(int), defaultdict(list)
    facts = {r["doc_id"]: r for r in docs.collect()}
    for r in got:
        parts[r["doc_id"]] += r["length"]
        bins[r["bin_id"]].append(r)
    assert parts == {i: r["n"] for i, r in facts.items()}
    for rows in bins.values():
        rows.sort(key=lambda r: (r["bin_start"], r["length"]))
        at = 0
        for r in rows:
            assert r["bin_start"] == at
            at += r["length"]
        assert at <= 100
        held = [facts[r["doc_id"]] for r in rows]
        for values in ([f["source"] for f in held if f["source"]], [f["copy"] for f in held]):
            assert len(values) == len(set(values))


def test_near_copies_never_share_a_sequence(spark, scratch):
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join([*words[:100], f"other{k}", *words[101:]]) for k in range(4)]
    spark.createDataFrame([(k, t, f"s{k}") for k, t in enumerate(texts)],
                          "doc_id bigint, text string, source string").write.parquet(
        f"{scratch}/documents.parquet")
    got = packed_sequences(spark, scratch).collect()
    assert len({r["bin_id"] for r in got}) == len(got) == 4


def test_odd_rows(odd_docs, no_docs):
    got = pack_documents(odd_docs, F.char_length("text"), 1000).collect()
    assert sum(r["length"] for r in got) == sum(len(r["text"] or "") for r in odd_docs.collect())
    assert pack_documents(no_docs, F.char_length("text"), 1000).count() == 0
