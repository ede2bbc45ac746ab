from collections import defaultdict

from pyspark.sql import functions as F

from iophase.llm.exact_dedup import drop_copies, find_copies


def brute_force(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]))
                  for i, t in rows)


def found(docs, **more):
    return sorted(map(tuple, find_copies(docs, **more).select(
        "doc_id", "keep_id", "group_size", "kept").collect()))


def test_groups_equal_brute_force_even_if_digests_clash(spark):
    rows = [(i, f"text {i % 17}" if i % 5 else None) for i in range(120)] + [(120, ""), (121, "alone")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert found(docs) == brute_force(rows)
    weak = F.octet_length(F.coalesce("text", F.lit(""))).cast("string")
    assert found(docs, digest=weak) == brute_force(rows)


def test_odd_rows(odd_docs, no_docs):
    kept = drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r["text"] or "" for r in kept.collect()]
    assert set(texts) == {r["text"] or "" for r in odd_docs.collect()}
    assert find_copies(no_docs).count() == drop_copies(no_docs).count() == 0
