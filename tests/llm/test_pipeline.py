from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, small_dir):
    docs = corpus_pipeline.documents(spark, small_dir)
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() > 0.7 * docs.count()
    assert packed.groupBy("bin_id").agg({"text": "count"}).count() > 0


def test_stages_take_odd_and_no_rows(spark, odd_docs, no_docs, small_dir):
    for docs in (odd_docs, no_docs):
        docs = docs.withColumn("n_chars", docs["score"])
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, small_dir)
            if name != corpus_pipeline.STAGES[-1][0]:
                assert out.columns == docs.columns
            assert out.count() <= docs.count() * 120


def test_foreign_texts_go_and_short_clean_ones_stay(spark, small_dir):
    docs = corpus_pipeline.documents(spark, small_dir).where("n_chars > 100")
    foreign = F.col("lang") == "de"
    short = docs.where(~foreign).select((-1 - F.col("doc_id")).alias("doc_id"), F.substring(
        "text", 1, 100).alias("text"), F.lit(None).cast("string").alias("lang"), "source", "n_chars")
    given = docs.withColumn("lang", F.when(~foreign, F.col("lang"))).unionByName(short)
    stay = corpus_pipeline.known_language(spark, given, small_dir)
    n_foreign = docs.where(foreign).count()
    assert stay.where("doc_id >= 0 and lang is null").count() <= 0.1 * n_foreign
    assert stay.where("doc_id < 0").count() >= 0.99 * short.count() > 0


def test_a_repeated_passage_of_short_words_stays_once(spark, small_dir):
    # Made-up words of one and two letters: 51 of them, then 40.
    long, short = (" ".join("abcdefghijklmnopqrstuvwxyz"[k * k % 23: k * k % 23 + 1 + k % 2]
                            for k in range(a, b)) for a, b in ((0, 51), (60, 100)))
    rows = [(k, f"{start} {long} {start} {short} {start}", "en", None, 0)
            for k, start in enumerate(("first", "second"))]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeats(
        spark, docs, small_dir).collect()}
    assert got[0] == rows[0][1]
    assert long not in got[1] and short in got[1] and len(got[1]) <= len(rows[1][1]) - len(long)


def test_missing_and_repeated_ids_lose_and_multiply_nothing(spark, small_dir):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    docs = spark.createDataFrame(
        [(i, t, "en", None, 0) for i, t in ((1, a), (1, a), (1, b), (None, c), (None, d), (None, d))],
        "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies,
                  corpus_pipeline.packed):
        docs = stage(spark, docs, small_dir)
    got = sorted((r["text"], r["doc_id"]) for r in docs.collect())
    assert got == [(a, 1), (b, 1), (c, None), (d, None)]
