from iophase.llm.language_id import identify_language, learn_profiles
from iophase.sources.tables import read_table


def test_held_out_accuracy(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").where("lang is not null")
    profiles = learn_profiles(docs.where("doc_id % 4 != 2"))
    held = identify_language(docs.where("doc_id % 4 = 2"), profiles)
    assert held.where("lang = lang_pred").count() >= 0.95 * held.count() > 0


def test_odd_rows(odd_docs, no_docs):
    got = identify_language(odd_docs, learn_profiles(odd_docs)).collect()
    assert len(got) == 13
    for row in got:
        blank = not any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] == "und") == blank
        assert 0 <= row["score"] <= 1
    assert learn_profiles(no_docs) == {}
    assert identify_language(no_docs, {}).count() == 0
    assert {r["lang_pred"] for r in identify_language(odd_docs, {}).collect()} == {"und"}
