"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept. Its result is written as
Parquet and read again, so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iophase.llm.exact_dedup import drop_copies
from iophase.llm.jaccard_join import similar_groups
from iophase.llm.language_id import identify_language, learn_profiles
from iophase.llm.packing import pack_documents
from iophase.llm.queries import SEQUENCE_CHARS, copy_cluster, documents, row_key
from iophase.llm.repeated_text import remove_repeats
from iophase.session import run_folder

#: Texts further from every language profile than this are in no known language. Held-out
#: texts in known languages score 0.42 or more, 19 of 20 in a language left out below 0.35.
MIN_LANGUAGE_SCORE = 0.35
#: Passages of so many bytes or words occur once in the result.
REPEATED_BYTES = 240
REPEATED_WORDS = 51


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled documents teach."""
    found = identify_language(docs, learn_profiles(docs))
    return found.where(F.col("score") >= MIN_LANGUAGE_SCORE).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, that with the largest id; of repeated rows one."""
    kept = drop_copies(docs)
    repeated = (docs.groupBy(row_key().alias("_row")).count()
                .where(F.col("count") > 1).select("_row"))
    if repeated.isEmpty():
        return kept
    rows = kept.withColumn("_row", row_key())
    return (rows.join(repeated, "_row", "left_anti")
            .unionByName(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
            .select(docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 80% common 5-word shingles: the least id."""
    groups = similar_groups(docs.select(row_key().alias("doc_id"), "text"), words=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    first = (groups.join(docs.select(row_key().alias("_row"), "doc_id"), "_row")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_first")))
    gone = groups.join(first, "component_id").where("_row != _first").select("_row")
    return docs.withColumn("_row", row_key()).join(gone, "_row", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; empty ones go."""
    cut = remove_repeats(docs, REPEATED_BYTES, words=REPEATED_WORDS)
    return (cut.where(F.trim("text") != "").withColumn("n_chars", F.char_length("text").cast("bigint"))
            .select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: the parts of documents in each bin, with their text."""
    rows = docs.select(row_key().alias("_row"), "doc_id", "text")
    placed = pack_documents(docs.select(row_key().alias("doc_id"), "text", "source"),
                            F.char_length("text"), SEQUENCE_CHARS, cluster=copy_cluster())
    return (placed.withColumnRenamed("doc_id", "_row").join(rows.dropDuplicates(["_row"]), "_row")
            .select("bin_id", "bin_start", "doc_id", "part",
                    F.substring("text", F.col("part_start") + 1, F.col("length")).alias("text")))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("suffix-array deduplication", without_repeats),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; stage results stay below the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
