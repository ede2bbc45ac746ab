"""The corpus operators applied to their stored tables, with settings for production.

Each function takes the session and the folder that holds ``documents.parquet`` (or
``pages.parquet``) and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iophase.functions import idiv
from iophase.llm.exact_dedup import find_copies
from iophase.llm.jaccard_join import similar_groups
from iophase.llm.language_id import identify_language, learn_profiles
from iophase.llm.lm_scoring import score_documents
from iophase.llm.nearest import quantized, top_matches
from iophase.llm.packing import pack_documents
from iophase.llm.periodic_runs import find_loops
from iophase.llm.repeated_text import remove_repeats
from iophase.llm.sentencepiece_codec import with_round_trip
from iophase.llm.sharding import shard_rows
from iophase.llm.url_filter import Rule, judge_urls
from iophase.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_CHARS = 16_384
SHARDS = 24
URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def id_bucket(buckets: int):
    """A stable bucket of a row, from CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def copy_cluster():
    """The same number for texts that differ in case and white space alone."""
    return F.xxhash64(F.regexp_replace(F.lower("text"), r"\s+", " "))


def row_key():
    """A number for a row's id and text, also where ids are missing or repeated."""
    return F.xxhash64("doc_id", "text")


def token_round_trip(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = documents(spark, data_dir).select("doc_id", "text")
    return with_round_trip(docs, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles."""
    return similar_groups(documents(spark, data_dir), words=4, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences of ``SEQUENCE_CHARS`` characters.

    Documents linked by 80% common 5-word shingles, in any case, never share a sequence.
    """
    return pack_documents(documents(spark, data_dir), F.char_length("text"), SEQUENCE_CHARS,
                          text=F.lower("text"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere.

    ``text`` is that rest, less characters that were cut in half.
    """
    cut = remove_repeats(documents(spark, data_dir).select("doc_id", "text"), 400,
                         keep_first=False)
    return cut.select("doc_id", "n_bytes",
                      (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"), "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out."""
    docs = documents(spark, data_dir).select(
        "doc_id", "text", "lang", (id_bucket(4) == 2).alias("held_out"))
    profiles = learn_profiles(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by ``URL_RULES``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents shuffled into ``SHARDS`` shards whose row counts differ by one at most.

    The texts go to the shards, too; size and checksum are those of the text that arrived.
    """
    text = F.coalesce("text", F.lit(""))
    size, crc = (F.octet_length(text) + 8).cast("bigint"), F.crc32(text)
    # Small blocks, as one task sorts the texts of a block.
    dealt = shard_rows(documents(spark, data_dir).select("doc_id", "text"), ["doc_id", size, crc],
                       SHARDS, rows_per_block=20_000)
    return dealt.select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.lit("rows").alias("law"), "shard",
                        F.col("slot").cast("bigint").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them teaches nothing."""
    scored = score_documents(documents(spark, data_dir), id_bucket(7) != 2)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of equal documents stays: the one with the largest id."""
    return find_copies(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def looped_words(docs: DataFrame) -> DataFrame:
    """Per document its number of loops, the longest one, and digests of all of them and of
    the text without them."""
    found = find_loops(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"],
                                                               r["period"]), F.lit("\n")))
    top = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                       longest.alias("_top"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("_top.start"), F.col("_top.length"), -F.col("_top.period")
    return top.select("doc_id", "n_runs", start.alias("start"), length.alias("length"),
                      period.alias("period"), idiv(1000 * length, period).alias("exponent_milli"),
                      "runs_sha256", "collapsed_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, by exact inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized("embedding").alias("vector"))
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, k=5)
