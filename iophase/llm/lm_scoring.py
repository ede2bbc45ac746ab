"""Scores of whole documents under language models learned from a corpus.

Documents are dealt to blocks by hash. Each block reports the counts of its words and of
its bytes in context; after adding up, each block gets back the corpus counts of just its
own words and contexts, so neither a vocabulary, a table of contexts nor a document list is
ever held in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iophase.llm import context_mixing
from iophase.llm.tokens import chunks, give_back, texts_of, word_hashes
from iophase.session import run_folder

BLOCK_BYTES = 32 << 20
#: A block with more different byte sequences than this reports them in several parts.
HELD_CODES = 2 << 20
#: So many different byte sequences of a block are learned from at a time.
CODES_AT_ONCE = 1 << 19
_GATHERED = "block int, is_word boolean, name bigint, n bigint"


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: each word and each byte in context, counted in texts to learn from."""
    words: list[tuple[np.ndarray, np.ndarray]] = []
    bytes_: list[tuple[np.ndarray, np.ndarray]] = []
    block = None

    def told(held: list[tuple[np.ndarray, np.ndarray]], is_word: bool) -> pa.RecordBatch:
        names, often = context_mixing.add_up(*map(np.concatenate, zip(*held, strict=True)))
        held.clear()
        if not is_word:
            names, often = context_mixing.grams(names, often)
        return pa.record_batch([pa.array(np.full(len(names), block), pa.int32()),
                                pa.array(np.full(len(names), is_word)),
                                pa.array(names.view(np.int64)),
                                pa.array(often, pa.int64())], ["block", "is_word", "name", "n"])

    for batch in batches:
        for k, texts in _by_block(batch):
            if words and k != block:
                yield told(words, True)
                if bytes_:
                    yield told(bytes_, False)
            block = k
            at = 0
            for chunk in chunks(texts_of(texts)):
                learn = np.array(texts.column("learn").to_pylist()[at: at + len(chunk)], bool)
                at += len(chunk)
                hashes, edges = word_hashes(chunk)
                values, which = np.unique(hashes, return_inverse=True)
                often = np.bincount(which, np.repeat(learn, np.diff(edges)), len(values))
                words.append((values, often.astype(np.int64)))
                for yes in (True, False):
                    part = [t for t, y in zip(chunk, learn, strict=True) if y == yes]
                    if part:
                        names, often = context_mixing.tally(part)
                        bytes_.append((names, often * yes))
                if sum(len(names) for names, _ in bytes_) > HELD_CODES:
                    yield told(bytes_, False)
    if words:
        yield told(words, True)
        if bytes_:
            yield told(bytes_, False)


def _by_block(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    blocks = batch.column("block").to_numpy()
    edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1)) if len(blocks) else []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(blocks[a]), batch.slice(a, b - a)


def _learn_mixer(own: pa.Table, known: pa.Table) -> pa.Table:
    """What the mixer learns from one block's bytes: each value, and how many bits it saw."""
    found, often = context_mixing.add_up(own.column("name").to_numpy().view(np.uint64),
                                         own.column("n").to_numpy())
    counts, mixer = _counts(known), context_mixing.Mixer()
    seen = np.zeros(len(mixer.values))
    for k in range(0, len(found), CODES_AT_ONCE):
        part = slice(k, k + CODES_AT_ONCE)
        one = context_mixing.Mixer()
        told = one.learn(counts, found[part], often[part])
        mixer.values += (one.values - mixer.values) * told / np.maximum(seen + told, 1)
        seen += told
    at = np.flatnonzero(seen)
    del counts
    give_back()
    return pa.table({"at": pa.array(at, pa.int32()), "value": mixer.values[at], "seen": seen[at]})


def _counts(known: pa.Table) -> context_mixing.Counts:
    return context_mixing.Counts(known.column("name").to_numpy().view(np.uint64),
                                 known.column("c").to_numpy())


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Word-count and byte-model scores of every whole text.

    Rows where ``learn`` is true teach both models; null counts as false. Returns
    ``doc_id``, ``learn``, ``n_bytes``, ``n_tokens`` (words and one end), ``n_known`` (of
    these, seen while learning), ``train_tokens`` (all tokens seen), ``base_score``,
    ``score`` (log10 of the probability that each model gives the text) and
    ``bits_per_byte`` of the byte model, whose end mark counts as a byte. Null texts count
    as empty. Repeated rows are learned and returned as often as given, other columns not
    at all.

    ``base_score`` adds log10((c + 1) / (N + V + 1)) over tokens, with c the token's count,
    N of all tokens and V of distinct ones. Words are lower-cased (A-Z) and separated by
    white space. All texts to learn from are counted, and the byte model's mixing weights are
    fitted on all of them, whole: in each block, then averaged by the bits seen there.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "lm-scoring")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    size, n_learned = rows.agg(F.sum(F.octet_length("text")),
                               F.sum(F.col("learn").cast("int"))).first()
    n_blocks = max(1, math.ceil((size or 0) / BLOCK_BYTES))
    rows = rows.withColumn("block", F.pmod(
        F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_blocks)).cast("int"))
    gathered = (rows.select("text", "learn", "block").repartition(n_blocks, "block")
                .sortWithinPartitions("block").mapInArrow(_gather, _GATHERED))
    gathered.write.parquet(f"{folder}/gathered")
    gathered = spark.read.schema(_GATHERED).parquet(f"{folder}/gathered")

    in_context = gathered.where("not is_word").select("block", "name", "n")
    context = F.shiftright("name", 8).alias("context")
    totals = in_context.where("n > 0").groupBy("name").agg(F.sum("n").alias("c"))
    (in_context.select("block", context).distinct()
     .join(totals.select(context, "name", "c"), "context").select("block", "name", "c")
     .write.parquet(f"{folder}/followers"))
    followers = spark.read.schema("block int, name bigint, c bigint").parquet(f"{folder}/followers")
    longest = F.shiftright("name", 40) == max(context_mixing.ORDERS)
    learned = (in_context.where(longest & (F.col("n") > 0)).groupBy("block")
               .cogroup(followers.groupBy("block"))
               .applyInArrow(_learn_mixer, "at int, value double, seen double")
               .groupBy("at").agg((F.sum(F.col("value") * F.col("seen")) / F.sum("seen"))
                                  .alias("value")).collect())
    values = context_mixing.Mixer().values
    for row in learned:
        values[row["at"]] = round(row["value"], 6)
    mixer = spark.sparkContext.broadcast(values)

    words = gathered.where("is_word").select("block", F.col("name").alias("word"), "n")
    every = Window.partitionBy("word")
    counted = words.select("block", "word", F.sum("n").over(every).alias("c"),
                           (F.min("block").over(every) == F.col("block")).alias("_first"))
    counted = counted.where("c > 0")
    counted.write.parquet(f"{folder}/counted")
    counted = spark.read.schema(counted.schema).parquet(f"{folder}/counted")
    n_words, n_distinct = counted.where("_first").agg(F.sum("c"), F.count("*")).first()
    n_end = n_learned or 0
    total, kinds = (n_words or 0) + n_end, n_distinct + (n_end > 0)

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        is_word = known.column("is_word")
        scorer = context_mixing.Scorer(_counts(known.filter(pc.invert(is_word))),
                                       context_mixing.Mixer(mixer.value))
        known = known.filter(is_word)
        vocabulary = known.column("name").to_numpy().view(np.uint64)
        order = np.argsort(vocabulary)
        vocabulary = np.append(vocabulary[order], np.uint64(0))
        c = np.append(known.column("c").to_numpy()[order], 0)
        base = math.log10(total + kinds + 1)
        scored, n_tokens, n_known, basic, sizes = [], [], [], [], []
        for batch in texts.to_batches():
            for chunk in chunks(texts_of(batch)):
                hashes, edges = word_hashes(chunk)
                distinct, which = np.unique(hashes, return_inverse=True)
                at = np.searchsorted(vocabulary[:-1], distinct)
                seen = np.where(vocabulary[at] == distinct, c[at], 0)[which]
                sums = np.append(0, np.cumsum(np.log10(seen + 1) - base))
                hits = np.append(0, np.cumsum(seen > 0))
                n_tokens.append(np.diff(edges) + 1)
                n_known.append(np.diff(hits[edges]) + (n_end > 0))
                basic.append(np.diff(sums[edges]) + math.log10(n_end + 1) - base)
                scored.append(scorer.log10(chunk))
                sizes.append(np.array([len(t) for t in chunk]))
        if not scored:
            return pa.table([pa.array([], f.type) for f in result], schema=result)
        scores, n_bytes = np.concatenate(scored), np.concatenate(sizes)
        return pa.table([
            texts.column("doc_id"), texts.column("learn"), pa.array(n_bytes, pa.int64()),
            pa.array(np.concatenate(n_tokens), pa.int64()),
            pa.array(np.concatenate(n_known), pa.int64()),
            pa.array(np.full(len(scores), total), pa.int64()),
            pa.array(np.concatenate(basic)), pa.array(scores),
            pa.array(-scores / math.log10(2) / (n_bytes + 1))], schema=result)

    result = pa.schema([
        ("doc_id", pa.int64()), ("learn", pa.bool_()), ("n_bytes", pa.int64()),
        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
        ("base_score", pa.float64()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])
    known = (counted.select("block", F.lit(True).alias("is_word"), F.col("word").alias("name"), "c")
             .unionByName(followers.withColumn("is_word", F.lit(False))))
    return (rows.groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(score, "doc_id bigint, learn boolean, n_bytes bigint, n_tokens bigint, "
                          "n_known bigint, train_tokens bigint, base_score double, score double, "
                          "bits_per_byte double"))
