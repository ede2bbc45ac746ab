"""Exact duplicates by streaming: keyed state on disk, full bytes checked on hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iophase.session import run_folder

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_KEEPERS = "digest string, keep struct<doc_id: bigint, file: string>, copies bigint"


def digest_of(text: str = "text"):
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def remember_texts(digests: DataFrame, out_dir: str) -> None:
    """Run a stream of (``digest``, ``doc_id``, ``file``) through the dedup state.

    The state, in RocksDB on the executors' disks and saved below ``out_dir``, holds for
    every digest seen so far the largest ``doc_id``, the file with that row, and the
    number of rows; it never expires. Each micro-batch appends the entries it changed.
    Both values only grow, so a batch that is written twice does no harm.
    """
    state = digests.groupBy("digest").agg(
        F.max(F.struct("doc_id", "file")).alias("keep"), F.count("*").alias("copies"))

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{out_dir}/keepers")

    (state.writeStream.outputMode("update").foreachBatch(append)
     .option("checkpointLocation", f"{out_dir}/state")
     .trigger(availableNow=True).start().awaitTermination())


def read_keepers(spark, out_dir: str) -> DataFrame:
    """The last state of every digest: ``digest``, ``keep``, ``copies``."""
    changes = spark.read.schema(_KEEPERS).parquet(f"{out_dir}/keepers")
    return changes.groupBy("digest").agg(F.max("keep").alias("keep"),
                                         F.max("copies").alias("copies"))


def find_copies(docs: DataFrame, digest=None) -> DataFrame:
    """For every row, which row of equal text stays: the one with the largest ``doc_id``.

    Returns ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``. A null text
    counts as empty. Rows repeated with one ``doc_id`` count in ``group_size`` and share
    their fate. Null ids are smaller than all others. Other columns are not returned.

    Digests go through ``remember_texts``; whatever meets a digest already taken is then
    compared with the kept row byte by byte, and texts that differ in spite of equal
    digests are grouped by the text itself. ``digest`` replaces SHA-256 (for tests).
    """
    spark = docs.sparkSession
    out_dir = run_folder(spark, "exact-dedup")
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        (digest_of() if digest is None else digest).alias("digest"))
    files = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        (digest_of() if digest is None else digest).alias("digest"),
                        F.input_file_name().alias("file"))
    files.write.parquet(f"{out_dir}/digests")

    session = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    session.conf.set(partitions, spark.conf.get(partitions))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    # Each partition's store would otherwise reserve some megabytes before it has rows.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    stream = session.readStream.schema(files.schema).parquet(f"{out_dir}/digests")
    session.createDataFrame([], _KEEPERS).write.parquet(f"{out_dir}/keepers")
    remember_texts(stream, out_dir)

    found = rows.join(read_keepers(spark, out_dir), "digest")
    same_id = F.col("doc_id").eqNullSafe(F.col("keep.doc_id"))
    stays = (found.where((F.col("copies") > 1) & same_id)
             .groupBy("digest").agg(F.max("text").alias("_text")))
    checked = (found.join(stays, "digest", "left")
               .select("doc_id", "digest", F.col("keep.doc_id").alias("keep_id"),
                       F.col("copies").alias("group_size"), same_id.alias("kept"),
                       ((F.col("copies") == 1) | (F.col("text") == F.col("_text")))
                       .alias("_same")))
    checked.write.parquet(f"{out_dir}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{out_dir}/checked")
    clashing = checked.where(~F.col("_same")).select("digest").distinct()
    checked = checked.drop("_same")
    if clashing.isEmpty():
        return checked
    apart = rows.join(clashing, "digest", "left_semi")
    groups = apart.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"),
                                                 F.count("*").alias("group_size"))
    regrouped = apart.join(groups, ["digest", "text"]).select(
        "doc_id", "digest", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
    return checked.join(clashing, "digest", "left_anti").select(
        regrouped.columns).unionByName(regrouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies; of equal texts the largest ``doc_id`` stays.

    All columns are kept as they are. A row repeated with the same ``doc_id`` and text
    stays as often as it occurs.
    """
    gone = find_copies(docs).where(~F.col("kept")).select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    return docs.join(gone, (digest_of() == F.col("_digest"))
                     & F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")
