"""Append-only tables whose batches become visible only once committed.

Each batch is written to its own attempt folder, then a small commit record is
appended. Readers keep only committed attempts (the first one if a batch was
committed twice), so a job that stops between the two steps, or replays a
batch, never loses or doubles rows and never has to delete anything. This is
the commit protocol used by resumable ingest and by streaming sinks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "batch_id STRING, attempt STRING, item STRING"


class BatchTable:
    """A Parquet table made of committed batches under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.commit_path = f"{self.path}/_commits"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def commits(self) -> DataFrame:
        if not self._exists(self.commit_path):
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commit_path)

    def committed_items(self) -> DataFrame:
        """Items (such as source files) recorded with committed batches."""
        return self.commits().where(F.col("item").isNotNull()).select("item").distinct()

    def write(self, df: DataFrame, batch_id: str | int, items: DataFrame | None = None) -> None:
        """Write one batch, then commit it (optionally with the items it covers)."""
        attempt = "a" + uuid.uuid4().hex
        folder = f"{self.data_path}/batch_id={batch_id}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(folder)
        if items is None:
            record = self.spark.createDataFrame(
                [(str(batch_id), attempt, None)], _COMMIT_SCHEMA)
        else:
            record = items.select(F.lit(str(batch_id)).alias("batch_id"),
                                  F.lit(attempt).alias("attempt"),
                                  F.col(items.columns[0]).cast("string").alias("item"))
        record.coalesce(1).write.mode("append").parquet(self.commit_path)

    def read_last(self, schema: str) -> DataFrame:
        """Rows of the last committed batch alone, for batches that are whole snapshots.

        Batches must be numbered. No file of an earlier batch is read.
        """
        last = self.commits().orderBy(F.col("batch_id").cast("long").desc(), "attempt").first()
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.data_path}/batch_id={last.batch_id}/attempt={last.attempt}")

    def read(self, schema: str | None = None) -> DataFrame:
        """All committed rows, with ``batch_id`` (string) and no attempt column.

        ``schema`` (the data columns) lets an empty or not yet written table be
        read; without it the schema is taken from the files.
        """
        first = (self.commits().groupBy("batch_id")
                 .agg(F.min("attempt").alias("attempt")))
        full = f"{schema}, batch_id STRING, attempt STRING" if schema else None
        if not self._exists(self.data_path):
            if full is None:
                raise FileNotFoundError(self.data_path)
            return self.spark.createDataFrame([], full).drop("attempt")
        reader = self.spark.read.option("basePath", self.data_path)
        if full:
            reader = reader.schema(full)
        data = reader.parquet(self.data_path).withColumn(
            "batch_id", F.col("batch_id").cast("string"))
        return data.join(first, ["batch_id", "attempt"], "left_semi").drop("attempt")
