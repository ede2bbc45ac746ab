"""A keyed totals table updated by merging batches, safe to rerun.

Each merge writes a new snapshot folder (current totals full-outer-joined with
the batch's totals by key) and then appends a commit record naming the batch.
A batch whose name is already committed is skipped, so rerunning a merge
changes nothing; a merge stopped before its commit leaves the previous snapshot
current. Nothing is ever deleted. The commit log is a handful of rows per
merge, so reading it on the driver is cheap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version BIGINT, folder STRING, batch STRING"


class MergeTable:
    def __init__(self, spark: SparkSession, path: str, key: str, value: str, schema: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.value, self.schema = key, value, schema
        self.log_path = f"{self.path}/_commits"

    def _log(self) -> list:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.log_path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).collect()

    def read(self) -> DataFrame:
        log = self._log()
        if not log:
            return self.spark.createDataFrame([], self.schema)
        current = max(log, key=lambda r: r.version)
        return self.spark.read.schema(self.schema).parquet(current.folder)

    def merge(self, batch: str, updates: DataFrame) -> bool:
        """Add ``updates`` (key, value) into the table; False if already merged."""
        log = self._log()
        if any(r.batch == batch for r in log):
            return False
        version = max((r.version for r in log), default=0) + 1
        folder = f"{self.path}/v{version}-{uuid.uuid4().hex}"
        k, v = self.key, self.value
        incoming = updates.groupBy(k).agg(F.sum(v).alias("_new"))
        merged = (self.read().join(incoming, k, "full_outer")
                  .select(k, (F.coalesce(v, F.lit(0)) + F.coalesce("_new", F.lit(0)))
                          .cast("long").alias(v)))
        merged.write.mode("errorifexists").parquet(folder)
        record = self.spark.createDataFrame([(version, folder, batch)], _LOG_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.log_path)
        return True
