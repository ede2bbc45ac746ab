"""Committed batch tables, incremental ingest and merged totals survive reruns and stops."""

from pyspark.sql import functions as F

from iophase.plans import usage
from iophase.sources.batches import BatchTable
from tests.oracle import rows


def _same(a, b):
    cols = list(a.columns)
    assert rows(a.toPandas(), cols) == rows(b.select(*cols).toPandas(), cols)


def test_uncommitted_attempt_is_invisible(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    # a stopped attempt: data written, commit never recorded
    df.write.parquet(f"{table.data_path}/batch_id=0/attempt=astopped")
    table.write(df, 0)
    table.write(df, 0)  # a replayed batch
    table.write(df, 1)
    assert sorted(r.x for r in table.read("x int").collect()) == [1, 1, 2, 2]


def test_job_totals_merge_is_idempotent(spark, small_dir, scratch):
    phases = spark.read.parquet(f"{small_dir}/phases.parquet")
    table = usage.job_totals_table(spark, f"{scratch}/jt")
    early = F.col("start_us") < 15_811_200_000_000
    assert usage.merge_job_totals(table, "a", phases.where(early))
    assert usage.merge_job_totals(table, "b", phases.where(~early))
    assert not usage.merge_job_totals(table, "b", phases.where(~early))
    _same(table.read(), usage.job_totals(spark, small_dir))
