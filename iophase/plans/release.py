"""A trace for outsiders: raw text in which no job can be recognised."""

from __future__ import annotations

import secrets

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iophase.functions import id_count
from iophase.operators.usage import job_totals
from iophase.session import run_folder
from iophase.sources import tables
from iophase.sources.text import load_trace_files

#: Jobs are numbered in so many groups at once.
GROUPS = 1 << 12


def released_ids(jobs: DataFrame, secret: str) -> DataFrame:
    """``job_id, released_id``: the numbers from 1 on, in an order that only ``secret`` tells.

    ``jobs`` has distinct ``job_id``. They are numbered by group; a table with one row per
    group tells where its numbers begin.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(secret), F.col("job_id").cast("string")), 256)
    group = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % GROUPS
    hidden = jobs.select("job_id", digest.alias("_digest"), group.alias("_group"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = (hidden.groupBy("_group").agg(F.count("*").alias("_n"))
             .select("_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    place = F.row_number().over(Window.partitionBy("_group").orderBy("_digest"))
    return hidden.withColumn("_place", place).join(first, "_group").select(
        "job_id", (F.col("_first") + F.col("_place")).alias("released_id"))


def _ids(ids: Column) -> Column:
    return F.when(F.size(ids) == 0, "-1").otherwise(F.concat_ws(",", ids.cast("array<string>")))


def _rename(rows: pa.Table, names: pa.Table) -> pa.Table:
    """``rows`` with the released ids of ``names`` in their lists of jobs."""
    names = names.sort_by("job_id")
    lists = rows["jobs"].combine_chunks()
    at = np.searchsorted(names["job_id"].to_numpy(), lists.flatten().to_numpy())
    offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    released = names["released_id"].combine_chunks().take(pa.array(at))
    renamed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), released, type=lists.type)
    return rows.set_column(rows.schema.get_field_index("jobs"), "jobs", renamed)


def release_lines(phases: DataFrame, key: DataFrame) -> DataFrame:
    """Every phase as the fields of a raw line, with jobs named by ``key``.

    Phases are renamed in blocks of 65,536 as they are stored, each with the part of the key
    that it needs. They are read twice and must come in the same order.
    """
    jobs = F.array_compact(F.coalesce("jobs", F.array().cast("array<bigint>")))
    block = F.shiftright(F.monotonically_increasing_id(), 16)
    rows = phases.select("start_us", "duration_us", "patterns", jobs.alias("jobs"), "days",
                         block.alias("block"))
    names = (rows.select(F.col("block").alias("of"), F.explode("jobs").alias("job_id")).distinct()
             .join(key, "job_id"))
    renamed = rows.groupBy("block").cogroup(names.groupBy("of")).applyInArrow(_rename, rows.schema)
    return renamed.select(
        F.col("start_us").alias("start"), (F.col("start_us") + F.col("duration_us")).alias("end"),
        F.col("duration_us").alias("duration"),
        _ids(F.col("patterns")).alias("phases"), id_count("patterns").alias("nphases"),
        _ids(F.col("jobs")).alias("jobs"), id_count("jobs").alias("njobs"),
        _ids(F.col("days")).alias("days"), id_count("days").alias("ndays"))


def trace_release(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  key_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Write the trace to ``out_dir`` as text files with new job ids; return the key.

    The key, ``job_id, released_id, total_us``, is stored apart, at ``key_dir``. The release
    is loaded again for ``total_us``, the time that it gives each job; null if none. Without
    ``secret``, which repeats the numbering of an earlier release, it is drawn anew.
    """
    out_dir = out_dir or run_folder(spark, "release")
    key_dir = key_dir or run_folder(spark, "release-key")
    phases = tables.phases(spark, data_dir)
    jobs = (phases.select(F.explode("jobs").alias("job_id"))
            .unionByName(tables.jobs(spark, data_dir).select("job_id"))
            .where("job_id is not null").distinct())
    released_ids(jobs, secret or secrets.token_hex(16)).write.parquet(f"{key_dir}/ids")
    ids = spark.read.schema("job_id bigint, released_id bigint").parquet(f"{key_dir}/ids")
    release_lines(phases, ids).write.csv(out_dir, sep=";", header=True)

    check = run_folder(spark, "release-check")
    totals = job_totals(load_trace_files(spark, out_dir, f"{check}/phases", f"{check}/rejected"))
    (ids.join(totals.withColumnRenamed("job_id", "released_id"), "released_id", "left")
     .select("job_id", "released_id", "total_us").write.parquet(f"{key_dir}/key"))
    return spark.read.parquet(f"{key_dir}/key")
