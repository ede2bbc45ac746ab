"""Approximate answers with stated error bounds, for very large traces.

- Quartiles come from Spark's mergeable quantile summaries
  (``percentile_approx``), whose rank error is at most 1/accuracy; the default
  accuracy of 10,000 keeps it at 0.01% of n, well inside a 1% target. The count
  stays exact.
- Top jobs are looked for only in the groups of jobs that have much time between them.
- Distinct jobs per day use HyperLogLog sketches with 2**14 registers. Small sets
  are held as lists of hashes, so days with few jobs are counted exactly but for
  rare collisions; on large days the relative standard deviation is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iophase.functions import trace_day
from iophase.operators.phases import busy, per_job
from iophase.operators.ranking import top_k

QUANTILE_ACCURACY = 10_000
SKETCH_BITS = 14
#: Jobs are first totalled in so many groups.
JOB_GROUPS = 1 << 16
#: A group with a smaller share of all time holds no job that must be found.
LEAST_SHARE = 0.002


def approx_quartiles(df: DataFrame, value: Column | str,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: exact ``n`` and approximate ``q1, median, q3`` (nulls when empty)."""
    v = (F.col(value) if isinstance(value, str) else value).cast("long")
    q = F.percentile_approx(F.col("v"), [0.25, 0.5, 0.75], accuracy)
    return (df.select(v.alias("v")).where(F.col("v").isNotNull())
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def approx_active_jobs_by_day(phases: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``day, n_jobs_approx``: estimated distinct jobs of the phases starting each day."""
    rows = per_job(phases.withColumn("day", trace_day("start_us")), "day")
    return rows.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("job_id", bits)).alias("n_jobs_approx"))


def approx_top_jobs(phases: DataFrame, k: int = 10, groups: int = JOB_GROUPS) -> DataFrame:
    """``rank, job_id, total_us_approx`` of ``k`` jobs with about the most access time.

    Time is totalled by a hash of the job id first, which takes ``groups`` rows a task at
    most. Jobs are then totalled, exactly, only in the ``k`` groups with the most time and
    in those with over ``LEAST_SHARE`` of all time, which are 500 at most. A job left out
    has no more than that share; so either all of the top ``k`` are found, or the last of
    them, too, has no more than that.
    """
    group = F.pmod(F.xxhash64("job_id"), F.lit(groups)).alias("_group")
    rows = per_job(busy(phases), "duration_us").select(group, "job_id", "duration_us")
    # Negative durations must not hide a job in its group.
    sums = rows.groupBy("_group").agg(F.sum("duration_us").alias("_total"),
                                      F.sum(F.greatest("duration_us", F.lit(0))).alias("_most"))
    every = Window.partitionBy()
    chosen = (sums.withColumn("_all", F.sum("_total").over(every))
              .withColumn("_place", F.row_number().over(Window.orderBy(F.desc("_most"))))
              .where((F.col("_place") <= k) | (F.col("_most") > F.col("_all") * LEAST_SHARE))
              .select("_group"))
    totals = (rows.join(F.broadcast(chosen), "_group").groupBy("job_id")
              .agg(F.sum("duration_us").alias("total_us_approx")))
    ranked = top_k(totals, [F.desc("total_us_approx"), F.asc("job_id")], k)
    return ranked.select("rank", "job_id", "total_us_approx")
