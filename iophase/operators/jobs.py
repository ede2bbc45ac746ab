"""Per-job views: activity profile, time per pattern, top jobs per pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iophase.operators.phases import busy, per_job
from iophase.operators.ranking import top_k_per_group
from iophase.operators.usage import job_totals


def job_activity(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job of some busy phase: phases, time, first start, last end, patterns, name.

    One scan: each (job, phase) row is expanded to its distinct pattern ids and
    the phase's own figures are counted on its first pattern row only. Patterns
    are kept as bits, 64 ids to a number, so a task holds about one row per job
    and no job's pattern list is ever gathered.
    """
    rows = per_job(busy(phases), "start_us", "duration_us", "patterns")
    expanded = rows.select("job_id", "start_us", "duration_us",
                           F.posexplode(F.array_distinct("patterns")).alias("pos", "pattern_id"))
    first = F.col("pos") == 0

    def on_first(c):
        return F.when(first, c)

    # A null id has a number of its own, with one bit.
    word = F.shiftright("pattern_id", 6)
    place = F.coalesce(F.col("pattern_id").bitwiseAND(63), F.lit(0))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    per_word = expanded.groupBy("job_id", word.alias("word")).agg(
        F.count(on_first(F.lit(1))).alias("n_phases"),
        F.sum(on_first(F.col("duration_us"))).alias("total_us"),
        F.min(on_first(F.col("start_us"))).alias("first_start_us"),
        F.max(on_first(F.col("start_us") + F.col("duration_us"))).alias("last_end_us"),
        F.bit_or(bit).alias("seen"))
    main = per_word.groupBy("job_id").agg(
        F.sum("n_phases").alias("n_phases"),
        F.sum("total_us").alias("total_us"),
        F.min("first_start_us").alias("first_start_us"),
        F.max("last_end_us").alias("last_end_us"),
        F.sum(F.bit_count("seen")).cast("int").alias("n_patterns"))
    names = jobs.select("job_id", "job_name").dropDuplicates(["job_id"])
    return (main.join(names, "job_id", "left")
            .select("job_id", "job_name", "n_phases", "total_us", "first_start_us",
                    "last_end_us", "n_patterns"))


def job_pattern_time(phases: DataFrame) -> DataFrame:
    """``job_id, pattern_id, n_phases, total_us`` for every pair active together."""
    pairs = (phases.select(F.explode(F.array_distinct("jobs")).alias("job_id"),
                           "patterns", "duration_us")
             .select("job_id", F.explode(F.array_distinct("patterns")).alias("pattern_id"),
                     "duration_us"))
    return (pairs.groupBy("job_id", "pattern_id")
            .agg(F.count(F.lit(1)).alias("n_phases"), F.sum("duration_us").alias("total_us")))


def job_pattern_mix(phases: DataFrame) -> DataFrame:
    """``job_id, pattern_id, total_us, time_pct, mix_pct`` for every pair active together.

    ``time_pct`` is the share of the job's access time, which adds up to more than 100 where
    patterns are active together; ``mix_pct`` is the share of the sum over all patterns. A
    share of nothing is null. Ids missing from the dimensions count like others.
    """
    pairs = job_pattern_time(phases).select("job_id", "pattern_id", "total_us")
    patterns = Window.partitionBy("job_id")

    def share(of: Column) -> Column:
        return F.when(of != 0, F.col("total_us") * F.lit(100.0) / of)

    return (pairs.withColumn("_sum", F.sum("total_us").over(patterns))
            .join(job_totals(phases).withColumnRenamed("total_us", "_time"), "job_id")
            .select("job_id", "pattern_id", "total_us", share(F.col("_time")).alias("time_pct"),
                    share(F.col("_sum")).alias("mix_pct")))


def top_jobs_per_pattern(phases: DataFrame, patterns: DataFrame, k: int = 5) -> DataFrame:
    """For each known pattern, its k jobs with the most shared time."""
    totals = (job_pattern_time(phases)
              .join(patterns.select("pattern_id"), "pattern_id", "left_semi"))
    ranked = top_k_per_group(totals, ["pattern_id"],
                             [F.desc("total_us"), F.asc("job_id")], k)
    return ranked.select("pattern_id", "rank", "job_id", "total_us")
