"""One system-wide trace from runs that overlap in time.

Runs of several sources record the same time side by side. In the merged trace every moment
belongs to one phase, which lists all patterns and jobs that are active then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iophase.functions import MICROS_PER_HOUR, idiv, is_busy
from iophase.operators.periods import STRETCH_US, covering
from iophase.session import run_folder

_KINDS = ("patterns", "jobs", "days")


def _segments(phases: DataFrame, stretch_us: int) -> DataFrame:
    """The time between changes, within stretches: what is active from start to end.

    Phases are shuffled once, to the stretches that they cover; all else happens there.
    """
    covered = covering(phases)
    first = idiv(F.col("start_us"), stretch_us)
    last = idiv(F.col("end_us") - 1, stretch_us)
    lists = [F.when(is_busy(), F.array_compact(kind)).otherwise(F.slice(kind, 1, 0)).alias(kind)
             for kind in _KINDS]
    parts = covered.select("start_us", "end_us", *lists,
                           F.explode(F.sequence(first, last)).alias("stretch")).repartition("stretch")
    begin = F.greatest("start_us", F.col("stretch") * stretch_us)
    end = F.least("end_us", (F.col("stretch") + 1) * stretch_us)
    in_order = Window.partitionBy("stretch").orderBy("t")
    rows = ["stretch", "from", "to", *_KINDS]
    moments = (parts.select("stretch", begin.alias("from"), end.alias("to"), *_KINDS)
               .select("*", F.explode(F.array("from", "to")).alias("t"))
               .withColumn("place", F.dense_rank().over(in_order)))
    active = (moments.groupBy(*rows).agg(F.min("place").alias("low"), F.max("place").alias("high"))
              .select("*", F.explode(F.sequence("low", F.col("high") - 1)).alias("place")))
    found = active.groupBy("stretch", "place").agg(
        F.max(F.when(F.col("place") == F.col("low"), F.col("from"))).alias("_from"),
        F.max(F.when(F.col("place") == F.col("high") - 1, F.col("to"))).alias("_to"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(kind)))).alias(kind) for kind in _KINDS])
    # Where nothing begins, something has just ended, and the other way round.
    by_place = Window.partitionBy("stretch").orderBy("place")
    return found.select("stretch", F.coalesce("_from", F.lag("_to").over(by_place)).alias("start_us"),
                        F.coalesce("_to", F.lead("_from").over(by_place)).alias("end_us"), *_KINDS)


def _continues(before: Column) -> Column:
    """Whether a row goes on from the state ``before`` it."""
    return (before["end_us"].eqNullSafe(F.col("start_us"))
            & before["patterns"].eqNullSafe(F.col("patterns"))
            & before["jobs"].eqNullSafe(F.col("jobs")))


def _joined(rows: DataFrame, *by: str) -> DataFrame:
    """One row for all ``rows`` of a merged phase."""
    return rows.groupBy(*by).agg(
        F.max("end_us").alias("end_us"), F.first("patterns").alias("patterns"),
        F.first("jobs").alias("jobs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("days")))).alias("days"))


def merged_trace(phases: DataFrame, stretch_us: int = STRETCH_US) -> DataFrame:
    """The phases of the merged trace, in the columns of a phase table.

    A merged phase is the longest stretch of time in which the active patterns and jobs stay
    the same and some phase covers every moment. ``days`` are all day ids of busy phases in
    it. Phases without a positive duration cover nothing; repeated rows change nothing, and
    merging a merged trace gives the same one.

    Time is cut into stretches, each handled by one task; only the first and last phases of
    stretches are compared across tasks.
    """
    spark = phases.sparkSession
    state = F.struct("end_us", "patterns", "jobs")
    within = Window.partitionBy("stretch").orderBy("start_us")
    begins = F.when(~_continues(F.lag(state).over(within)), F.col("start_us"))
    runs = _joined(_segments(phases, stretch_us).withColumn("_new", begins)
                   .withColumn("_start", F.max("_new").over(within)), "stretch", "_start")
    folder = run_folder(spark, "merged-stretches")
    runs.withColumnRenamed("_start", "start_us").write.parquet(folder)
    runs = spark.read.parquet(folder)

    # One row per stretch: how it begins and ends, and whether it goes on from the one before.
    edges = runs.groupBy("stretch").agg(
        F.min_by(F.struct("start_us", "patterns", "jobs"), "start_us").alias("_top"),
        F.max("start_us").alias("_last"), F.max_by(state, "start_us").alias("_state"))
    before = edges.select((F.col("stretch") + 1).alias("stretch"), F.col("_state").alias("_before"))
    edges = (edges.select("stretch", "_top.*", "_last").join(before, "stretch", "left")
             .select("stretch", F.col("start_us").alias("_first"), "_last",
                     _continues(F.col("_before")).alias("_goes_on")))
    in_order = Window.orderBy("stretch")
    begun = F.when(~F.col("_goes_on") | (F.col("_last") > F.col("_first")), F.col("_last"))
    edges = (edges.withColumn("_begun", F.max(begun).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_followed", F.coalesce(F.lead("_goes_on").over(in_order), F.lit(False)))
             .where("_goes_on or _followed"))
    is_rest = F.col("_goes_on") & (F.col("start_us") == F.col("_first"))
    cut = is_rest | (F.col("_followed") & (F.col("start_us") == F.col("_last")))
    marked = (runs.join(F.broadcast(edges), "stretch", "left")
              .withColumn("_cut", F.coalesce(cut, F.lit(False)))
              .withColumn("start_us", F.when(is_rest, F.col("_begun")).otherwise(F.col("start_us"))))
    columns = ["start_us", "end_us", *_KINDS]
    whole = marked.where("not _cut").select(*columns).unionByName(
        _joined(marked.where("_cut"), "start_us").select(*columns))
    return whole.select(
        "start_us", "end_us", (F.col("end_us") - F.col("start_us")).alias("duration_us"),
        "patterns", F.size("patterns").alias("npatterns"), "jobs", F.size("jobs").alias("njobs"),
        "days", F.size("days").alias("ndays"))


def _hour(us: Column) -> Column:
    return idiv(us - F.pmod(us, F.lit(MICROS_PER_HOUR)), MICROS_PER_HOUR).cast("int")


def load_by_hour(merged: DataFrame) -> DataFrame:
    """``hour, busy_us, job_us, peak_jobs`` of every hour with busy time, from a merged trace.

    ``job_us`` counts the time of each active job, ``peak_jobs`` the most at one moment.
    """
    start, end, hour = F.col("start_us"), F.col("end_us"), F.col("hour").cast("bigint")
    parts = (merged.where(is_busy()).select("start_us", "end_us", "njobs")
             .withColumn("hour", F.explode(F.sequence(_hour(start), _hour(end - 1)))))
    length = (F.least(end, (hour + 1) * MICROS_PER_HOUR)
              - F.greatest(start, hour * MICROS_PER_HOUR))
    return (parts.withColumn("us", length).groupBy("hour")
            .agg(F.sum("us").alias("busy_us"), F.sum(F.col("us") * F.col("njobs")).alias("job_us"),
                 F.max("njobs").alias("peak_jobs")))
