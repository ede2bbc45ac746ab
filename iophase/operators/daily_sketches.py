"""Quartiles of busy phase durations for any range of days, from stored daily sketches.

A day's sketch is a few kilobytes, however many phases the day has, and sketches merge
without loss: the error bound is the same for one day and for a whole year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iophase.functions import trace_day
from iophase.operators.phases import busy
from iophase.sources.batches import BatchTable

#: Items per level of a sketch. The rank error stays below 0.4% in 99 of 100 quantiles, and
#: 1% is more than six standard deviations away.
SKETCH_SIZE = 1000
_SCHEMA = "day INT, n BIGINT, least BIGINT, most BIGINT, sketch BINARY"
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def daily_sketches(phases: DataFrame) -> DataFrame:
    """``day, n, least, most, sketch`` of busy phase durations, by the day they start in."""
    return (busy(phases).groupBy(trace_day("start_us").alias("day"))
            .agg(F.count("*").alias("n"), F.min("duration_us").alias("least"),
                 F.max("duration_us").alias("most"),
                 F.kll_sketch_agg_bigint("duration_us", F.lit(SKETCH_SIZE)).alias("sketch")))


def add_to_summaries(phases: DataFrame, path: str, batch: str) -> None:
    """Add the sketches of new phases to the table at ``path``; a batch counts once.

    Phases added before are not read again. A day may get sketches from several batches.
    """
    table = BatchTable(phases.sparkSession, path)
    if not table.commits().where(F.col("batch_id") == batch).isEmpty():
        return
    table.write(daily_sketches(phases), batch)


def read_summaries(spark, path: str) -> DataFrame:
    return BatchTable(spark, path).read(_SCHEMA).drop("batch_id")


def quartiles_by_range(summaries: DataFrame, ranges: DataFrame | Iterable[tuple[int, int]]
                       ) -> DataFrame:
    """``first_day, last_day, n, q1, median, q3`` of each range, both days included.

    ``n`` is exact, and quartiles are within 1% of their rank. A range without busy phases
    has ``n`` = 0 and null quartiles.
    """
    if not isinstance(ranges, DataFrame):
        ranges = summaries.sparkSession.createDataFrame(list(ranges), "first_day int, last_day int")
    ranges = ranges.select("first_day", "last_day").distinct()
    days = ranges.select("first_day", "last_day",
                         F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = (days.join(summaries, "day").groupBy("first_day", "last_day")
              .agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"),
                   F.kll_merge_agg_bigint("sketch").alias("sketch")))
    quartiles = [F.least("most", F.greatest("least", F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(p)))).alias(name) for name, p in _QUARTILES.items()]
    found = merged.select("first_day", "last_day", "n", *quartiles)
    return ranges.join(found, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *_QUARTILES)


def trailing_ranges(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each day with a busy phase, the range of ``days`` that ends with it."""
    return summaries.select((F.col("day") - (days - 1)).alias("first_day"),
                            F.col("day").alias("last_day")).distinct()
