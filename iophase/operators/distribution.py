"""Exact distribution summaries and equal-width histograms, optionally grouped.

Quartile rule (positions 0-based in ascending order, ``div`` truncating toward
zero): for odd n, q1 = v[n div 4], median = v[n div 2], q3 = v[(3n) div 4]; for
even n each is (v[i-1] + v[i]) div 2 with i = n div 4, n div 2 and 3*(n div 4);
n = 2 takes q1 = v[0] and q3 = v[1]. This matches neither ``percentile`` nor
``percentile_approx``, so order statistics are computed exactly:

1. reduce the input to ``(keys, value, count)`` with a map-side combine, so a
   hot value or a hot group never travels as raw rows;
2. give each value an order-preserving logarithmic bucket, which spreads even a
   single huge group over many window partitions;
3. total each bucket (a table of at most a few thousand rows per group) and
   turn those totals into starting offsets, with the group's count, min, max
   and mean computed over the same window;
4. keep only the buckets holding a wanted position (at most six per group)
   and add a running count inside each of them;
5. pick every wanted position in one aggregate over the few rows holding them.

No step gathers a group's values into one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iophase.functions.time import idiv

SUMMARY_COLUMNS = ("n", "min_value", "max_value", "avg_value", "q1", "median", "q3")
HISTOGRAM_COLUMNS = ("bin", "lo", "hi", "n", "pct")
_ONE = "_all"
# Buckets per doubling of the value; 16 gives about 4.4% value width per bucket.
BUCKETS_PER_OCTAVE = 16


def value_counts(df: DataFrame, value: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., v, c)``: each distinct value of a group with its multiplicity."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*by, v.cast("long").alias("v"))
            .where(F.col("v").isNotNull())
            .groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c")))


def _log_bucket(v: Column) -> Column:
    """Monotone bucket of a long: ~16 per doubling, mirrored for negatives."""
    mag = F.floor(F.log2(F.abs(v).cast("double") + F.lit(1.0)) * BUCKETS_PER_OCTAVE)
    # Never null for a non-null v; saying so keeps the optimizer from adding a
    # null filter to one branch, so every branch shares one scan and shuffle.
    return F.coalesce(F.when(v >= 0, mag).otherwise(-mag - 1).cast("int"), F.lit(0))


def _keys(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_ONE]


def _with_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(_ONE, F.lit(0))


def _positions(n: Column) -> dict[str, tuple[Column, Column]]:
    """For each statistic, the two 0-based positions whose values it averages."""
    odd = (n % 2) == 1
    i1, i2, i3 = idiv(n, F.lit(4)), idiv(n, F.lit(2)), idiv(n, F.lit(4)) * 3
    q1_odd, q3_odd = i1, idiv(n * 3, F.lit(4))
    two = n == 2
    return {
        "q1": (F.when(odd, q1_odd).when(two, 0).otherwise(i1 - 1),
               F.when(odd, q1_odd).when(two, 0).otherwise(i1)),
        "median": (F.when(odd, i2).otherwise(i2 - 1), i2),
        "q3": (F.when(odd, q3_odd).when(two, 1).otherwise(i3 - 1),
               F.when(odd, q3_odd).when(two, 1).otherwise(i3)),
    }


def summarize_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summary from a ``(by..., v, c)`` table; see :func:`summarize`."""
    keys = _keys(by)
    counts = _with_key(counts, by).withColumn("b", _log_bucket(F.col("v")))

    buckets = counts.groupBy(*keys, "b").agg(
        F.sum("c").alias("bn"), F.min("v").alias("bmin"), F.max("v").alias("bmax"),
        F.sum(F.col("v") * F.col("c")).alias("bsum"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    offsets = buckets.select(
        *keys, "b",
        (F.sum("bn").over(running) - F.col("bn")).alias("offset"),
        F.sum("bn").over(running).alias("offset_end"),
        F.sum("bn").over(by_group).alias("n"),
        F.min("bmin").over(by_group).alias("min_value"),
        F.max("bmax").over(by_group).alias("max_value"),
        (F.sum("bsum").over(by_group) / F.sum("bn").over(by_group)).alias("avg_value"))
    pos = _positions(F.col("n"))

    def holds(lo: str, hi: str, p: Column) -> Column:
        return (F.col(lo) <= p) & (p < F.col(hi))

    def any_hit(lo: str, hi: str) -> Column:
        hit = F.lit(False)
        for a, b in pos.values():
            hit = hit | holds(lo, hi, a) | holds(lo, hi, b)
        return hit

    # Only the buckets holding a wanted position (at most six per group) are
    # sorted; ungrouped, that is at most six rows, so the broadcast is safe.
    wanted = offsets.where(any_hit("offset", "offset_end"))
    within = Window.partitionBy(*keys, "b").orderBy("v").rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = (counts.join(F.broadcast(wanted) if not by else wanted, [*keys, "b"])
              .withColumn("end", F.col("offset") + F.sum("c").over(within))
              .withColumn("start", F.col("end") - F.col("c")))
    picks = []
    for name, (a, b) in pos.items():
        picks += [F.max(F.when(holds("start", "end", a), F.col("v"))).alias(f"{name}_a"),
                  F.max(F.when(holds("start", "end", b), F.col("v"))).alias(f"{name}_b")]
    stats = [F.max(c).alias(c) for c in ("n", "min_value", "max_value", "avg_value")]
    chosen = ranked.where(any_hit("start", "end")).groupBy(*keys).agg(*stats, *picks)

    def mid(name: str) -> Column:
        a, b = F.col(f"{name}_a"), F.col(f"{name}_b")
        return F.when(a == b, a).otherwise(idiv(a + b, F.lit(2))).alias(name)

    out = chosen.select(*keys, "n", "min_value", "max_value", "avg_value",
                        mid("q1"), mid("median"), mid("q3"))
    return out.drop(_ONE) if not by else out


def summarize(df: DataFrame, value: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Count, min, max, exact mean and exact quartiles of ``value`` per group.

    Columns: ``by..., n, min_value, max_value, avg_value, q1, median, q3``. Null
    values are ignored. A group with no values is absent; use
    :func:`summary_of_all` for a single row that is present even on empty input.
    """
    return summarize_counts(value_counts(df, value, by), by)


def summary_of_all(df: DataFrame, value: Column | str) -> DataFrame:
    """Ungrouped summary, always one row: ``n = 0`` and nulls on empty input."""
    spark = df.sparkSession
    one = spark.range(1).select(F.lit(0).alias(_ONE))
    got = _with_key(summarize(df, value), ()).withColumn(_ONE, F.lit(0))
    return (one.join(got, _ONE, "left")
            .select(F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    *SUMMARY_COLUMNS[1:]))


def summary_per_key(keys: DataFrame, key: str, df: DataFrame, value: Column | str) -> DataFrame:
    """Summary for every row of ``keys``, groups with no values giving n = 0."""
    got = summarize(df.join(keys.select(key).distinct(), key, "left_semi"), value, [key])
    return (keys.select(key).distinct().join(got, key, "left")
            .select(key, F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    *SUMMARY_COLUMNS[1:]))


def histogram_counts(counts: DataFrame, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Histogram from a ``(by..., v, c)`` table; see :func:`histogram`."""
    keys = _keys(by)
    counts = _with_key(counts, by)
    # ``when(c > 0, v)`` is just v, but it ties min and max to the counted rows:
    # a plain min/max would let the optimizer skip the counting aggregate and
    # read the input a second time for this branch.
    present = F.when(F.col("c") > 0, F.col("v"))
    bounds = counts.groupBy(*keys).agg(
        F.min(present).alias("lo_v"), F.max(present).alias("hi_v"), F.sum("c").alias("total"))
    width = F.col("hi_v") - F.col("lo_v")
    bin_of = F.when(width == 0, F.lit(0)).otherwise(
        F.least(idiv((F.col("v") - F.col("lo_v")) * bins, width), F.lit(bins - 1)))
    # Ungrouped, the bounds are one row, so broadcasting them is always safe.
    filled = (counts.join(F.broadcast(bounds) if not by else bounds, keys)
              .groupBy(*keys, bin_of.cast("int").alias("bin"))
              .agg(F.sum("c").alias("n")))
    last = F.when(width == 0, F.lit(0)).otherwise(F.lit(bins - 1))
    grid = bounds.select(*keys, "lo_v", "hi_v", "total",
                         F.explode(F.sequence(F.lit(0), last)).alias("bin"))
    lo_d, hi_d = F.col("lo_v").cast("double"), F.col("hi_v").cast("double")

    def edge(i: Column) -> Column:
        inner = lo_d + (i.cast("double") * (hi_d - lo_d)) / F.lit(float(bins))
        return F.when(i >= bins, hi_d).otherwise(inner)

    single = width == 0
    out = grid.join(filled, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"),
        F.when(single, lo_d).otherwise(edge(F.col("bin"))).alias("lo"),
        F.when(single, hi_d).otherwise(edge(F.col("bin") + 1)).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        (F.coalesce("n", F.lit(0)) * F.lit(100.0) / F.col("total")).alias("pct"))
    return out.drop(_ONE) if not by else out


def histogram(df: DataFrame, value: Column | str, by: Sequence[str] = (),
              bins: int = 10) -> DataFrame:
    """Equal-width histogram from min to max per group, empty bins included.

    Edge i is ``min + (i * (max - min)) / bins`` in doubles, the last edge being
    max. A value falls in bin ``least(((v - min) * bins) div (max - min), bins - 1)``,
    so only the last bin is closed on the right. A group whose values are all
    equal has one bin. Columns: ``by..., bin, lo, hi, n, pct``.
    """
    return histogram_counts(value_counts(df, value, by), by, bins)
