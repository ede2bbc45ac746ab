"""Uniform shuffle of rows into shards of exact size.

Rows are dealt to blocks by a hash. How many rows of each block go to each shard is
drawn from the exact (multivariate hypergeometric) law of a uniform permutation, so
shard sizes hold to the row while each block is permuted on its own. After the
exchange every shard is permuted again.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` taken without replacement, by inversion.

    The law is laid out from ratios of neighbouring terms, 40 deviations either side of
    its mode, beyond which its mass is below double precision. numpy's own sampler stops
    at 10**9 items.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = 40 * math.ceil(math.sqrt(draws * (good / total) * (bad / total)) + 1)
    first, last = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(weight - weight.max()))
    return first + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def communication_matrix(block_rows: list[int], shard_rows: list[int],
                         seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; sums match both margins exactly."""
    rng = np.random.default_rng(seed)
    room, matrix = list(shard_rows), []
    for rows in block_rows:
        left, others, sent = rows, sum(room), []
        for free in room:
            others -= free
            sent.append(_hypergeometric(rng, free, others, left))
            left -= sent[-1]
        room = [free - n for free, n in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shard_rows(rows: DataFrame, identity: list[str | Column], n_shards: int, seed: int = 0,
               rows_per_block: int = 250_000) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (its place there, from 0).

    Shard sizes differ by one row at most. ``identity`` names what tells rows apart;
    rows equal in all of it (nulls included) are interchangeable, so where they stand
    among themselves may vary. The driver sees one count per block of about
    ``rows_per_block`` rows. Whole rows are shuffled twice, to their blocks and to their
    shards; an empty table stays empty.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    draw = lambda k: F.xxhash64(F.lit(f"{seed}/{k}"), *identity)
    rows = rows.drop("shard", "slot")
    names = [F.col(f"`{c}`") for c in rows.columns]
    total = rows.count()
    n_blocks = max(1, math.ceil(total / rows_per_block))
    n_parts = max(1, math.ceil(total / n_shards / rows_per_block))
    ids = [F.col(c) if isinstance(c, str) else c for c in identity]
    keys = [f"_id{i}" for i in range(len(ids))]
    # Drawn first, so that counting needs no other column.
    blocked = rows.select(*names, F.pmod(draw(1), F.lit(n_blocks)).alias("_block"),
                          draw(2).alias("_order"), F.pmod(draw(3), F.lit(n_parts)).alias("_part"),
                          draw(4).alias("_within"), *[c.alias(k) for c, k in zip(ids, keys, strict=True)])
    counts = {r["_block"]: r["count"] for r in blocked.groupBy("_block").count().collect()}
    sizes = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    matrix = communication_matrix(list(counts.values()), sizes, seed)
    ends = spark.createDataFrame(
        [(b, np.cumsum(sent).tolist()) for b, sent in zip(counts, matrix, strict=True)],
        "_block bigint, _ends array<bigint>")

    place = F.row_number().over(Window.partitionBy("_block").orderBy("_order", *keys))
    dealt = (blocked.withColumn("_place", place)
             .join(F.broadcast(ends), "_block")
             .select(*names, "_part", "_within", *keys,
                     F.size(F.filter("_ends", lambda end: end < F.col("_place"))).alias("shard")))

    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "_part").count()
               .select("shard", "_part",
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    within = F.row_number().over(
        Window.partitionBy("shard", "_part").orderBy("_within", *keys))
    return (dealt.withColumn("_place", within).join(offsets, ["shard", "_part"])
            .select(*names, "shard", (F.col("_offset") + F.col("_place") - 1).alias("slot")))
