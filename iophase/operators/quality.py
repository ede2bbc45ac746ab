"""Data-quality views of a stored phase table.

Stored rows may repeat exactly, lists may be unordered or repeat ids, recorded
ends and counts may disagree with the lists, and ids may be missing from the
dimensions. These operators measure and repair that without dropping rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iophase.operators.phases import per_job, per_pattern
from iophase.sources.ingest import PHASE_COLUMNS

CHECKS = ("end_null", "end_mismatch", "npatterns_mismatch", "njobs_mismatch",
          "ndays_mismatch", "unordered_patterns", "repeated_pattern", "unknown_pattern",
          "zero_duration", "negative_duration", "busy_without_jobs", "repeated_row")
#: Rows among which one task looks for copies, about.
ROWS_PER_TASK = 250_000


def dedup(phases: DataFrame) -> DataFrame:
    """One row per group of exact copies (lists compared in stored order).

    Rows are dealt to tasks of about ``ROWS_PER_TASK``, so that no task holds more in
    memory, however large the table is. Rows with more copies than that collapse inside
    each task before they are shuffled; there can be only a few of them.
    """
    rows = phases.select(*PHASE_COLUMNS)
    digest = F.xxhash64(*PHASE_COLUMNS)
    counts = rows.groupBy(digest.alias("digest")).count()
    frequent = [r.digest for r in counts.where(F.col("count") > ROWS_PER_TASK).collect()]
    tasks = math.ceil(rows.count() / ROWS_PER_TASK) or 1
    others = rows.where(~digest.isin(frequent)) if frequent else rows
    single = others.repartition(tasks, *PHASE_COLUMNS).dropDuplicates()
    if not frequent:
        return single
    return single.unionByName(rows.where(digest.isin(frequent)).dropDuplicates())


def quality_checks(phases: DataFrame, patterns: DataFrame) -> DataFrame:
    """``check, n_rows``: stored rows (copies counted) failing each check."""
    ids = F.array_distinct("patterns")
    # The dimension is one row holding all its ids, so every row is tested where it is.
    known = patterns.agg(F.collect_set("pattern_id").alias("known"))
    flagged = phases.select(*PHASE_COLUMNS).crossJoin(F.broadcast(known))
    unknown = F.filter(F.array_except("patterns", "known"), lambda i: i.isNotNull())
    c = F.col
    sorted_ok = F.expr("""
        size(patterns) < 2 OR
        aggregate(sequence(1, size(patterns) - 1), true,
                  (acc, i) -> acc AND patterns[i - 1] < patterns[i])""")
    tests = {
        "end_null": c("end_us").isNull(),
        "end_mismatch": c("end_us").isNotNull()
        & (c("end_us") != c("start_us") + c("duration_us")),
        "npatterns_mismatch": c("npatterns") != F.size("patterns"),
        "njobs_mismatch": c("njobs") != F.size("jobs"),
        "ndays_mismatch": c("ndays") != F.size("days"),
        "unordered_patterns": ~sorted_ok,
        "repeated_pattern": F.size(ids) != F.size("patterns"),
        "unknown_pattern": F.size(unknown) > 0,
        "zero_duration": c("duration_us") == 0,
        "negative_duration": c("duration_us") < 0,
        "busy_without_jobs": (F.size("patterns") > 0) & (F.size("jobs") == 0),
    }
    sums = [F.count_if(test).alias(name) for name, test in tests.items()]
    single = dedup(phases).agg(F.count(F.lit(1)).alias("single"))
    totals = (flagged.agg(*sums, F.count(F.lit(1)).alias("stored")).crossJoin(single)
              .withColumn("repeated_row", c("stored") - c("single")))
    stack = ", ".join(f"'{name}', `{name}`" for name in CHECKS)
    return totals.selectExpr(f"stack({len(CHECKS)}, {stack}) AS (check, n_rows)").select(
        "check", "n_rows")


def unknown_pattern_ids(phases: DataFrame, patterns: DataFrame) -> DataFrame:
    """Ids used by phases but absent from the pattern dimension, with usage."""
    used = (per_pattern(phases, "duration_us").groupBy("pattern_id")
            .agg(F.count(F.lit(1)).alias("n_phases"), F.sum("duration_us").alias("total_us")))
    return used.join(patterns.select("pattern_id"), "pattern_id", "left_anti")


def unknown_job_ids(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job ids used by phases but absent from the job dimension, with usage."""
    used = (per_job(phases, "duration_us").groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("n_phases"), F.sum("duration_us").alias("total_us")))
    return used.join(jobs.select("job_id"), "job_id", "left_anti")
