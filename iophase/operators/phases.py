"""Row-level views of the phase table: busy/idle filters and per-id expansions.

Every stored row counts (repeated rows too) and lists are read as sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iophase.functions import id_count, id_set, is_busy, is_idle


def busy(phases: DataFrame) -> DataFrame:
    """Phases with at least one active pattern (unknown ids included)."""
    return phases.where(is_busy("patterns"))


def idle(phases: DataFrame) -> DataFrame:
    return phases.where(is_idle("patterns"))


def normalized(phases: DataFrame) -> DataFrame:
    """Each phase with derived end, ascending distinct lists and recounted sizes."""
    return phases.select(
        "start_us",
        (F.col("start_us") + F.col("duration_us")).alias("end_us"),
        "duration_us",
        id_set("patterns").alias("patterns"),
        id_count("patterns").alias("npatterns"),
        id_set("jobs").alias("jobs"),
        id_count("jobs").alias("njobs"),
        id_set("days").alias("days"),
        id_count("days").alias("ndays"))


def per_job(phases: DataFrame, *cols: str) -> DataFrame:
    """One row per (phase, distinct job id): ``job_id`` plus the given columns."""
    return phases.select(F.explode(F.array_distinct("jobs")).alias("job_id"), *cols)


def per_pattern(phases: DataFrame, *cols: str) -> DataFrame:
    """One row per (phase, distinct pattern id): ``pattern_id`` plus the given columns."""
    return phases.select(F.explode(F.array_distinct("patterns")).alias("pattern_id"), *cols)


def per_day_id(phases: DataFrame, *cols: str) -> DataFrame:
    return phases.select(F.explode(F.array_distinct("days")).alias("day_id"), *cols)
