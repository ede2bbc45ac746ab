"""A phase table whose source files can be sent again in corrected form.

A delivery holds whole files. Of each file the latest delivery counts. Job totals are kept
beside the phases and brought up to date from the delivered files alone: what their former
version gave each job is taken off, what the new one gives is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iophase.operators.phases import busy
from iophase.sources.batches import BatchTable
from iophase.sources.ingest import KEYED_PHASE_COLUMNS, parse_lines
from iophase.sources.tables import PHASES_SCHEMA

_TOTALS = "job_id BIGINT, n_phases BIGINT, total_us BIGINT"


class TraceTable:
    """Phases, their totals by file and job, and job totals, each under ``path``.

    Deliveries are numbered in order. One that stopped part-way can be repeated, and one
    that was loaded before changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._phases = BatchTable(spark, f"{path}/phases")
        self._by_file = BatchTable(spark, f"{path}/totals-by-file")
        self._totals = BatchTable(spark, f"{path}/job-totals")

    def _latest(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Rows of the latest delivery of each file, or of the latest one ``before``."""
        number = F.col("batch_id").cast("long")
        sent = self._phases.commits().where("item is not null")
        if before is not None:
            sent = sent.where(number < before)
        last = sent.groupBy(F.col("item").alias("file")).agg(
            F.max(number).cast("string").alias("batch_id"))
        return rows.join(last, ["file", "batch_id"], "left_semi").drop("batch_id")

    def deliver(self, lines: DataFrame, number: int) -> None:
        """Load the files that ``lines`` (``file``, ``line_no``, ``line``) hold, whole."""
        if not self._totals.commits().where(F.col("batch_id") == str(number)).isEmpty():
            return
        files = lines.select("file").distinct()
        phases = parse_lines(lines)
        self._phases.write(phases, number, items=files)
        by_file = (busy(phases).select("file", F.explode("jobs").alias("job_id"), "duration_us")
                   .groupBy("file", "job_id")
                   .agg(F.count("*").alias("n_phases"), F.sum("duration_us").alias("total_us")))
        self._by_file.write(by_file, number)

        stored = self._by_file.read(f"file STRING, {_TOTALS}")
        former = self._latest(stored, before=number).join(files, "file", "left_semi").select(
            "job_id", (-F.col("n_phases")).alias("n_phases"), (-F.col("total_us")).alias("total_us"))
        new = stored.where(F.col("batch_id") == str(number)).select("job_id", "n_phases", "total_us")
        totals = (self.job_totals().unionByName(former).unionByName(new).groupBy("job_id")
                  .agg(F.sum("n_phases").alias("n_phases"), F.sum("total_us").alias("total_us"))
                  .where("n_phases > 0"))
        self._totals.write(totals, number)

    def phases(self) -> DataFrame:
        """The phases of the latest version of every file."""
        stored = self._phases.read(f"file STRING, line_no BIGINT, {PHASES_SCHEMA}")
        return self._latest(stored).select(*KEYED_PHASE_COLUMNS)

    def job_totals(self) -> DataFrame:
        """``job_id, n_phases, total_us`` over the busy phases of that version."""
        return self._totals.read_last(_TOTALS)
