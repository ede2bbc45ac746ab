"""Readers for trace data as it comes from the tracer: ``;``-separated text files.

A line ends at a line feed, a carriage return, or both together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iophase.session import run_folder
from iophase.sources.ingest import KEYED_PHASE_COLUMNS, split_lines, write_phase_table
from iophase.sources.tables import PATTERNS_SCHEMA

#: Bytes of text whose phases are stored in one file, at least.
TEXT_PER_FILE = 32 << 20


def _file_name(spark: SparkSession, path: str) -> Column:
    """A file's path below ``path``, or its name if ``path`` is the file."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = files.makeQualified(folder)
    if files.getFileStatus(root).isFile():
        root = root.getParent()
    # Paths come encoded like addresses, except that a plus stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(full, F.lit(len(root.toString()) + 2), F.length(full))


def _placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, its split of the file, and a number that grows within it."""
    return (spark.read.option("recursiveFileLookup", "true").text(path)
            .select(_file_name(spark, path).alias("file"),
                    F.col("_metadata.file_block_start").alias("_split"),
                    F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")))


def _numbered(placed: DataFrame) -> DataFrame:
    """``placed`` with ``line_no`` instead of the place.

    A split's first number follows from the counts of the splits before it, so no task reads
    a whole file. The table of splits is stored: Spark then knows its size, and sends it to
    the lines if it is small.
    """
    spark = placed.sparkSession
    before = Window.partitionBy("file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = (placed.groupBy("file", "_split")
              .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("file", "_split", (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                         - F.col("_first") + 1).alias("_offset")))
    folder = run_folder(spark, "splits")
    splits.write.parquet(folder)
    stored = spark.read.schema(splits.schema).parquet(folder)
    return placed.join(stored, ["file", "_split"]).withColumn(
        "line_no", F.col("_offset") + F.col("_at")).drop("_split", "_at", "_offset")


def read_trace_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_no, line`` of every line of the text files under ``path``.

    ``file`` is the path below ``path``. A large file is read as several splits at once. The
    files are read twice; they must not change meanwhile.
    """
    return _numbered(_placed_lines(spark, path)).select("file", "line_no", "line")


def load_trace_files(spark: SparkSession, path: str, phases_dir: str,
                     quarantine_dir: str) -> DataFrame:
    """Load the text files under ``path`` into the phase table at ``phases_dir``; return it.

    Each phase keeps its source file and line number. Lines that are no phases go to
    ``quarantine_dir`` with their reason. The text is read once for each of the two, and
    each file of phases comes from one or more splits of it, so nothing is shuffled or
    stored in between.
    """
    phases, rejected = split_lines(read_trace_lines(spark, path))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = files.getContentSummary(folder).getLength() // TEXT_PER_FILE + 1
    write_phase_table(phases.coalesce(parts), phases_dir, balanced=True)
    rejected.write.parquet(quarantine_dir)
    return spark.read.parquet(phases_dir).select(*KEYED_PHASE_COLUMNS)


def read_pattern_names(spark: SparkSession, path: str) -> DataFrame:
    """The pattern dimension from a ``;``-separated file with a header line."""
    return spark.read.schema(PATTERNS_SCHEMA).csv(path, sep=";", header=True)
