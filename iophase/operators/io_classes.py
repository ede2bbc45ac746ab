"""Classes of jobs with similar I/O behaviour.

A job's mix is the share of its access time under each pattern. Many jobs have the same
mix, so distinct mixes are grouped, weighted by their number of jobs.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iophase.operators.jobs import job_pattern_mix
from iophase.session import run_folder

STARTS = 8


def _job_mixes(phases: DataFrame) -> tuple[DataFrame, list[int]]:
    """``job_id, mix``: percentages in order of the pattern ids that occur, also returned."""
    shares = job_pattern_mix(phases.where("duration_us > 0")).where("mix_pct is not null")
    # One id per pattern in use: as many as the storage system can tell apart.
    ids = [r[0] for r in phases.where("duration_us > 0").select(F.explode("patterns"))
           .distinct().sort("col").collect() if r[0] is not None]
    by_id = F.map_from_entries(F.collect_list(F.struct("pattern_id", "mix_pct")))
    jobs = shares.groupBy("job_id").agg(by_id.alias("m"))
    every = [F.coalesce(F.col("m")[i], F.lit(0.0)) for i in ids]
    return jobs.select("job_id", F.array(*every).cast("array<double>").alias("mix")), ids


def job_io_classes(phases: DataFrame, classes: int = 8, out_dir: str | None = None,
                   starts: int = STARTS) -> DataFrame:
    """``job_id, class_id``: jobs in ``classes`` groups with similar mixes of patterns.

    Groups keep the squared distances of mixes to their group's mean low: k-means is run
    from several starts, and the best result is taken. Equal mixes share a class; with no
    more distinct mixes than classes, each is a class. Only phases of positive duration
    count, and jobs without any have no class.

    ``out_dir`` gets ``class_id, n_jobs, pattern_id, mean_pct``: each class's mean mix.
    """
    spark = phases.sparkSession
    folder = run_folder(spark, "io-classes")

    def stored(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    jobs, ids = _job_mixes(phases)
    jobs = stored(jobs, f"{folder}/jobs")
    mixes = stored(jobs.groupBy("mix").agg(F.count("*").cast("double").alias("n")),
                   f"{folder}/mixes")
    if mixes.count() <= classes:
        number = F.row_number().over(Window.orderBy("mix")) - 1
        grouped = mixes.select("mix", number.alias("class_id"))
    else:
        points = mixes.withColumn("point", array_to_vector("mix"))
        models = [KMeans(k=classes, featuresCol="point", predictionCol="class_id", weightCol="n",
                         seed=start, maxIter=100).fit(points) for start in range(starts)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        grouped = best.transform(points).select("mix", "class_id")
    found = stored(jobs.join(grouped, "mix").select("job_id", "class_id", "mix"), f"{folder}/found")
    place = F.posexplode("mix").alias("at", "pct")
    named = F.element_at(F.array(*map(F.lit, ids)).cast("array<int>"), F.col("at") + 1)
    means = (found.select("class_id", place).groupBy("class_id", "at")
             .agg(F.count("*").alias("n_jobs"), F.avg("pct").alias("mean_pct")))
    (means.select("class_id", "n_jobs", named.alias("pattern_id"), "mean_pct")
     .write.parquet(out_dir or f"{folder}/classes"))
    return found.select("job_id", F.col("class_id").cast("int").alias("class_id"))
