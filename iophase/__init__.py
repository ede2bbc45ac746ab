"""iophase: analytics over I/O activity traces stored as phases, on Apache Spark.

A *phase* is a time interval during which a fixed set of I/O access patterns and
jobs is active; a phase with no pattern is idle. The package loads raw
``;``-separated traces into Parquet, computes exact distributions (quartiles and
histograms), totals and rankings of jobs and patterns, and finds the intervals in
which a given set of patterns is active together. Every function takes and returns
Spark DataFrames, so Catalyst plans the work and nothing passes through the driver.

Layout:

- ``functions``: column expressions (id sets, subsets, combination keys, time units).
- ``sources``: table readers, raw-line ingest, request parsing, versioned tables.
- ``operators``: reusable DataFrame operators (distributions, usage totals,
  combinations, data quality, per-day rollups, approximate answers).
- ``plans``: the named questions, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of ingest and rollups.
"""

__version__ = "0.1.0"
