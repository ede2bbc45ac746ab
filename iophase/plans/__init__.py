"""The named questions over a trace, each a function of ``(spark, data_dir)``.

``data_dir`` holds the trace tables as ``<name>.parquet`` (phases, patterns,
jobs, phase_lines, combo_requests). Every function returns a lazy DataFrame,
except jobs that must write a table first, which write under the session's
``spark.checkpoint.dir`` and return the table read back.
"""
