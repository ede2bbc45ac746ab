"""Streaming jobs: final results equal the batch answers, across restarts."""

import pytest

from iophase.plans import calendar, usage
from iophase.sources.batches import BatchTable
from iophase.streaming import jobs as S
from tests.oracle import rows


def _split(spark, src, name, dest, parts):
    """Copy one table into several files, shuffled, so the stream sees many batches."""
    import numpy as np
    import pyarrow.parquet as pq

    table = pq.read_table(f"{src}/{name}.parquet")
    order = np.random.default_rng(3).permutation(table.num_rows)
    for i, idx in enumerate(np.array_split(order, parts)):
        pq.write_table(table.take(idx), f"{dest}/{name}-{i:02d}.parquet")


def _same(a, b):
    cols = list(a.columns)
    assert rows(a.toPandas(), cols) == rows(b.select(*cols).toPandas(), cols)


def test_pattern_totals_stream_restart(spark, small_dir, scratch):
    src = f"{scratch}/src"
    __import__("os").makedirs(src)
    _split(spark, small_dir, "phases", src, 4)
    out = f"{scratch}/out"
    patterns = spark.read.parquet(f"{small_dir}/patterns.parquet")
    # a second run from the same checkpoint must add nothing
    S.start_pattern_totals(S.read_stream(spark, src, "phases", 1), out).awaitTermination()
    S.start_pattern_totals(S.read_stream(spark, src, "phases", 1), out).awaitTermination()
    _same(S.read_pattern_totals(spark, out, patterns), usage.pattern_totals(spark, small_dir))
    last = BatchTable(spark, f"{out}/totals").read_last("pattern_id INT, total_us BIGINT")
    assert last.inputFiles() and all("batch_id=3/" in f for f in last.inputFiles())


def test_busy_idle_stream_in_two_runs(spark, small_dir, scratch):
    import os
    src, late = f"{scratch}/src", f"{scratch}/late"
    os.makedirs(src)
    os.makedirs(late)
    _split(spark, small_dir, "phases", late, 3)
    names = sorted(os.listdir(late))
    os.rename(f"{late}/{names[0]}", f"{src}/{names[0]}")
    out = f"{scratch}/out"
    S.start_busy_idle_by_day(S.read_stream(spark, src, "phases", 1), out).awaitTermination()
    for n in names[1:]:
        os.rename(f"{late}/{n}", f"{src}/{n}")
    S.start_busy_idle_by_day(S.read_stream(spark, src, "phases", 1), out).awaitTermination()
    _same(S.read_busy_idle_by_day(spark, out), calendar.busy_idle_by_day(spark, small_dir))


@pytest.mark.parametrize("query", ["pattern_totals_stream", "busy_idle_by_day_stream",
                                   "phase_lines_stream_ingest", "combo_requests_stream"])
def test_registered_streams_run(spark, small_dir, query):
    from iophase.plans import streams
    assert getattr(streams, query)(spark, small_dir).count() > 0
