"""Structured Streaming jobs: incremental ingest and running rollups.

All sinks use :class:`iophase.sources.batches.BatchTable` through
``foreachBatch``: a micro-batch is written to its own attempt folder and then
committed, so a restart from the checkpoint that replays a batch never doubles
rows. No query sets a watermark, so no row is dropped for arriving late; the
aggregation state stays bounded because keys are patterns or trace days.
"""
