"""Readers and writers: stored tables, raw trace ingest, request parsing."""
