"""Pipelines (aggregate, refresh, backfill, ingest) and runnable jobs over a warehouse folder."""
