"""Streaming jobs.

Each ``keep_*`` or ``ingest_*`` function starts a query on any streaming DataFrame with its feed's
schema. Each ``stream_*`` job runs one of them as a backfill from a source directory and returns the table.
"""
