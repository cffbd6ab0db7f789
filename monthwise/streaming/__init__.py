"""Structured Streaming jobs that incrementally update stored tables.

Updates can arrive months late and must still be applied, so no watermarks are used. Deduplication
state is kept in Spark's state store; values and forecasts are kept in the jobs' output tables.
Each micro-batch is one named `StoredTable` load, which is skipped if replayed after a restart.
"""
