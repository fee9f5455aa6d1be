"""Structured Streaming jobs over the live log feed and the view-record topic.

Sources (``sources``), transformations (``jobs``) and sinks (``sinks``) are kept apart: the same
windowed aggregation runs on a socket or Kafka source in production and on a folder of replayed
Parquet files in tests, and writes through an idempotent, restartable sink either way.
"""
