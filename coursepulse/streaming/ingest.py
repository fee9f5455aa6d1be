"""Streaming ingestion of the view topic into an event table, once per record.

Redelivered records are collapsed by (topic, partition, offset) in the stream's deduplication
state, which lives in the query checkpoint with the source offsets: a stopped query restarts from
the last committed offsets and still recognises every record it has already stored. Without a
lateness limit the state holds every key seen; with one, keys are forgotten once the watermark
passes their record time (a redelivery later than that would be stored again).

The table is written with Spark's file sink. Its log names the files that count, so neither a batch that is
written again after a crash nor a file left behind by one reaches those who read the table, streams included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursepulse.plans.records import RECORD_KEY, SECONDS_PER_RECORD, decode_records
from coursepulse.session import run_folder
from coursepulse.streaming.sinks import append_available, start_append
from coursepulse.streaming.sources import replayed_view_records

EVENT_SCHEMA = (
    "topic STRING, kafka_partition INT, record_offset BIGINT, record_ts TIMESTAMP, course_name STRING, "
    "seconds_watched INT"
)


def view_events(records: DataFrame, lateness: str | None = None,
                seconds_per_record: int = SECONDS_PER_RECORD) -> DataFrame:
    """Decoded view events, one per record, from a stream (or table) of topic records."""
    if lateness:
        unique = records.withWatermark("record_ts", lateness).dropDuplicatesWithinWatermark(list(RECORD_KEY))
    else:
        unique = records.dropDuplicates(list(RECORD_KEY))
    return decode_records(unique, seconds_per_record)


def start_event_ingest(records: DataFrame, table: str, checkpoint: str, lateness: str | None = None,
                       processing_time: str = "10 seconds") -> StreamingQuery:
    """Append new view events to ``table`` on each trigger until stopped; resumable from ``checkpoint``."""
    return start_append(view_events(records, lateness), table, checkpoint, processing_time)


def ingest_available(records: DataFrame, table: str, checkpoint: str, lateness: str | None = None) -> None:
    """Append the view events of every record available now, then stop."""
    append_available(view_events(records, lateness), table, checkpoint)


def read_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(table)


def stored_events(spark: SparkSession, table: str) -> DataFrame:
    """The event table as a stream: every event once, as ingestion adds them."""
    return spark.readStream.schema(EVENT_SCHEMA).parquet(table)


def decode_view_records(spark: SparkSession, root: str) -> DataFrame:
    """Turn raw topic records into a table of decoded view events, once per record."""
    out = run_folder(spark, "decode_view_records")
    ingest_available(replayed_view_records(spark, root), f"{out}/events", f"{out}/checkpoint")
    return read_events(spark, f"{out}/events")
