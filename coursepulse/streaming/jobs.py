"""Windowed stream aggregates over the log feed and the view-record topic.

Windows are half-open ``[start, end)``, aligned to the epoch in UTC. The state of the streams holds totals of
short steps only (a minute, five seconds). Each trigger adds up the overlapping windows whose steps it has
changed and publishes them (``start_windows``), so a record is never copied into each of its windows, and
a trigger reads the days around its changes, however long the stream has been running.

Watch time is counted from the event table (see ``coursepulse.streaming.ingest``), which holds every
record once however often it was delivered; only the stream that fills it has to remember records.

Without a watermark (the default) every record counts, however late, and the state keeps every step;
``watermarked_watch_time`` bounds the state by dropping records later than a lateness limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.functions.text import first_field
from coursepulse.functions.time import utc_date
from coursepulse.plans.logs import parse_quality
from coursepulse.plans.records import RECORD_KEY, SECONDS_PER_RECORD, decode_records
from coursepulse.session import run_folder
from coursepulse.streaming.ingest import ingest_available, stored_events
from coursepulse.streaming.sinks import (
    BATCH_COLUMN,
    all_rows,
    flatten_window,
    latest_per_key,
    latest_rows,
    read_days,
    run_available,
    store_by_day,
    write_empty_batch,
)
from coursepulse.streaming.sources import replayed_log_lines, replayed_view_records

LOG_WINDOW, LOG_SLIDE = "1 minute", "5 seconds"
WATCH_STEP = "1 minute"
TUMBLING_WINDOW = "2 minutes"
SLIDING_WINDOW, SLIDING_SLIDE = "60 minutes", "1 minute"
LEADERBOARD_SIZE = 50
DEFAULT_LATENESS = "10 minutes"

LEVEL_COUNTS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, level STRING, line_count BIGINT"
PARSE_QUALITY_SCHEMA = (
    "arrival_date DATE, lines BIGINT, valid BIGINT, blank BIGINT, padded BIGINT, wrong_case BIGINT, "
    "unparseable BIGINT, valid_share DOUBLE"
)
WATCH_TIME_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, course_name STRING, seconds_watched BIGINT"
WATCH_KEYS = ["window_start", "window_end", "course_name"]
RANKING_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, course_name STRING, seconds_watched BIGINT"
)


def level_counts(lines: DataFrame, slide: str = LOG_SLIDE, delimiter: str = ",") -> DataFrame:
    """Lines per (step of arrival time, level); the level is kept exactly as written."""
    return lines.groupBy(
        F.window("received_at", slide), first_field(F.col("line"), delimiter).alias("level")
    ).agg(F.count(F.lit(1)).alias("line_count"))


def watch_totals(events: DataFrame, step: str = WATCH_STEP) -> DataFrame:
    """Seconds watched per (step of record time, course name), from events that are there once each."""
    return events.groupBy(F.window("record_ts", step), "course_name").agg(
        F.sum("seconds_watched").cast("long").alias("seconds_watched")
    )


def over_windows(totals: DataFrame, key: str, value: str, length: str, slide: str | None = None) -> DataFrame:
    """Totals of longer, possibly overlapping windows from those of the short steps they consist of."""
    window = F.window("window_start", length, slide or length)
    return flatten_window(totals.groupBy(window, key).agg(F.sum(value).cast("long").alias(value)))


def watermarked_watch_time(records: DataFrame, lateness: str = DEFAULT_LATENESS, length: str = TUMBLING_WINDOW,
                           seconds_per_record: int = SECONDS_PER_RECORD) -> DataFrame:
    """Tumbling watch time with a lateness limit: state for a window is dropped once the
    watermark passes its end, and records later than that are ignored (append mode)."""
    events = decode_records(
        records.withWatermark("record_ts", lateness).dropDuplicatesWithinWatermark(list(RECORD_KEY)),
        seconds_per_record,
    )
    return events.groupBy(F.window("record_ts", length), "course_name").agg(
        F.sum("seconds_watched").cast("long").alias("seconds_watched")
    )


def rank_windows(totals: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top ``k`` named courses of each window by seconds watched, ties by name; rank 1..k."""
    named = totals.where(F.col("course_name").isNotNull())
    w = Window.partitionBy("window_start").orderBy(F.desc("seconds_watched"), F.asc("course_name"))
    ranked = named.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", "rank", "course_name", "seconds_watched")


def start_windows(steps: DataFrame, path: str, checkpoint: str, key: str, value: str, length: str, slide: str,
                  shape: Callable[[DataFrame], DataFrame] = lambda totals: totals,
                  processing_time: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Publish under ``<path>/windows`` all overlapping windows whose totals a trigger has changed.

    ``steps`` are running totals of steps as long as ``slide``. The changed ones are kept by day under
    ``<path>/steps``, and windows are added up from the latest total of each step in them. ``shape`` makes the
    rows to publish from the whole totals of the changed windows. A late record changes windows that were published
    before, and these are published again. A trigger that is run again after a failure replaces its output.
    """
    schema = f"window_start TIMESTAMP, window_end TIMESTAMP, {key} STRING, {value} BIGINT"
    spark = steps.sparkSession
    write_empty_batch(spark, f"{path}/windows", shape(spark.createDataFrame([], schema)).schema)
    reach = F.expr(f"interval {length}") - F.expr(f"interval {slide}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = flatten_window(batch).persist()
        store_by_day(changes, "window_start", f"{path}/steps", batch_id)
        changed = changes.select("window_start").distinct()
        near = changed.select(F.explode(F.sequence(
            F.col("window_start") - reach, F.col("window_start") + reach, F.expr(f"interval {slide}"))).alias("window_start")).distinct()
        days = [row.day for row in near.select(utc_date(F.col("window_start")).alias("day")).distinct().collect()]
        if days:
            latest = latest_rows(read_days(spark, f"{path}/steps", days, schema), ["window_start", "window_end", key])
            totals = over_windows(latest.join(near, "window_start", "left_semi"), key, value, length, slide)
            windows = changed.select(F.window("window_start", length, slide).start.alias("window_start")).distinct()
            shape(totals.join(windows, "window_start", "left_semi")).write.mode("overwrite").parquet(
                f"{path}/windows/{BATCH_COLUMN}={batch_id}")
        changes.unpersist()

    writer = steps.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_leaderboard(events: DataFrame, path: str, checkpoint: str, k: int = LEADERBOARD_SIZE,
                      processing_time: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Publish the top ``k`` of every sliding hour whose totals a trigger has changed."""
    return start_windows(watch_totals(events), path, checkpoint, "course_name", "seconds_watched", SLIDING_WINDOW,
                         SLIDING_SLIDE, lambda totals: rank_windows(totals, k), processing_time, available_now)


def latest_rankings(spark: SparkSession, path: str) -> DataFrame:
    """The last ranking published for each window. Totals only grow, so a window never loses a rank."""
    found = latest_per_key(spark, f"{path}/windows", ["window_start", "window_end", "rank"], RANKING_SCHEMA)
    return found.select("window_start", "window_end", "rank", "course_name", "seconds_watched")


def _run_update(spark: SparkSession, stream: DataFrame, out: str, schema: str, keys: list[str]) -> DataFrame:
    """Run ``stream`` over the input present now and return the final value of each group.

    The state of a stateful query is split into ``spark.sql.shuffle.partitions`` parts when it
    first runs, and its checkpoint keeps that number; size it for the cluster before the first run.
    """
    run_available(stream, f"{out}/changes", f"{out}/checkpoint", "update")
    return latest_per_key(spark, f"{out}/changes", keys, schema)


def _events(spark: SparkSession, root: str, out: str) -> DataFrame:
    """A stream of the view topic's events, which are first stored once each in a table of their own."""
    ingest_available(replayed_view_records(spark, root), f"{out}/events", f"{out}/events_checkpoint")
    return stored_events(spark, f"{out}/events")


def stream_log_level_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sliding one-minute counts of log lines per level, every five seconds, over the log feed."""
    out = run_folder(spark, "stream_log_level_window_counts")
    start_windows(level_counts(replayed_log_lines(spark, root)), out, f"{out}/checkpoint", "level", "line_count",
                  LOG_WINDOW, LOG_SLIDE, available_now=True).awaitTermination()
    return latest_per_key(spark, f"{out}/windows", ["window_start", "window_end", "level"], LEVEL_COUNTS_SCHEMA)


def stream_log_parse_quality(spark: SparkSession, root: str) -> DataFrame:
    """Feed hygiene per day of arrival, kept current by a stream over the log feed.

    The state is one row of counts per arrival day. Update mode rewrites only the days a trigger
    touched; the final value of a day is its row from the latest batch.
    """
    return _run_update(spark, parse_quality(replayed_log_lines(spark, root)), run_folder(spark, "stream_log_parse_quality"),
                       PARSE_QUALITY_SCHEMA, ["arrival_date"])


def stream_watch_time_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Seconds watched per course name in two-minute tumbling windows of record time."""
    out = run_folder(spark, "stream_watch_time_tumbling")
    return _run_update(spark, watch_totals(_events(spark, root, out), TUMBLING_WINDOW), out, WATCH_TIME_SCHEMA, WATCH_KEYS)


def stream_watch_sliding_totals(spark: SparkSession, root: str) -> DataFrame:
    """Seconds watched per course name over the last hour, recomputed every minute."""
    out = run_folder(spark, "stream_watch_sliding_totals")
    start_windows(watch_totals(_events(spark, root, out)), out, f"{out}/checkpoint", "course_name", "seconds_watched",
                  SLIDING_WINDOW, SLIDING_SLIDE, available_now=True).awaitTermination()
    return latest_per_key(spark, f"{out}/windows", WATCH_KEYS, WATCH_TIME_SCHEMA)


def stream_watch_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 courses by seconds watched in each sliding hour: the last ranking published for each."""
    out = run_folder(spark, "stream_watch_leaderboard")
    query = start_leaderboard(_events(spark, root, out), out, f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return latest_rankings(spark, out)


def stream_watch_time_watermarked(spark: SparkSession, root: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Two-minute watch-time totals with a lateness limit; closed windows only."""
    out = run_folder(spark, "stream_watch_time_watermarked")
    stream = watermarked_watch_time(replayed_view_records(spark, root), lateness)
    run_available(stream, f"{out}/windows", f"{out}/checkpoint", "append")
    return all_rows(spark, f"{out}/windows", WATCH_TIME_SCHEMA)


STREAM_LOG_LEVEL_WINDOW_COUNTS_SQL = """
WITH l AS (SELECT epoch_us(received_at) AS us, split_part(line, ',', 1) AS level FROM log_feed),
w AS (SELECT level, (us // 5000000) * 5000000 - k * 5000000 AS ws FROM l CROSS JOIN range(0, 12) r(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, level,
       CAST(count(*) AS BIGINT) AS line_count
FROM w GROUP BY ws, level
"""
