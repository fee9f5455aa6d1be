"""How much was watched just before and after each server error, from the log feed and the view topic together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.functions.time import utc_date
from coursepulse.plans.logs import ERROR_LEVELS, parse_events
from coursepulse.session import run_folder
from coursepulse.streaming.ingest import ingest_available, stored_events
from coursepulse.streaming.sinks import BATCH_COLUMN, latest_per_key, read_days, store_by_day, write_empty_batch
from coursepulse.streaming.sources import replayed_log_lines, replayed_view_records

SPAN_SECONDS = 300
#: Moments are put in order by periods of so many spans, each in a task of its own.
SPANS_PER_PERIOD = 12

MOMENTS_SCHEMA = "level STRING, at TIMESTAMP, seconds BIGINT"
ERRORS_SCHEMA = "level STRING, event_time TIMESTAMP, seconds_before BIGINT, seconds_after BIGINT"


def watched_around(moments: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Seconds watched up to ``span_seconds`` before each error, and from it on for as long.

    ``moments`` holds errors, which have a ``level``, and watch time, which has none. Only errors with a
    ``fresh`` moment in reach are returned, and only those around which something was watched.
    """
    span = span_seconds * 1_000_000
    length = span * SPANS_PER_PERIOD
    time, is_error = F.unix_micros("at"), F.col("level").isNotNull()
    period = lambda micros: F.floor(micros / F.lit(length)).alias("period")
    place = lambda period, micros, bound: F.struct(period.alias("period"), micros.alias("time"), F.lit(bound).cast("int").alias("bound"))
    # An error asks for the total watched until a span before it, until it, and until a span after it. Watch time
    # near a border also stands in the neighbouring period, so that every period is complete.
    bounds = F.array(*[place(period(time), time + n * span, n) for n in (-1, 0, 1)])
    watched = F.transform(F.sequence(period(time - span), period(time + span)), lambda near: place(near, time, None))
    placed = moments.select("*", F.inline(F.when(is_error, bounds).otherwise(watched)))
    # What happens at a bound comes after it.
    until = Window.partitionBy("period").orderBy("time", F.col("bound").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = placed.select("level", "at", "fresh", "bound", F.sum("seconds").over(until).alias("total"),
                           F.count_if(F.col("fresh") & ~is_error).over(until).alias("news")).where(is_error)
    value = lambda name, bound: F.max(F.when(F.col("bound") == bound, F.col(name)))
    errors = totals.groupBy("level", F.col("at").alias("event_time")).agg(
        (value("total", 0) - value("total", -1)).alias("seconds_before"), (value("total", 1) - value("total", 0)).alias("seconds_after"),
        (F.bool_or("fresh") | (value("news", 1) > value("news", -1))).alias("fresh"))
    return errors.where(F.col("fresh") & (F.col("seconds_before") + F.col("seconds_after") > 0)).drop("fresh")


def start_errors_while_watching(lines: DataFrame, events: DataFrame, path: str, checkpoint: str, span_seconds: int = SPAN_SECONDS,
                                processing_time: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Publish under ``<path>/errors`` every error whose surroundings a trigger has changed.

    Errors and watch time are kept by day under ``<path>/moments``. Nothing is too late: a late line or event
    changes the errors around it, and these are published again. Lines with equal level and time are one error.
    """
    write_empty_batch(lines.sparkSession, f"{path}/errors", ERRORS_SCHEMA)
    errors = parse_events(lines).where(F.col("valid") & F.col("level").isin(*ERROR_LEVELS))
    moments = errors.select("level", F.col("event_time").alias("at"), F.lit(0).cast("long").alias("seconds")).unionByName(
        events.select(F.lit(None).cast("string").alias("level"), F.col("record_ts").alias("at"), F.col("seconds_watched").cast("long").alias("seconds")))
    # What an error in reach of a change needs lies within two spans of the change.
    reach = F.make_dt_interval(secs=F.lit(2 * span_seconds))

    def publish(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("level", "at").agg(F.sum("seconds").alias("seconds")).persist()
        store_by_day(added, "at", f"{path}/moments", batch_id)
        near = F.explode(F.sequence(utc_date(F.col("at") - reach), utc_date(F.col("at") + reach)))
        days = [row.day for row in added.select(near.alias("day")).distinct().collect()]
        if days:
            stored = read_days(added.sparkSession, f"{path}/moments", days, MOMENTS_SCHEMA)
            merged = stored.groupBy("level", "at").agg(F.sum("seconds").alias("seconds"), F.max(F.col(BATCH_COLUMN) == batch_id).alias("fresh"))
            watched_around(merged, span_seconds).write.mode("overwrite").parquet(f"{path}/errors/{BATCH_COLUMN}={batch_id}")
        added.unpersist()

    writer = moments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_errors(spark: SparkSession, path: str) -> DataFrame:
    """The last row published for each error."""
    return latest_per_key(spark, f"{path}/errors", ["level", "event_time"], ERRORS_SCHEMA)


def stream_errors_while_watching(spark: SparkSession, root: str) -> DataFrame:
    """Watch time in the five minutes before and after each server error."""
    out = run_folder(spark, "stream_errors_while_watching")
    ingest_available(replayed_view_records(spark, root), f"{out}/events", f"{out}/events_checkpoint")
    start_errors_while_watching(replayed_log_lines(spark, root), stored_events(spark, f"{out}/events"), out, f"{out}/checkpoint",
                                available_now=True).awaitTermination()
    return latest_errors(spark, out)


STREAM_ERRORS_WHILE_WATCHING_SQL = """
WITH p AS (SELECT string_split(line, ',') AS parts FROM log_feed),
f AS (SELECT upper(trim(parts[1])) AS level, trim(parts[2]) AS dt FROM p),
e AS (
    SELECT DISTINCT level, CAST(try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time
    FROM f
    WHERE level IN ('ERROR', 'FATAL') AND regexp_full_match(dt, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
      AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
r AS (SELECT DISTINCT topic, kafka_partition, record_offset, epoch_us(record_ts) AS t FROM view_records)
SELECT level, event_time, CAST(5 * count(*) FILTER (WHERE t < epoch_us(event_time)) AS BIGINT) AS seconds_before,
       CAST(5 * count(*) FILTER (WHERE t >= epoch_us(event_time)) AS BIGINT) AS seconds_after
FROM e JOIN r ON t >= epoch_us(event_time) - 300000000 AND t < epoch_us(event_time) + 300000000
GROUP BY level, event_time
"""
