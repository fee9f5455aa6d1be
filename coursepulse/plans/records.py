"""Jobs over raw records of the view topic: whole-topic totals, decoded view events and the
lateness of records within each partition.

A record is identified by (topic, kafka_partition, record_offset); a redelivered copy is identical
in every column, so collapsing copies is a group-by on that key. The key is unique per record,
so the shuffle it needs is even however hot a course is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.decode import utf8_text
from coursepulse.operators.arrival import with_prior_max
from coursepulse.plans.lateness import LATENESS_THRESHOLDS
from coursepulse.session import run_folder
from coursepulse.sources.tables import read_table

RECORD_KEY = ("topic", "kafka_partition", "record_offset")
SECONDS_PER_RECORD = 5


def decode_records(records: DataFrame, seconds_per_record: int = SECONDS_PER_RECORD) -> DataFrame:
    """Decoded view events, before redeliveries are collapsed: course name and seconds watched."""
    return records.select(
        "topic", "kafka_partition", "record_offset", "record_ts",
        utf8_text(F.col("payload")).alias("course_name"),
        F.lit(seconds_per_record).alias("seconds_watched"),
    )


def distinct_view_events(records: DataFrame, seconds_per_record: int = SECONDS_PER_RECORD) -> DataFrame:
    """One decoded view event per record, redelivered copies collapsed."""
    return decode_records(records.dropDuplicates(list(RECORD_KEY)), seconds_per_record)


def topic_totals(records: DataFrame, seconds_per_record: int = SECONDS_PER_RECORD) -> DataFrame:
    """Records received, distinct records, seconds watched and distinct records without payload."""
    per_record = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("payload").isNull().cast("int")).alias("null_payload")
    )
    return per_record.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.count(F.lit(1)) * seconds_per_record).cast("long").alias("seconds_watched"),
        F.coalesce(F.sum("null_payload"), F.lit(0)).cast("long").alias("null_payloads"),
    )


def lateness_by_partition(records: DataFrame, thresholds=LATENESS_THRESHOLDS, block_rows: int | None = None) -> DataFrame:
    """Per topic partition: distinct records, late records, the largest lateness in seconds and
    records later than each threshold.

    A record is late when a record at a lower offset of the same partition carries a later
    record time; its lateness is the gap. A stream's watermark follows the latest record time
    across partitions, so these counts are a lower bound on what a lateness limit of that size
    drops. Redelivered copies count once. The running maximum runs per partition over blocks of
    offsets, so a hot partition is split into many tasks.
    """
    unique = records.dropDuplicates(list(RECORD_KEY)).select(*RECORD_KEY, "record_ts")
    extra = {} if block_rows is None else {"block_rows": block_rows}
    clocked = with_prior_max(unique, "record_ts", "clock_before", group=("topic", "kafka_partition"),
                             order="record_offset", across_groups=False, **extra)
    lateness = F.unix_micros(F.col("clock_before")) - F.unix_micros(F.col("record_ts"))
    late = clocked.select("topic", "kafka_partition", F.when(lateness > 0, lateness / F.lit(1_000_000)).alias("late"))
    return late.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("late").alias("late_records"),
        F.max("late").alias("max_seconds_late"),
        *[F.count_if(F.col("late") > F.lit(limit)).alias(f"later_than_{label}") for label, limit in thresholds],
    )


def view_record_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per partition of the view topic: records, late records and how late, to size a watermark."""
    return lateness_by_partition(read_table(spark, root, "view_records"))


def view_record_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-topic totals: records received, distinct records and seconds watched."""
    return topic_totals(read_table(spark, root, "view_records"))


def plain_name(text: Column) -> Column:
    """A course name as it is compared: in lower case, without outer spaces and tabs."""
    return F.lower(F.trim(text, F.lit(" \t")))


def watch_time_by_name(records: DataFrame, seconds_per_record: int = SECONDS_PER_RECORD) -> DataFrame:
    """Seconds watched per plain name. Payloads that are null, blank or not valid UTF-8 are the null name."""
    payload = F.col("payload").cast("string")
    name = F.nullif(F.when(F.is_valid_utf8(payload), plain_name(payload)), F.lit(""))
    return records.dropDuplicates(list(RECORD_KEY)).groupBy(name.alias("name")).agg(
        (F.count(F.lit(1)) * seconds_per_record).alias("seconds_watched"))


def attributed_watch_time(records: DataFrame, titles: DataFrame, seconds_per_record: int = SECONDS_PER_RECORD) -> DataFrame:
    """Seconds watched per name that records carry, with the one course whose title it fits, if there is one.

    Names and titles are compared as ``plain_name`` has them. A title that several courses share fits none of them.
    """
    unique = titles.groupBy(plain_name(F.col("title")).alias("name")).agg(
        F.count(F.lit(1)).alias("courses"), F.first("course_id").alias("course_id"), F.first("title").alias("title")
    ).where("courses = 1").drop("courses")
    return watch_time_by_name(records, seconds_per_record).join(unique, "name", "left")


def course_watch_time(spark: SparkSession, root: str) -> DataFrame:
    """Watch time of the view topic per course of the catalog.

    The names that fit no single course are written, with their seconds, to the review table
    ``set_aside`` in the run's folder.
    """
    out = run_folder(spark, "course_watch_time")
    named = attributed_watch_time(read_table(spark, root, "view_records"), read_table(spark, root, "course_titles"))
    named.write.parquet(f"{out}/names")
    named = spark.read.schema(named.schema).parquet(f"{out}/names")
    named.where("course_id is null").select("name", "seconds_watched").write.parquet(f"{out}/set_aside")
    return named.where("course_id is not null").select("course_id", "title", "seconds_watched")


COURSE_WATCH_TIME_SQL = """
WITH r AS (SELECT DISTINCT topic, kafka_partition, record_offset, payload FROM view_records),
n AS (SELECT lower(trim(try(decode(payload)), chr(32) || chr(9))) AS name FROM r),
t AS (
    SELECT lower(trim(title, chr(32) || chr(9))) AS name, any_value(course_id) AS course_id, any_value(title) AS title
    FROM course_titles GROUP BY 1 HAVING count(*) = 1
)
SELECT course_id, title, CAST(5 * count(*) AS BIGINT) AS seconds_watched
FROM n JOIN t USING (name) WHERE name <> '' GROUP BY course_id, title
"""

VIEW_RECORD_TOTALS_SQL = """
WITH per_record AS (
    SELECT topic, kafka_partition, record_offset, count(*) AS copies,
           max(CASE WHEN payload IS NULL THEN 1 ELSE 0 END) AS null_payload
    FROM view_records GROUP BY topic, kafka_partition, record_offset
)
SELECT CAST(sum(copies) AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS distinct_records,
       CAST(5 * count(*) AS BIGINT) AS seconds_watched, CAST(sum(null_payload) AS BIGINT) AS null_payloads
FROM per_record
"""

VIEW_RECORD_LATENESS_SQL = """
WITH u AS (SELECT DISTINCT topic, kafka_partition, record_offset, record_ts FROM view_records),
c AS (
    SELECT *, max(record_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY record_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM u
),
l AS (
    SELECT topic, kafka_partition,
           CASE WHEN clock > record_ts THEN (epoch_us(clock) - epoch_us(record_ts)) / 1000000 END AS late
    FROM c
)
SELECT topic, kafka_partition, CAST(count(*) AS BIGINT) AS records, CAST(count(late) AS BIGINT) AS late_records,
       max(late) AS max_seconds_late,
       CAST(count(*) FILTER (WHERE late > 600) AS BIGINT) AS later_than_10m,
       CAST(count(*) FILTER (WHERE late > 3600) AS BIGINT) AS later_than_1h,
       CAST(count(*) FILTER (WHERE late > 86400) AS BIGINT) AS later_than_1d
FROM l GROUP BY 1, 2
"""
