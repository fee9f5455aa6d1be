"""Jobs over the view-event replay file: view counts per course key, titles, a dense daily grid,
and the replay itself as keyless text records for the view topic.

Ticks are counted per key before any join, so the hot course collapses to one row per task
before the shuffle and the title lookup joins a table no larger than the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.joins import join_lookup
from coursepulse.sources.tables import read_table

SECONDS_PER_DAY = 86_400
MISSING_TITLE = "BLANK"


def tick_counts(ticks: DataFrame) -> DataFrame:
    """(course_key, tick_count): rows per key, repeats included."""
    return ticks.groupBy("course_key").agg(F.count(F.lit(1)).alias("tick_count"))


def counts_with_upper_titles(ticks: DataFrame, titles: DataFrame, missing: str = MISSING_TITLE) -> DataFrame:
    """Per course key: upper-cased title (``missing`` when untitled) and its tick count."""
    named = titles.select(F.col("course_id").alias("course_key"), "title")
    joined = join_lookup(tick_counts(ticks), named, "course_key", "left")
    return joined.select(
        "course_key",
        F.coalesce(F.upper(F.col("title")), F.lit(missing)).alias("title"),
        "tick_count",
    )


def counts_for_all_titles(ticks: DataFrame, titles: DataFrame) -> DataFrame:
    """Every titled course with its tick count, 0 when never viewed."""
    counts = tick_counts(ticks).withColumnRenamed("course_key", "course_id")
    joined = titles.select("course_id", "title").join(counts, "course_id", "left")
    return joined.select("course_id", "title", F.coalesce(F.col("tick_count"), F.lit(0)).alias("tick_count"))


def daily_grid(ticks: DataFrame, titles: DataFrame) -> DataFrame:
    """Tick counts for every (replay day, titled course), zeros filled; days run 0..last day seen.

    The grid is generated per course from a scalar subquery for the last day, then outer-joined
    with the counts on (day, course_id); the grid itself is the size of the result.
    """
    day = F.floor(F.col("tick") / F.lit(SECONDS_PER_DAY)).cast("long")
    counts = ticks.groupBy(day.alias("day"), F.col("course_key").alias("course_id")).agg(
        F.count(F.lit(1)).alias("tick_count")
    )
    last_day = ticks.select(F.max(day)).scalar()
    grid = titles.select("course_id").withColumn("day", F.explode(F.sequence(F.lit(0).cast("long"), last_day)))
    joined = grid.join(counts, ["day", "course_id"], "left")
    return joined.select("day", "course_id", F.coalesce(F.col("tick_count"), F.lit(0)).alias("tick_count"))


def named_view_events(ticks: DataFrame, titles: DataFrame) -> DataFrame:
    """Each replay row with its course's stored title (null when untitled), in tick then file order."""
    ordered = ticks.select(
        "tick", "course_key", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    named = titles.select(F.col("course_id").alias("course_key"), F.col("title").alias("course_name"))
    joined = join_lookup(ordered, named, "course_key", "left")
    return joined.orderBy("tick", "_file", "_row").select("tick", "course_key", "course_name")


def as_topic_records(events: DataFrame) -> DataFrame:
    """Keyless records whose value is the course name as UTF-8 text (the topic's wire layout)."""
    return events.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("course_name"), "UTF-8").alias("value"))


def publish_records(events: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish every event as a keyless record, waiting for acknowledgement by all replicas.

    Needs Spark's Kafka connector on the classpath. Delivery is at-least-once, as for any batch
    write to Kafka; consumers collapse redeliveries by (topic, partition, offset).
    """
    (
        as_topic_records(events)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )


def view_counts_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Replayed view counts per course key, with the upper-cased title or BLANK."""
    return counts_with_upper_titles(read_table(spark, root, "view_ticks"), read_table(spark, root, "course_titles"))


def title_view_counts_all(spark: SparkSession, root: str) -> DataFrame:
    """Every titled course with its replayed view count, zero when never viewed."""
    return counts_for_all_titles(read_table(spark, root, "view_ticks"), read_table(spark, root, "course_titles"))


def daily_course_views_dense(spark: SparkSession, root: str) -> DataFrame:
    """Dense grid of replay day by titled course with view counts, zeros filled."""
    return daily_grid(read_table(spark, root, "view_ticks"), read_table(spark, root, "course_titles"))


def publish_view_events(spark: SparkSession, root: str) -> DataFrame:
    """The replay file with course names, in replay order: the rows the producer publishes."""
    return named_view_events(read_table(spark, root, "view_ticks"), read_table(spark, root, "course_titles"))


VIEW_COUNTS_WITH_TITLES_SQL = """
SELECT v.course_key, coalesce(upper(t.title), 'BLANK') AS title, v.tick_count
FROM (SELECT course_key, CAST(count(*) AS BIGINT) AS tick_count FROM view_ticks GROUP BY course_key) v
LEFT JOIN course_titles t ON t.course_id = v.course_key
"""

TITLE_VIEW_COUNTS_ALL_SQL = """
SELECT t.course_id, t.title, CAST(coalesce(v.tick_count, 0) AS BIGINT) AS tick_count
FROM course_titles t
LEFT JOIN (SELECT course_key, count(*) AS tick_count FROM view_ticks GROUP BY course_key) v
  ON t.course_id = v.course_key
"""

DAILY_COURSE_VIEWS_DENSE_SQL = """
WITH days AS (SELECT CAST(range AS BIGINT) AS day FROM range(0, (SELECT max(tick) // 86400 + 1 FROM view_ticks))),
counts AS (SELECT tick // 86400 AS day, course_key, count(*) AS n FROM view_ticks GROUP BY 1, 2)
SELECT d.day, t.course_id, CAST(coalesce(c.n, 0) AS BIGINT) AS tick_count
FROM days d CROSS JOIN course_titles t
LEFT JOIN counts c ON c.day = d.day AND c.course_key = t.course_id
"""

PUBLISH_VIEW_EVENTS_SQL = """
SELECT v.tick, v.course_key, t.title AS course_name
FROM view_ticks v LEFT JOIN course_titles t ON t.course_id = v.course_key
"""
