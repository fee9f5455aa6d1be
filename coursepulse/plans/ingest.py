"""Loading raw feeds into clean tables with a quarantine for rows that fail a check.

Each loader reads its source once, marks every row with its outcome and writes one Parquet table
partitioned by it: ``outcome=clean`` and ``outcome=quarantine``. A run overwrites its own folder, so it
can be repeated after a failure without leaving duplicates behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.joins import broadcast_if_small
from coursepulse.plans.logs import parse_events
from coursepulse.session import run_folder
from coursepulse.sources.tables import read_table


CLEAN, QUARANTINE = "clean", "quarantine"


def _outcome(good: Column) -> Column:
    return F.when(good, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("outcome")


def sorted_chapter_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Views with their course and outcome.

    Views of known chapters are clean, exact repeats collapsed to one row. Those of unknown chapters are
    set aside with all their repeats, as they arrived.
    """
    catalog = broadcast_if_small(chapters.select("chapter_id", "course_id", F.lit(True).alias("known")))
    counted = views.groupBy("user_id", "chapter_id", "viewed_at").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    copies = F.when(F.col("known"), F.lit(1)).otherwise(F.col("copies"))
    return (counted.join(catalog, "chapter_id", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
            .select("user_id", "chapter_id", "course_id", "viewed_at", _outcome(F.coalesce("known", F.lit(False)))))


def sorted_log_lines(lines: DataFrame) -> DataFrame:
    """Every log line with its outcome: typed fields if it is valid, else the line as it arrived."""
    typed = [F.when(F.col("valid"), F.col(c)).alias(c) for c in ("level", "event_time", "message")]
    return parse_events(lines).select("received_at", *typed, F.when(~F.col("valid"), F.col("line")).alias("line"),
                                      _outcome(F.col("valid")))


def write_outcomes(rows: DataFrame, out: str) -> DataFrame:
    """Write rows under ``out``, partitioned by their outcome, and return the written table."""
    rows.write.mode("overwrite").partitionBy("outcome").parquet(out)
    return rows.sparkSession.read.schema(rows.schema).parquet(out)


def ingest_chapter_views(spark: SparkSession, root: str) -> DataFrame:
    """Load raw chapter views into a clean view table, setting aside views of unknown chapters."""
    views, chapters = read_table(spark, root, "chapter_views"), read_table(spark, root, "course_chapters")
    written = write_outcomes(sorted_chapter_views(views, chapters), run_folder(spark, "ingest_chapter_views"))
    return written.where(F.col("outcome") == CLEAN).drop("outcome")


def parse_log_feed(spark: SparkSession, root: str) -> DataFrame:
    """Turn raw log lines into typed events, setting aside lines that are not a level and a date."""
    written = write_outcomes(sorted_log_lines(read_table(spark, root, "log_feed")), run_folder(spark, "parse_log_feed"))
    return written.where(F.col("outcome") == CLEAN).drop("outcome", "line")


INGEST_CHAPTER_VIEWS_SQL = """
SELECT DISTINCT v.user_id, v.chapter_id, c.course_id, v.viewed_at
FROM chapter_views v JOIN course_chapters c ON v.chapter_id = c.chapter_id
"""

PARSE_LOG_FEED_SQL = """
WITH p AS (
    SELECT received_at, string_split(line, ',') AS parts FROM log_feed
),
f AS (
    SELECT received_at, upper(trim(parts[1])) AS level, trim(parts[2]) AS dt,
           CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], ',') END AS message
    FROM p
)
SELECT received_at, level,
       CAST(try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time, message
FROM f
WHERE level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')
  AND regexp_full_match(dt, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
