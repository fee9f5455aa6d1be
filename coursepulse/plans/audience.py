"""Distinct viewers of any run of days, from one stored summary per day.

Viewers are numbered from 1 as they turn up. A day's summary is a bitmap of the numbers seen
on it, cut into blocks of 32,768 numbers. Bitmaps of several days combine without counting anybody twice, so
the views themselves are read only once, when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.time import utc_date
from coursepulse.operators.ranking import with_global_position
from coursepulse.session import run_folder
from coursepulse.sources.tables import read_table

VIEWERS_SCHEMA = "user_id BIGINT, number BIGINT"
SUMMARY_SCHEMA = "block BIGINT, viewers BINARY, day DATE"
PERIOD_DAYS = (7, 28)


def add_views(views: DataFrame, store: str) -> None:
    """Add views to the summaries under ``store``; only those of the views' own UTC days are written anew.

    Views without a time are left out. The same views may be added again without effect, also after a failure.
    One load at a time may run.
    """
    spark = views.sparkSession
    for name, schema in (("viewers", VIEWERS_SCHEMA), ("days", SUMMARY_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{store}/{name}")
    seen = views.where("viewed_at is not null").select("user_id", utc_date(F.col("viewed_at")).alias("day")).distinct()
    known = spark.read.schema(VIEWERS_SCHEMA).parquet(f"{store}/viewers")
    unknown = seen.select("user_id").distinct().join(known, "user_id", "left_anti")
    taken = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    new = with_global_position(unknown, [F.col("user_id")], "place")
    new.select("user_id", (F.col("place") + taken).cast("long").alias("number")).write.mode("append").parquet(f"{store}/viewers")

    known = spark.read.schema(VIEWERS_SCHEMA).parquet(f"{store}/viewers")
    added = seen.join(known, "user_id").groupBy("day", F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("viewers"))
    before = day_summaries(spark, store).join(seen.select("day").distinct(), "day", "left_semi")
    merged = before.unionByName(added).groupBy("day", "block").agg(F.bitmap_or_agg("viewers").alias("viewers"))
    merged.repartition("day").write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{store}/days")


def day_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{store}/days")


def viewers_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Exact distinct viewers of each period, given by its first and last day; 0 without any."""
    periods = periods.select("first_day", "last_day").distinct()
    days = periods.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    blocks = days.join(summaries, "day").groupBy("first_day", "last_day", "block").agg(F.bitmap_or_agg("viewers").alias("viewers"))
    counts = blocks.groupBy("first_day", "last_day").agg(F.sum(F.bitmap_count("viewers")).alias("viewers"))
    return periods.join(counts, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"))


def periods_to_each_day(summaries: DataFrame, lengths: tuple[int, ...] = PERIOD_DAYS) -> DataFrame:
    """For every day with views, the periods of so many days that end with it."""
    days = summaries.select("day").distinct()
    length = F.explode(F.array(*[F.lit(n) for n in lengths]))
    return days.select("day", length.alias("days")).select(F.date_sub("day", F.col("days") - 1).alias("first_day"), F.col("day").alias("last_day"))


def viewers_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewers of the 7 and the 28 days that end with each day."""
    store = run_folder(spark, "viewers_any_period")
    add_views(read_table(spark, root, "chapter_views"), store)
    summaries = day_summaries(spark, store)
    return viewers_in_periods(summaries, periods_to_each_day(summaries))


VIEWERS_ANY_PERIOD_SQL = """
WITH v AS (SELECT DISTINCT user_id, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM chapter_views WHERE viewed_at IS NOT NULL),
p AS (SELECT DISTINCT CAST(day - (n - 1) AS DATE) AS first_day, day AS last_day FROM v, (VALUES (7), (28)) l(n))
SELECT first_day, last_day, CAST(count(DISTINCT user_id) AS BIGINT) AS viewers
FROM p JOIN v ON v.day BETWEEN first_day AND last_day GROUP BY first_day, last_day
"""
