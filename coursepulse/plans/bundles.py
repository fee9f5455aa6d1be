"""Sets of courses that many of the same people watch."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.joins import join_lookup
from coursepulse.sources.tables import read_table

SMALLEST_SUPPORT = "0.01"


def watched_together(views: DataFrame, chapters: DataFrame, smallest_support: str = SMALLEST_SUPPORT) -> DataFrame:
    """Sets of two or more courses that at least a share of all viewers watch, found with frequent-pattern trees.

    A viewer watches a course by viewing any chapter of it. ``support`` is the share of viewers who watch all
    courses of the set, and ``lift`` how many times more often that is than if courses were picked
    independently. The share is given as text, which keeps it exact.
    """
    located = join_lookup(views.select("user_id", "chapter_id"), chapters.select("chapter_id", "course_id"), "chapter_id")
    watched = located.select("user_id", "course_id").distinct()
    baskets = watched.groupBy("user_id").agg(F.collect_list("course_id").alias("items"))
    viewers = baskets.count()
    needed = max(1, -(-viewers * Fraction(smallest_support) // 1))
    # Half a viewer less than needed, so that rounding cannot ask for one more.
    trees = FPGrowth(itemsCol="items", minSupport=min(1.0, max(0.0, (needed - 0.5) / max(viewers, 1))))
    found = trees.fit(baskets).freqItemsets
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("course_id"), (F.col("freq") / viewers).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    # As many rows as courses.
    chance = sets.select("items", "freq", F.explode("items").alias("course_id")).join(F.broadcast(single), "course_id").groupBy(
        "items", "freq").agg(F.product("share").alias("chance"))
    support = F.col("freq") / F.lit(viewers)
    return chance.select(F.array_join(F.col("items").cast("array<string>"), ",").alias("courses"), F.size("items").alias("size"),
                         F.col("freq").alias("users"), support.alias("support"), (support / F.col("chance")).alias("lift"))


def courses_viewed_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of courses that at least 1% of viewers watch."""
    return watched_together(read_table(spark, root, "chapter_views"), read_table(spark, root, "course_chapters"))
