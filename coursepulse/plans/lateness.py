"""How late rows of the chapter-view feed arrive, to size a stream's lateness limit.

The site writes views in arrival order. A view is late when its time is earlier than the latest
time among the views that arrived before it (the stream clock it met); its lateness is the gap.
A watermark of lateness L drops exactly the views later than L, so the counts past each
threshold say what a given limit would cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.time import utc_month_start
from coursepulse.operators.arrival import with_arrival_order, with_prior_max
from coursepulse.sources.tables import read_table

# Lateness thresholds reported, in seconds: ten minutes, one hour, one day.
LATENESS_THRESHOLDS: tuple[tuple[str, int], ...] = (("10m", 600), ("1h", 3_600), ("1d", 86_400))


def lateness_by_month(views: DataFrame, thresholds: Sequence[tuple[str, int]] = LATENESS_THRESHOLDS,
                      block_rows: int | None = None) -> DataFrame:
    """Per UTC month of the stream clock at arrival: views, late views, largest lateness, and views
    later than each threshold. Views without a time carry no clock and are left out.

    ``views`` is a scan of the feed (its file order is the arrival order).
    """
    ordered = with_arrival_order(views).select("viewed_at", "_arrival_file", "_arrival_row")
    extra = {} if block_rows is None else {"block_rows": block_rows}
    clocked = with_prior_max(ordered, "viewed_at", "clock_before", **extra).where(F.col("viewed_at").isNotNull())
    lateness = F.unix_micros(F.col("clock_before")) - F.unix_micros(F.col("viewed_at"))
    seconds_late = F.when(lateness > 0, lateness / F.lit(1_000_000))
    clock = F.greatest(F.col("clock_before"), F.col("viewed_at"))
    per_view = clocked.select(utc_month_start(clock).alias("month"), seconds_late.alias("seconds_late"))
    return per_view.groupBy("month").agg(
        F.count(F.lit(1)).alias("views"),
        F.count("seconds_late").alias("late_views"),
        F.max("seconds_late").alias("max_seconds_late"),
        *[F.count_if(F.col("seconds_late") > F.lit(limit)).alias(f"later_than_{label}") for label, limit in thresholds],
    )


def view_lateness_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month of arrival: chapter views, late views, the largest lateness and views past set limits."""
    return lateness_by_month(read_table(spark, root, "chapter_views"))
