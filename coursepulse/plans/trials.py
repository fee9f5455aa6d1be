"""Free-trial reports: conversion by country group, the payment curve, and the watched-seconds
square-root pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.rules import country_group
from coursepulse.sources.tables import read_table

# Payment depths reported by the payment curve: at least 1 to at least 12 payments.
MAX_PAYMENTS = 12


def with_country_group(trials: DataFrame) -> DataFrame:
    return trials.withColumn("country_group", country_group(F.col("country")))


def group_conversion(trials: DataFrame) -> DataFrame:
    """Trials, paying trials and conversion rate per country group."""
    return (
        with_country_group(trials)
        .groupBy("country_group")
        .agg(F.count(F.lit(1)).alias("trials"), F.count_if(F.col("payments_made") >= 1).alias("paid"))
        .withColumn("paid_rate", F.col("paid") / F.col("trials"))
    )


def payment_curve(trials: DataFrame, max_payments: int = MAX_PAYMENTS) -> DataFrame:
    """Per rebill period and country group, for n = 1..``max_payments``: trials that made at least
    n payments, all trials of the group and their share.

    Trials are counted per (period, group, payments made) with a partial aggregate, so the shuffle
    carries one row per task and distinct payment count; the running total from the deepest
    payment count down is a window over those few rows per group.
    """
    keys = ["rebill_period", "country_group"]
    counts = with_country_group(trials).groupBy(*keys, "payments_made").agg(F.count(F.lit(1)).alias("n"))
    deeper_first = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("payments_made")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = counts.select(*keys, "payments_made", F.sum("n").over(deeper_first).alias("reached"),
                            F.sum("n").over(Window.partitionBy(*keys)).alias("trials"))
    depths = (
        reached.select(*keys, "trials").distinct()
        .withColumn("payments", F.explode(F.sequence(F.lit(1), F.lit(max_payments))))
    )
    # the smallest payment count at or above each depth carries the running total for that depth
    at_or_above = depths.join(reached.drop("trials"), keys).where(F.col("payments_made") >= F.col("payments"))
    firsts = at_or_above.groupBy(*keys, "payments").agg(F.max("reached").alias("trials_reaching"))
    curve = depths.join(firsts, [*keys, "payments"], "left").fillna(0, ["trials_reaching"])
    return curve.select(*keys, "payments", "trials_reaching", "trials",
                        (F.col("trials_reaching") / F.col("trials")).alias("share"))


def engagement_by_payments(trials: DataFrame) -> DataFrame:
    """Per rebill period and payments made: trials, and the mean and sample standard deviation of
    seconds watched and of chapter accesses during the trial. One partial aggregate; the result
    has one row per (period, payment count)."""
    return trials.groupBy("rebill_period", "payments_made").agg(
        F.count(F.lit(1)).alias("trials"),
        F.avg("seconds_watched").alias("mean_seconds_watched"),
        F.stddev_samp("seconds_watched").alias("stddev_seconds_watched"),
        F.avg("chapter_access_count").alias("mean_chapter_accesses"),
        F.stddev_samp("chapter_access_count").alias("stddev_chapter_accesses"),
    )


def value_with_root(df: DataFrame, column: str) -> DataFrame:
    """Each value as a double next to its square root (both null for a null value)."""
    value = F.col(column).cast("double")
    pair = F.struct(value.alias("value"), F.sqrt(value).alias("root"))
    return df.select(pair.alias("pair")).select("pair.value", "pair.root")


def trial_group_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Trials, paying trials and conversion rate per country group."""
    return group_conversion(read_table(spark, root, "free_trials"))


def trial_payment_curve(spark: SparkSession, root: str) -> DataFrame:
    """Trials reaching each payment count, per rebill period and country group."""
    return payment_curve(read_table(spark, root, "free_trials"))


def trial_engagement_by_payments(spark: SparkSession, root: str) -> DataFrame:
    """Watch time and chapter accesses during trials, by rebill period and payments made."""
    return engagement_by_payments(read_table(spark, root, "free_trials"))


def value_square_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's seconds watched paired with its square root."""
    return value_with_root(read_table(spark, root, "free_trials"), "seconds_watched")


TRIAL_GROUP_CONVERSION_RATES_SQL = """
WITH g AS (
    SELECT CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
                WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT', 'CY',
                                 'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI', 'SK', 'FI',
                                 'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
                ELSE 'OTHER' END AS country_group, payments_made
    FROM free_trials
)
SELECT country_group, CAST(count(*) AS BIGINT) AS trials,
       CAST(count(*) FILTER (WHERE payments_made >= 1) AS BIGINT) AS paid,
       count(*) FILTER (WHERE payments_made >= 1) / count(*) AS paid_rate
FROM g GROUP BY country_group
"""

VALUE_SQUARE_ROOTS_SQL = """
SELECT CAST(seconds_watched AS DOUBLE) AS value, sqrt(CAST(seconds_watched AS DOUBLE)) AS root FROM free_trials
"""

TRIAL_PAYMENT_CURVE_SQL = """
WITH g AS (
    SELECT rebill_period,
           CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
                WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT', 'CY',
                                 'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI', 'SK', 'FI',
                                 'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
                ELSE 'OTHER' END AS country_group, payments_made
    FROM free_trials
)
SELECT rebill_period, country_group, CAST(d.n AS INTEGER) AS payments,
       CAST(count(*) FILTER (WHERE payments_made >= d.n) AS BIGINT) AS trials_reaching,
       CAST(count(*) AS BIGINT) AS trials,
       count(*) FILTER (WHERE payments_made >= d.n) / count(*) AS share
FROM g CROSS JOIN range(1, 13) d(n)
GROUP BY 1, 2, 3
"""

TRIAL_ENGAGEMENT_BY_PAYMENTS_SQL = """
SELECT rebill_period, payments_made, CAST(count(*) AS BIGINT) AS trials,
       avg(seconds_watched) AS mean_seconds_watched, stddev_samp(seconds_watched) AS stddev_seconds_watched,
       avg(chapter_access_count) AS mean_chapter_accesses, stddev_samp(chapter_access_count) AS stddev_chapter_accesses
FROM free_trials GROUP BY 1, 2
"""
