"""Subscriber reports: cancellations by tenure and billing period, and month-over-month view changes.

The monthly subscriber table carries exact repeats of some rows; they are removed before counting
(a partial de-duplication per task, then one shuffle). The report has one row per (tenure,
rebill period), so its aggregate is partial before the shuffle as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.sources.tables import read_table


def cancellations_by_tenure(subscribers: DataFrame) -> DataFrame:
    """Per months since first subscription and rebill period: subscriber-months, cancellations
    among those with a known status, and the cancellation rate."""
    # whole-row repeats only: two different rows for one customer and month both count
    unique = subscribers.dropDuplicates()
    counts = unique.groupBy(
        F.col("firstSub").alias("months_subscribed"), F.col("rebill_period_in_months").alias("rebill_period")
    ).agg(
        F.count(F.lit(1)).alias("subscriber_months"),
        F.count("is_cancelled").alias("known_status"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
    )
    return counts.withColumn("cancel_rate", F.try_divide(F.col("cancelled"), F.col("known_status")))


def monthly_views(subscribers: DataFrame) -> DataFrame:
    """One row per customer and calendar month: ``last_month_views`` of the month's latest
    observation (the largest non-null value when that date has several rows)."""
    month = F.trunc(F.col("observation_date"), "month")
    latest = F.max_by(F.col("last_month_views"), F.struct("observation_date", "last_month_views"))
    return subscribers.groupBy("customer_id", month.alias("month")).agg(latest.alias("last_month_views"))


def view_changes(subscribers: DataFrame) -> DataFrame:
    """Each customer-month's views next to the previous calendar month's and the change.

    The previous month is found with an equi-join on (customer, month) rather than a window over
    each customer's history, so even a customer holding a large share of the rows is spread over
    many join keys; both sides are already one row per key.
    """
    current = monthly_views(subscribers)
    previous = current.select(
        "customer_id", F.add_months(F.col("month"), 1).alias("month"), F.col("last_month_views").alias("previous_views")
    )
    joined = current.join(previous, ["customer_id", "month"], "left")
    return joined.select(
        "customer_id", "month", "last_month_views", "previous_views",
        (F.col("last_month_views") - F.col("previous_views")).alias("change"),
    )


def months_since_increase(subscribers: DataFrame) -> DataFrame:
    """Per customer and month: months since ``last_month_views`` last rose from one calendar month
    to the next (0 in a month with a rise; null before the first rise).

    The running maximum is a window over each customer's monthly rows: after the reduction to one
    row per customer and month, a history holds one row per month observed, however many raw
    rows the customer has.
    """
    changes = view_changes(subscribers)
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_rise = F.max(F.when(F.col("change") > 0, F.col("month"))).over(so_far)
    months = F.months_between(F.col("month"), last_rise).cast("int")
    return changes.select("customer_id", "month", "last_month_views", "change", months.alias("months_since_increase"))


def cancellation_by_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation counts and rate by months subscribed and rebill period, repeats removed."""
    return cancellations_by_tenure(read_table(spark, root, "subscriber_months"))


def subscriber_view_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month: views, the previous month's views and the change."""
    return view_changes(read_table(spark, root, "subscriber_months"))


def subscriber_months_since_increase(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month: months since the customer's monthly views last rose."""
    return months_since_increase(read_table(spark, root, "subscriber_months"))


CANCELLATION_BY_TENURE_SQL = """
WITH u AS (SELECT DISTINCT * FROM subscriber_months)
SELECT firstSub AS months_subscribed, rebill_period_in_months AS rebill_period,
       CAST(count(*) AS BIGINT) AS subscriber_months,
       CAST(count(is_cancelled) AS BIGINT) AS known_status,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled,
       CASE WHEN count(is_cancelled) > 0
            THEN count(*) FILTER (WHERE is_cancelled) / count(is_cancelled) END AS cancel_rate
FROM u GROUP BY 1, 2
"""

SUBSCRIBER_VIEW_CHANGES_SQL = """
WITH ranked AS (
    SELECT customer_id, CAST(date_trunc('month', observation_date) AS DATE) AS month, last_month_views,
           row_number() OVER (PARTITION BY customer_id, date_trunc('month', observation_date)
                              ORDER BY observation_date DESC, last_month_views DESC NULLS LAST) AS r
    FROM subscriber_months
),
m AS (SELECT customer_id, month, last_month_views FROM ranked WHERE r = 1)
SELECT c.customer_id, c.month, c.last_month_views, p.last_month_views AS previous_views,
       c.last_month_views - p.last_month_views AS change
FROM m c LEFT JOIN m p ON p.customer_id = c.customer_id AND p.month + INTERVAL 1 MONTH = c.month
"""

SUBSCRIBER_MONTHS_SINCE_INCREASE_SQL = f"""
WITH changes AS ({SUBSCRIBER_VIEW_CHANGES_SQL}),
marked AS (
    SELECT *, max(CASE WHEN change > 0 THEN month END)
                  OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rise
    FROM changes
)
SELECT customer_id, month, last_month_views, change,
       CAST(datediff('month', rise, month) AS INTEGER) AS months_since_increase
FROM marked
"""
