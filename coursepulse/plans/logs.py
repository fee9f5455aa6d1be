"""Reports over the raw server log feed.

A line is normally ``LEVEL,yyyy-MM-dd HH:mm:ss`` and sometimes carries a third comma field; the
feed also has stack-trace lines without a comma, blank lines and dates without zero padding.
Levels are heavily skewed (half the lines are DEBUG), so every count is summed partially per
task before the shuffle by level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.rules import MONTH_NAMES
from coursepulse.functions.text import first_field, is_blank, split_words
from coursepulse.functions.time import parse_loose_datetime, utc_date
from coursepulse.operators.ranking import with_global_position
from coursepulse.sources.tables import read_table

VALID_LEVELS: tuple[str, ...] = ("DEBUG", "INFO", "WARN", "ERROR", "FATAL")
# Levels counted as errors by the burst report.
ERROR_LEVELS: tuple[str, ...] = ("ERROR", "FATAL")
# Hours in the trailing baseline of the burst report.
BASELINE_HOURS = 24
# A line that starts or ends with a space or a tab.
PADDED = r"^[ \t]|[ \t]$"


def level_counts(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Lines per level, the level being the text before the first delimiter, kept exactly."""
    return lines.groupBy(first_field(F.col("line"), delimiter).alias("level")).agg(
        F.count(F.lit(1)).alias("line_count")
    )


def token_counts(lines: DataFrame, min_length: int = 2) -> DataFrame:
    """Occurrences of each white-space separated token of at least ``min_length`` code points."""
    tokens = lines.select(F.explode(split_words(F.col("line"))).alias("token"))
    return tokens.where(F.length("token") >= min_length).groupBy("token").agg(F.count(F.lit(1)).alias("token_count"))


def level_and_month(lines: DataFrame) -> DataFrame:
    """Non-blank lines as (level, month, month_number): field 1 exactly, and the month of field 2.

    Month columns are null when field 2 is missing or not a ``y-M-d H:m:s`` date-time.
    """
    fields = F.split(F.col("line"), ",", 3)
    parsed = lines.where(~is_blank(F.col("line"))).select(
        fields.getItem(0).alias("level"),
        parse_loose_datetime(F.get(fields, 1)).alias("event_time"),
    )
    day = utc_date(F.col("event_time"))
    return parsed.select("level", F.date_format(day, "MMMM").alias("month"), F.month(day).alias("month_number"))


def monthly_report(lines: DataFrame) -> DataFrame:
    """Lines per (level, calendar month across years), positioned in calendar then level order."""
    counts = level_and_month(lines).groupBy("level", "month", "month_number").agg(F.count(F.lit(1)).alias("total"))
    positioned = with_global_position(
        counts, [F.asc_nulls_first("month_number"), F.asc("level")], "position"
    )
    return positioned.select("level", "month", "total", "month_number", "position")


def month_pivot(lines: DataFrame) -> DataFrame:
    """Levels by calendar month, one column per month in calendar order, zeros for empty cells."""
    dated = level_and_month(lines).where(F.col("month").isNotNull())
    return dated.groupBy("level").pivot("month", list(MONTH_NAMES)).count().na.fill(0, list(MONTH_NAMES))


def parse_events(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a ``valid`` flag.

    Valid lines have a known level in field 1 (trimmed, upper-cased) and a date-time in field 2
    (trimmed); ``message`` is everything after the second comma, null when there is none.
    """
    fields = F.split(F.col("line"), ",", 3)
    level = F.upper(F.trim(fields.getItem(0)))
    event_time = parse_loose_datetime(F.trim(F.get(fields, 1)))
    valid = level.isin(*VALID_LEVELS) & event_time.isNotNull()
    return lines.select(
        "received_at", "line",
        level.alias("level"), event_time.alias("event_time"), F.get(fields, 2).alias("message"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def parse_quality(lines: DataFrame) -> DataFrame:
    """Per UTC day of arrival: how clean the feed was, by the loader's own rules.

    Columns: arrival_date, lines, valid (lines the loader keeps), blank (empty or white space),
    padded (non-blank lines starting or ending with a space or tab), wrong_case (a known level not
    written in upper case), unparseable (non-blank lines the loader quarantines) and valid_share.
    One partial aggregate per task and day crosses the shuffle, so the result is one row per day
    whatever the volume.
    """
    parsed = parse_events(lines)
    written_level = F.trim(F.split(F.col("line"), ",", 3).getItem(0))
    blank = is_blank(F.col("line"))
    counts = parsed.groupBy(utc_date(F.col("received_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & F.col("line").rlike(PADDED)).alias("padded"),
        F.count_if(F.col("level").isin(*VALID_LEVELS) & (written_level != F.col("level"))).alias("wrong_case"),
        F.count_if(~blank & ~F.col("valid")).alias("unparseable"),
    )
    return counts.withColumn("valid_share", F.col("valid") / F.col("lines"))


def error_bursts(lines: DataFrame, levels: tuple[str, ...] = ERROR_LEVELS, baseline_hours: int = BASELINE_HOURS) -> DataFrame:
    """Per hour of event time, from the first to the last hour of any valid line: error lines,
    the mean per hour over the (up to) ``baseline_hours`` hours before, and their ratio.

    Lines are parsed by the loader's rules; only valid lines count. The result has a row for every hour
    of the span, also for quiet ones, and a stray date can make that span long, so no task sees it as
    a whole: days are dealt out and filled with their hours, and every hour with errors adds itself to
    the baselines of the hours after it. The ratio is null for the first hour and wherever the baseline
    is 0.
    """
    valid = parse_events(lines).where(F.col("valid"))
    hour = F.floor(F.unix_seconds("event_time") / F.lit(3600))
    counts = valid.groupBy(hour.alias("hour")).agg(F.count_if(F.col("level").isin(*levels)).alias("errors"))
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    days = span.select("first", "last", F.explode(F.expr("sequence(first div 24 - 1, last div 24 + 1)")).alias("day"))
    grid = days.repartition("day").select(
        "first", "last", F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias("hour")
    ).where("hour between first and last")
    after = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + baseline_hours)).alias("hour")
    earlier = counts.where("errors > 0").select(after, "errors").groupBy("hour").agg(F.sum("errors").alias("before"))
    hours_before = F.least(F.col("hour") - F.col("first"), F.lit(baseline_hours))
    with_baseline = grid.join(counts, "hour", "left").join(earlier, "hour", "left").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), F.coalesce("errors", F.lit(0)).alias("errors"),
        F.try_divide(F.coalesce("before", F.lit(0)), hours_before).alias("baseline"),
    )
    return with_baseline.withColumn("ratio", F.try_divide(F.col("errors"), F.nullif(F.col("baseline"), F.lit(0.0))))


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_feed")


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count raw log lines by the text before the first comma."""
    return level_counts(_feed(spark, root))


def log_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every token longer than one character in the raw log lines."""
    return token_counts(_feed(spark, root))


def log_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Log lines per level and calendar month of the event time, in calendar then level order."""
    return monthly_report(_feed(spark, root))


def log_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tab of log levels by calendar month."""
    return month_pivot(_feed(spark, root))


def log_parse_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per day of arrival: valid, blank, padded, wrong-case and unparseable log lines."""
    return parse_quality(_feed(spark, root))


def log_error_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of event time: error lines, the mean of the 24 hours before, and their ratio."""
    return error_bursts(_feed(spark, root))


LOG_LEVEL_COUNTS_SQL = """
SELECT split_part(line, ',', 1) AS level, CAST(count(*) AS BIGINT) AS line_count FROM log_feed GROUP BY 1
"""

_LEVEL_MONTH = r"""
WITH f AS (
    SELECT string_split(line, ',') AS parts FROM log_feed WHERE regexp_matches(line, '\S')
),
p AS (
    SELECT parts[1] AS level,
           CASE WHEN regexp_full_match(parts[2], '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(parts[2], '%Y-%m-%d %H:%M:%S') END AS ts
    FROM f
)
"""

LOG_MONTHLY_REPORT_SQL = _LEVEL_MONTH + """
, c AS (
    SELECT level, monthname(ts) AS month, CAST(month(ts) AS INTEGER) AS month_number, count(*) AS total
    FROM p GROUP BY 1, 2, 3
)
SELECT level, month, CAST(total AS BIGINT) AS total, month_number,
       CAST(row_number() OVER (ORDER BY month_number NULLS FIRST, level) AS INTEGER) AS position
FROM c
"""

LOG_MONTH_PIVOT_SQL = _LEVEL_MONTH + "SELECT level, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE month(ts) = {i}) AS BIGINT) AS {name}"
    for i, name in enumerate(MONTH_NAMES, start=1)
) + " FROM p WHERE ts IS NOT NULL GROUP BY level"

LOG_PARSE_QUALITY_SQL = r"""
WITH p AS (SELECT received_at, line, string_split(line, ',') AS parts FROM log_feed),
f AS (
    SELECT received_at, line, trim(parts[1]) AS written, upper(trim(parts[1])) AS level, trim(parts[2]) AS dt
    FROM p
),
v AS (
    SELECT received_at, line, written, level,
           coalesce(level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')
                    AND regexp_full_match(dt, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                    AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS valid,
           NOT regexp_matches(line, '\S') AS blank
    FROM f
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE blank) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE NOT blank AND regexp_matches(line, '^[ \t]|[ \t]$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') AND written <> level)
            AS BIGINT) AS wrong_case,
       CAST(count(*) FILTER (WHERE NOT blank AND NOT valid) AS BIGINT) AS unparseable,
       count(*) FILTER (WHERE valid) / count(*) AS valid_share
FROM v GROUP BY 1
"""

LOG_ERROR_BURSTS_SQL = r"""
WITH p AS (SELECT string_split(line, ',') AS parts FROM log_feed),
f AS (SELECT upper(trim(parts[1])) AS level, trim(parts[2]) AS dt FROM p),
v AS (
    SELECT level, CAST(try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time FROM f
    WHERE level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')
      AND regexp_full_match(dt, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
      AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
c AS (
    SELECT date_trunc('hour', event_time) AS hour, count(*) FILTER (WHERE level IN ('ERROR', 'FATAL')) AS errors
    FROM v GROUP BY 1
),
g AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM c),
d AS (SELECT g.hour, CAST(coalesce(c.errors, 0) AS BIGINT) AS errors FROM g LEFT JOIN c ON g.hour = c.hour),
b AS (SELECT hour, errors, avg(errors) OVER (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS baseline FROM d)
SELECT hour, errors, baseline, errors / nullif(baseline, 0) AS ratio FROM b
"""
