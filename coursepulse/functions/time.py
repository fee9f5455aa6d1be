"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Accepts year-month-day hour:minute:second with or without zero padding.
LOOSE_DATETIME_FORMAT = "y-M-d H:m:s"
LOOSE_DATETIME_SHAPE = r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def parse_loose_datetime(text: Column) -> Column:
    """Timestamp of ``y-M-d H:m:s`` text (zero padding optional); null when the text does not parse.

    The text must have exactly that shape: surrounding spaces or extra fields make it unparseable.
    It is read as UTC, whatever the session time zone.
    """
    return F.when(text.rlike(LOOSE_DATETIME_SHAPE), F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{LOOSE_DATETIME_FORMAT} xxx")))
