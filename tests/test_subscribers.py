"""Cancellation report on hand-built subscriber months."""

from __future__ import annotations

import datetime

from coursepulse.plans.subscribers import cancellations_by_tenure, months_since_increase, view_changes
from coursepulse.sources.tables import TABLE_SCHEMAS


def test_repeats_count_once_and_unknown_status_is_left_out_of_the_rate(spark):
    may, june = datetime.date(2026, 5, 2), datetime.date(2026, 6, 2)
    row = (1, may, "Credit Card", "US", 1, 3, 40, 100, 5, 6)
    rows = [
        (*row, True), (*row, True),  # an exact repeat
        (2, may, None, "GB", 1, 3, None, 50, None, None, False),
        (3, june, "Paypal", "IN", 1, 3, 30, 10, 1, 0, None),
        (4, june, "Paypal", "IN", 12, 0, 30, 10, 1, 0, None),
    ]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["subscriber_months"])
    got = sorted(tuple(r) for r in cancellations_by_tenure(df).collect())
    assert got == [(0, 12, 1, 0, 0, None), (3, 1, 3, 2, 1, 0.5)]


def test_view_changes_take_the_latest_observation_and_the_calendar_month_before(spark):
    def obs(day: datetime.date, views):
        return (9, day, "Paypal", "US", 1, 3, 30, 100, views, None, False)

    rows = [
        obs(datetime.date(2025, 12, 2), 10),
        obs(datetime.date(2026, 1, 2), 4), obs(datetime.date(2026, 1, 20), 7),  # the later one counts
        obs(datetime.date(2026, 3, 2), None), obs(datetime.date(2026, 3, 2), 5),  # same date: 5, not null
        obs(datetime.date(2026, 4, 2), 8),
    ]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["subscriber_months"])
    got = sorted(tuple(r) for r in view_changes(df).collect())
    d = datetime.date
    assert got == [
        (9, d(2025, 12, 1), 10, None, None),
        (9, d(2026, 1, 1), 7, 10, -3),
        (9, d(2026, 3, 1), 5, None, None),  # February has no observation
        (9, d(2026, 4, 1), 8, 5, 3),
    ]

    later = rows + [obs(datetime.date(2026, 5, 2), 6), obs(datetime.date(2026, 7, 2), 9)]
    since = sorted((r.month, r.months_since_increase) for r in months_since_increase(
        spark.createDataFrame(later, TABLE_SCHEMAS["subscriber_months"])).collect())
    # the only rise from one calendar month to the next is March -> April (June is missing, so
    # July has no change)
    assert since == [(d(2025, 12, 1), None), (d(2026, 1, 1), None), (d(2026, 3, 1), None),
                     (d(2026, 4, 1), 0), (d(2026, 5, 1), 1), (d(2026, 7, 1), 3)]
