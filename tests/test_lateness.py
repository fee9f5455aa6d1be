"""Lateness of the view feed against a brute-force pass over the files in arrival order, and of
the view topic per partition with blocks of any size."""

from __future__ import annotations

import datetime
import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from coursepulse.plans.lateness import LATENESS_THRESHOLDS, lateness_by_month
from coursepulse.plans.records import lateness_by_partition
from coursepulse.sources.tables import read_table, table_path
from tests.conftest import data_dir

UTC = datetime.timezone.utc


def _brute_force(times: list) -> dict:
    """Walk the rows in order, keeping the latest time seen so far."""
    out = defaultdict(lambda: [0, 0, None] + [0] * len(LATENESS_THRESHOLDS))
    clock = None
    for t in times:
        if t is None:
            continue
        late = (clock - t).total_seconds() if clock is not None and clock > t else None
        clock = t if clock is None or t > clock else clock
        row = out[datetime.date(clock.year, clock.month, 1)]
        row[0] += 1
        if late is not None:
            row[1] += 1
            row[2] = late if row[2] is None else max(row[2], late)
            for i, (_, limit) in enumerate(LATENESS_THRESHOLDS):
                row[3 + i] += late > limit
    return {k: tuple(v) for k, v in out.items()}


def d(*parts: int) -> datetime.datetime:
    return datetime.datetime(*parts, tzinfo=UTC)


def _spark_rows(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_small_feed_over_two_files_and_several_blocks(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "chapter_views.parquet")
    os.makedirs(folder)
    first = [d(2026, 1, 31, 23, 0), None, d(2026, 2, 1, 1, 0), d(2026, 1, 31, 23, 30), d(2026, 2, 1, 1, 0)]
    second = [d(2026, 1, 1), d(2026, 2, 1, 0, 55), d(2026, 3, 1), d(2026, 2, 28, 23, 59, 59)]
    schema = pa.schema([("user_id", pa.int64()), ("chapter_id", pa.int32()), ("viewed_at", pa.timestamp("us", tz="UTC"))])
    for name, times in (("part-0.parquet", first), ("part-1.parquet", second)):
        pq.write_table(pa.table([[1] * len(times), [1] * len(times), times], schema=schema), os.path.join(folder, name))
    views = read_table(spark, os.path.dirname(folder), "chapter_views")
    got = _spark_rows(lateness_by_month(views, block_rows=2))
    assert got == _brute_force(first + second)
    feb = got[datetime.date(2026, 2, 1)]
    # Jan 31 23:30 arrives 1.5 h late, Jan 1 a month and an hour late, Feb 1 00:55 five minutes late
    assert feb[:3] == (5, 3, 31 * 86_400 + 3_600)


def test_odd_and_small_tables_match_brute_force(spark):
    for folder in ("odd", "sf0.001"):
        root = data_dir(folder)
        times = pq.read_table(table_path(root, "chapter_views"), columns=["viewed_at"]).column(0).to_pylist()
        expected = _brute_force(times)
        views = read_table(spark, root, "chapter_views")
        assert _spark_rows(lateness_by_month(views)) == expected
        assert _spark_rows(lateness_by_month(views, block_rows=97)) == expected


def test_partition_lateness_is_the_same_with_small_offset_blocks(spark):
    for folder in ("odd", "sf0.001"):
        records = read_table(spark, data_dir(folder), "view_records")
        assert _spark_rows(lateness_by_partition(records, block_rows=7).drop("topic")) == _spark_rows(
            lateness_by_partition(records).drop("topic")
        )
