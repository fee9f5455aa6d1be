"""Streams replayed from several files against results worked out by hand; a restart from the
checkpoint neither loses nor double counts records. All records here are made up for the tests."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from coursepulse.sources.tables import read_table
from coursepulse.streaming.ingest import decode_view_records, ingest_available, read_events, stored_events
from coursepulse.streaming.jobs import (
    latest_rankings,
    start_leaderboard,
    stream_log_level_window_counts,
    stream_log_parse_quality,
    stream_watch_leaderboard,
    stream_watch_sliding_totals,
    stream_watch_time_tumbling,
    stream_watch_time_watermarked,
)
from coursepulse.streaming.sources import replayed_view_records
from tests.conftest import data_dir
from tests.oracle import normalise

WINDOW_KEYS = ["window_start", "window_end"]


def _split(table: str, folder: str, parts: int, src: str) -> list[str]:
    """Write ``table`` of ``src`` as ``parts`` files ``<table>-<n>.parquet`` into ``folder``."""
    arrow = pq.read_table(f"{src}/{table}.parquet")
    size = -(-arrow.num_rows // parts)
    paths = []
    for n in range(parts):
        path = os.path.join(folder, f"{table}-{n}.parquet")
        pq.write_table(arrow.slice(n * size, size), path)
        paths.append(path)
    return paths


def _move_in(paths: list[str], folder: str) -> None:
    for p in paths:
        os.replace(p, os.path.join(folder, os.path.basename(p)))


def _topic(spark) -> str:
    """A topic with records at window edges, null and undecodable names, redeliveries and ties."""
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t, second = datetime.datetime(2026, 3, 2, 10, 0, 0), datetime.timedelta(seconds=1)
    _records(spark, topic, "0", [
        ("v", 0, 1, t, b"Beta"), ("v", 0, 2, t + 119 * second, b"Beta"), ("v", 0, 3, t + 120 * second, b"Beta"),
        ("v", 0, 4, t + 60 * second, b"alpha"), ("v", 0, 5, t + 61 * second, b"alpha"), ("v", 0, 6, t, None)])
    _records(spark, topic, "1", [
        ("v", 0, 2, t + 119 * second, b"Beta"), ("v", 0, 2, t + 119 * second, b"Beta"), ("v", 1, 2, t - second, b"alpha"),
        ("v", 0, 7, t, None), ("w", 0, 1, t, b"Zeta")])
    return topic


def _minutes(rows) -> dict:
    start = datetime.datetime(2026, 3, 2, 10, 0, 0)
    return {(int((r.window_start - start).total_seconds()) // 60, r.course_name): r.seconds_watched for r in rows}


def test_tumbling_watch_time_by_hand(spark):
    rows = stream_watch_time_tumbling(spark, _topic(spark)).collect()
    assert all(r.window_end - r.window_start == datetime.timedelta(minutes=2) for r in rows)
    assert _minutes(rows) == {(0, "Beta"): 10, (2, "Beta"): 5, (0, "alpha"): 10, (-2, "alpha"): 5, (0, None): 10, (0, "Zeta"): 5}


def test_sliding_watch_time_by_hand(spark):
    got = _minutes(stream_watch_sliding_totals(spark, _topic(spark)).collect())
    assert {m: got.get((m, "Beta")) for m in (-60, -59, -58, -57, 0, 1, 2, 3)} == {
        -60: None, -59: 5, -58: 10, -57: 15, 0: 15, 1: 10, 2: 5, 3: None}
    assert {m for m, name in got if name == "Zeta"} == set(range(-59, 1))
    assert got[-30, None] == 10 and got[-60, "alpha"] == 5 and got[0, "alpha"] == 10


def test_leaderboard_by_hand(spark):
    ranked = {}
    for r in stream_watch_leaderboard(spark, _topic(spark)).collect():
        ranked.setdefault(_minutes([r]).popitem()[0][0], {})[r.rank] = (r.course_name, r.seconds_watched)
    # capitals sort before small letters, and nameless watch time takes no rank
    assert ranked[-30] == {1: ("Beta", 15), 2: ("alpha", 15), 3: ("Zeta", 5)}
    assert ranked[1] == {1: ("Beta", 10), 2: ("alpha", 10)} and ranked[2] == {1: ("Beta", 5)} and 3 not in ranked


def test_late_records_republish_rankings(spark):
    topic, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = datetime.datetime(2026, 3, 2, 10, 0, 0)
    late = [("v", 0, 10 + n, t, b"Other") for n in range(2)]
    for n, rows in enumerate(([("v", 0, 1, t, b"One")], [("v", 0, 2, t + datetime.timedelta(days=1), b"One")], late)):
        _records(spark, topic, str(n), rows)
        ingest_available(replayed_view_records(spark, topic), f"{out}/events", f"{out}/events_cp")
        start_leaderboard(stored_events(spark, f"{out}/events"), f"{out}/board", f"{out}/cp", k=1,
                          available_now=True).awaitTermination()
        got = {r.window_start: r.course_name for r in latest_rankings(spark, f"{out}/board").collect()}
        assert got[t] == ("Other" if n == 2 else "One") and len(got) == (60 if n == 0 else 120)
    assert got[t + datetime.timedelta(days=1)] == "One"


@pytest.mark.parametrize("job", [
    decode_view_records, stream_log_level_window_counts, stream_log_parse_quality, stream_watch_leaderboard,
    stream_watch_sliding_totals, stream_watch_time_tumbling, stream_watch_time_watermarked])
def test_a_folder_of_parts_reads_like_a_file(spark, job):
    name = "log_feed" if "log" in job.__name__ else "view_records"
    table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet").slice(0, 300)
    one, parts = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    pq.write_table(table, f"{one}/{name}.parquet")
    os.mkdir(f"{parts}/{name}.parquet")
    for n in range(2):
        pq.write_table(table.slice(150 * n, 150), f"{parts}/{name}.parquet/part-{n}.parquet")
    rows = normalise(job(spark, one).collect())
    assert rows and rows == normalise(job(spark, parts).collect())


def test_event_ingest_resumes_without_duplicates(spark):
    src = data_dir("sf0.001")
    topic, later, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    files = _split("view_records", later, 4, src)
    _move_in(files[:2], topic)
    ingest_available(replayed_view_records(spark, topic, 1), f"{out}/events", f"{out}/cp")
    _move_in(files[2:], topic)
    pq.write_table(pq.read_table(os.path.join(topic, "view_records-0.parquet")), os.path.join(topic, "view_records-9.parquet"))
    ingest_available(replayed_view_records(spark, topic, 1), f"{out}/events", f"{out}/cp")
    events = read_events(spark, f"{out}/events")
    records = read_table(spark, src, "view_records")
    assert events.count() == records.dropDuplicates(["topic", "kafka_partition", "record_offset"]).count()
    assert events.dropDuplicates(["topic", "kafka_partition", "record_offset"]).count() == events.count()


RECORD_TYPES = pa.schema([
    ("topic", pa.string()), ("kafka_partition", pa.int32()), ("record_offset", pa.int64()),
    ("record_ts", pa.timestamp("us", tz="UTC")), ("payload", pa.binary()),
])


def _records(spark, folder: str, name: str, rows: list[tuple]) -> None:
    columns = list(zip(*rows))
    utc = [t.replace(tzinfo=datetime.timezone.utc) for t in columns[3]]
    table = pa.table([list(columns[0]), list(columns[1]), list(columns[2]), utc, list(columns[4])], schema=RECORD_TYPES)
    path = os.path.join(folder, f"view_records-{name}.parquet")
    pq.write_table(table, path)
    # files are picked up in modification-time order; space them so the order is the name order
    stamp = time.time() + 60 + int(name)
    os.utime(path, (stamp, stamp))
