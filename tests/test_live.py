"""Streams over viewers and errors, fed in parts and restarted between them. All rows are made up for the tests."""

import datetime
import glob
import random
import time
from coursepulse.streaming.errors import  watched_around

VIEWS = "user_id long, chapter_id int, viewed_at timestamp"
T = datetime.datetime(2026, 3, 2, 23, 0, 0)
MINUTE = datetime.timedelta(minutes=1)


def add(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_errors_amid_much_watching_take_little_longer(spark):
    n = 150_000
    watched = spark.range(n).selectExpr("cast(null as string) level", f"timestamp_micros({int(T.timestamp())} * 1000000L + id * 1000) at", "5L seconds", "true fresh")
    error = spark.createDataFrame([("ERROR", T + datetime.timedelta(seconds=100), 0, True)], "level string, at timestamp, seconds long, fresh boolean")
    begun = time.monotonic()
    assert [tuple(r)[2:] for r in watched_around(watched.unionByName(error)).collect()] == [(500_000, 250_000)]
    assert time.monotonic() - begun < 40
