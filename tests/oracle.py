"""Comparison of Spark results with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x) for x in row)


def normalise(rows, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def assert_same(df, sql: str, root: str, places: int = 6) -> None:
    got = normalise(df.collect(), places)
    exp = normalise(duck(root).execute(sql).fetchall(), places)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if got != exp:
        got_set, exp_set = set(got), set(exp)
        missing = [r for r in exp if r not in got_set][:3]
        extra = [r for r in got if r not in exp_set][:3]
        raise AssertionError(f"only in Spark: {extra}; only in SQL: {missing}")
