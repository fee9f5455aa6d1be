"""Ranking, lookup joins and statistics operators against brute-force answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from coursepulse.operators.joins import broadcast_if_small, join_lookup, join_with_default, row_bytes
from coursepulse.operators.ranking import top_k_per_group, with_global_position
from coursepulse.operators.stats import correlation_pairs, describe_columns


def test_global_position_matches_a_sort(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id INT, score INT").repartition(7)
    got = {r.id: r.pos for r in with_global_position(df, [F.desc("score"), F.asc("id")], "pos").collect()}
    expected = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == expected


def test_top_k_per_group(spark):
    rows = [(g, w, c) for g in ("a", "b") for w, c in (("x", 3), ("y", 3), ("z", 1), ("w", 5))]
    df = spark.createDataFrame(rows, "g STRING, w STRING, c INT")
    got = sorted((r.g, r.rank, r.w) for r in top_k_per_group(df, ["g"], 2, [F.desc("c"), F.asc("w")]).collect())
    assert got == [("a", 1, "w"), ("a", 2, "x"), ("b", 1, "w"), ("b", 2, "x")]


def test_joins_with_defaults(spark):
    stock = spark.createDataFrame([("nut", 7), ("bolt", 0), ("cog", 3)], "part STRING, boxes INT")
    shelves = spark.createDataFrame([("bolt", "A1"), ("cog", "B2"), ("washer", "C3")], "part STRING, shelf STRING")
    assert {r.part for r in join_lookup(stock, shelves, "part").collect()} == {"bolt", "cog"}
    left = join_with_default(stock, shelves, "part", "left", {"shelf": "unplaced"})
    assert {r.part: r.shelf for r in left.collect()} == {"nut": "unplaced", "bolt": "A1", "cog": "B2"}
    right = join_with_default(stock, shelves, "part", "right", {"boxes": 0})
    assert {r.part: r.boxes for r in right.collect()} == {"bolt": 0, "cog": 3, "washer": 0}


def test_lookups_are_broadcast_by_size(spark):
    df = spark.createDataFrame([(i, "é" * 50) for i in range(10)], "id INT, title STRING")
    assert df.agg(F.sum(row_bytes(df))).first()[0] == 10 * (16 + 100)
    plan = lambda most: broadcast_if_small(df, most)._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" in plan(1160) and "strategy=broadcast" not in plan(1159)


def _pearson(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    if len(pairs) < 2:
        return None
    mx = sum(p[0] for p in pairs) / len(pairs)
    my = sum(p[1] for p in pairs) / len(pairs)
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    return None if sxx == 0 or syy == 0 else sxy / math.sqrt(sxx * syy)


def test_correlations_skip_nulls_and_constants(spark):
    rnd = random.Random(5)
    rows = [(float(i), 2.0 * i + rnd.random(), 7.0, None if i % 4 == 0 else rnd.random()) for i in range(200)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE").repartition(3)
    cols = ["a", "b", "c", "d"]
    got = {(r.col_a, r.col_b): r.correlation for r in correlation_pairs(df, [(x, y) for x in cols for y in cols]).collect()}
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            exp = _pearson([r[i] for r in rows], [r[j] for r in rows])
            assert (got[(x, y)] is None) == (exp is None)
            if exp is not None:
                assert abs(got[(x, y)] - exp) < 1e-9
    small = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, None)], "x DOUBLE, y DOUBLE")
    assert abs(correlation_pairs(small, [("x", "y")]).first().correlation - 1.0) < 1e-12


def test_describe(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None), (5, 4.0)], "a INT, b DOUBLE")
    got = {r.column_name: r for r in describe_columns(df, ["a", "b"]).collect()}
    assert (got["a"].n, got["a"].mean, got["a"].stddev, got["a"].min, got["a"].max) == (3, 3.0, 2.0, 1.0, 5.0)
    assert got["b"].n == 2 and got["b"].mean == 3.0
