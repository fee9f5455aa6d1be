"""Hard negatives against scores of all pairs of a small table."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import hard_negatives as module
from coursepulse.llm.hard_negatives import NormIndex, Windows, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, step):
    rows = {(i, tuple(v), label) for i, v, label, _ in rows
            if label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)}
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    found = []
    for anchor, x, own in rows:
        if anchor % step:
            continue
        scored = sorted((-int(x @ y), i, label) for i, y, label in rows if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == own][:5]:
            inside = [row for row in scored if row[2] != own and -50 * score <= -100 * row[0] <= -95 * score][:3]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("kind", ["spread", "tight", "few values"])
def test_same_as_all_pairs(spark, kind, monkeypatch):
    rng = random.Random(kind)
    centre = [rng.gauss(0, 1) for _ in range(20)]
    rows = []
    for i in range(700):
        vector = {"spread": [rng.gauss(0, 1) for _ in centre], "tight": [c + rng.gauss(0, 0.3) for c in centre],
                  "few values": [rng.choice((-1, 0, 0, 1)) / 256 for _ in centre]}[kind]
        rows.append((i, vector, rng.randrange(4) if i % 90 else 9, "x"))
    rows += rows[:30] + [(7000, None, 1, "x"), (7010, [None] * 20, 1, "x"), (7020, [math.nan] * 20, 1, "x"), (7030, centre, None, "x"),
                         (7040, [math.inf] * 20, 1, "x"), (7050, [0.0] * 20, 2, "x"), (7060, centre, 77, "x")]
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 30)
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == plain(rows, 10)
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_high_thresholds_leave_coordinates_out():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 30, (500, 64)) * np.linspace(3, 0.1, 64))
    index = NormIndex(np.arange(500), vectors)
    rest, sums, listed = module.remaining_norms(index.vectors[:9]), np.zeros((9, 500)), np.zeros(8, np.int64)
    index._extend(index.vectors[:9], rest, np.full(9, 0.7 * rest[:, 0].min() ** 2), sums, listed)
    assert listed[0] == 500 and listed[-1] == 0
    windows = Windows(np.arange(9), np.zeros(9), np.full(9, 1e18), 4)
    for window, vector, score in index.fill(vectors[:9], windows, lambda q, v: q >= 0):
        assert all(vectors[w] @ vectors[v] == s for w, v, s in zip(window, vector, score, strict=True))
