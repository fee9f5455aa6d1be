"""Popularity scores stay exact when one chapter and one user each hold a third of the views and
broadcasts are off, so the catalog is joined by a shuffle (the path taken when a catalog is too
large to broadcast), with adaptive execution free to split any join partition over 1 KB."""

from __future__ import annotations

import random

import pytest

from coursepulse.operators import joins
from coursepulse.plans.engagement import score_courses

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def shuffle_joins_only(spark, monkeypatch):
    monkeypatch.setattr(joins, "broadcast_if_small", lambda df, max_bytes=0: df)
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _points(share: float) -> int:
    return 10 if share > 0.9 else 4 if share > 0.5 else 2 if share > 0.25 else 0


def test_scores_with_a_hot_chapter_and_a_hot_user(spark, shuffle_joins_only):
    rnd = random.Random(11)
    chapters = [(c, 1 + c // 10) for c in range(1, 60)]
    titles = [(k, f"course {k}") for k in range(1, 7)]
    views = [(rnd.randint(1, 300), rnd.randint(1, 59)) for _ in range(3000)]
    views += [(rnd.randint(1, 300), 1) for _ in range(1500)]  # a hot chapter
    views += [(7, rnd.randint(1, 59)) for _ in range(1500)]  # a crawler account
    rows = score_courses(
        spark.createDataFrame([(u, c, None) for u, c in views], "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP").repartition(8),
        spark.createDataFrame(chapters, "chapter_id INT, course_id INT"),
        spark.createDataFrame(titles, "course_id INT, title STRING"),
    ).collect()

    course_of = dict(chapters)
    size = {k: sum(1 for _, x in chapters if x == k) for k in set(course_of.values())}
    seen = {(u, c) for u, c in views}
    per_user: dict[tuple[int, int], int] = {}
    for u, c in seen:
        per_user[(u, course_of[c])] = per_user.get((u, course_of[c]), 0) + 1
    score: dict[int, int] = {}
    for (u, k), n in per_user.items():
        score[k] = score.get(k, 0) + _points(n / size[k])
    expected = sorted(((k, s) for k, s in score.items() if k in dict(titles)), key=lambda t: (-t[1], t[0]))
    assert [(r.course_id, r.score, r.rank) for r in sorted(rows, key=lambda r: r.rank)] == [
        (k, s, n) for n, (k, s) in enumerate(expected, start=1)
    ]
