"""Course popularity, watched shares and viewer estimates on hand-built rows."""

from __future__ import annotations

import datetime
import re

from coursepulse.plans import engagement
from coursepulse.plans.engagement import (
    cohort_drop_off,
    completion_funnel,
    daily_activity,
    course_progress,
    estimate_course_viewers,
    rewatch_rates,
    score_courses,
    score_courses_monthly,
    watched_share_matrix,
    weekly_viewers,
)

VIEWS = "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP"
CHAPTERS = "chapter_id INT, course_id INT"
TITLES = "course_id INT, title STRING"


def _catalog(spark):
    chapters = [(11, 1), (12, 1), (13, 1), (21, 2)] + [(c, 3) for c in range(31, 43)]
    titles = [(1, "Sourdough at home"), (2, "Tying knots"), (3, "Bicycle repair")]
    return spark.createDataFrame(chapters, CHAPTERS), spark.createDataFrame(titles, TITLES)


def test_points_of_several_viewers_add_up(spark):
    chapters, titles = _catalog(spark)
    # course 1: one viewer saw all 3 chapters (10 points), one saw 2 of 3 (4), one saw 1 of 3 (2);
    # course 2: two viewers saw its only chapter; course 3: 4 of 12 chapters (2) and 1 of 12 (0)
    pairs = [(50, 11), (50, 12), (50, 13), (51, 11), (51, 13), (51, 13), (52, 12), (51, 21), (53, 21), (50, 31)]
    pairs += [(54, c) for c in (31, 35, 36, 42)]
    views = spark.createDataFrame([(u, c, None) for u, c in pairs], VIEWS)
    rows = score_courses(views, chapters, titles).orderBy("rank").collect()
    assert [(r.course_id, r.score, r.rank) for r in rows] == [(2, 20, 1), (1, 16, 2), (3, 2, 3)]


def test_bands_are_strict(spark):
    # course 10 has 10 chapters, course 20 has 4; shares 9/10, 1/2 and 1/4 give 4, 2 and 0
    chapters = spark.createDataFrame([(c, 10) for c in range(1, 11)] + [(c, 20) for c in range(11, 15)], CHAPTERS)
    titles = spark.createDataFrame([(10, "ten"), (20, "four")], TITLES)
    views = [(1, c, None) for c in range(1, 10)] + [(2, c, None) for c in range(1, 6)] + [(3, 11, None)]
    rows = {r.course_id: r.score for r in score_courses(spark.createDataFrame(views, VIEWS), chapters, titles).collect()}
    assert rows == {10: 4 + 2, 20: 0}


def test_unknown_unviewed_and_untitled_courses_vanish(spark):
    chapters = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], CHAPTERS)
    titles = spark.createDataFrame([(1, "one"), (2, "two")], TITLES)
    # chapter 99 is unknown, course 2 is unviewed, course 3 has no title
    views = spark.createDataFrame([(1, 1, None), (1, 99, None), (2, 3, None)], VIEWS)
    rows = score_courses(views, chapters, titles).collect()
    assert [(r.course_id, r.score, r.rank) for r in rows] == [(1, 10, 1)]


def test_ties_rank_by_course_id(spark):
    chapters = spark.createDataFrame([(i, i) for i in range(1, 30)], CHAPTERS)
    titles = spark.createDataFrame([(i, f"t{i}") for i in range(1, 30)], TITLES)
    views = spark.createDataFrame([(u, c, None) for c in range(1, 30) for u in range(c % 3 + 1)], VIEWS)
    rows = score_courses(views, chapters, titles).orderBy("rank").collect()
    expected = sorted(((c % 3 + 1) * 10, c) for c in range(1, 30))
    expected = sorted(expected, key=lambda t: (-t[0], t[1]))
    assert [(r.score, r.course_id) for r in rows] == expected
    assert [r.rank for r in rows] == list(range(1, 30))


def test_monthly_scores_ignore_undated_views(spark):
    chapters, titles = _catalog(spark)
    jan, feb = datetime.datetime(2026, 1, 31, 23, 59), datetime.datetime(2026, 2, 1, 0, 0)
    views = spark.createDataFrame([(1, 21, jan), (1, 21, feb), (2, 21, None)], VIEWS)
    rows = sorted((r.month, r.course_id, r.score) for r in score_courses_monthly(views, chapters, titles).collect())
    assert rows == [(datetime.date(2026, 1, 1), 2, 10), (datetime.date(2026, 2, 1), 2, 10)]


def test_share_and_matrix(spark):
    chapters, _ = _catalog(spark)
    views = spark.createDataFrame([(5, 11, None), (5, 11, None), (5, 31, None), (6, 21, None)], VIEWS)
    share = {(r.user_id, r.course_id): (r.chapters_viewed, r.chapters_total) for r in course_progress(views, chapters).collect()}
    assert share == {(5, 1): (1, 3), (5, 3): (1, 12), (6, 2): (1, 1)}
    matrix = {r.user_id: r for r in watched_share_matrix(views, chapters, (1, 2)).collect()}
    assert set(matrix) == {5, 6}
    assert abs(matrix[5].course_1 - 100 / 3) < 1e-9 and matrix[5].course_2 is None and matrix[6].course_2 == 100.0


def test_viewer_estimate_is_close(spark):
    chapters = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], CHAPTERS)
    views = spark.createDataFrame([(u, 1 + u % 2, None) for u in range(5000)] + [(7, 3, None)] * 50, VIEWS)
    est = {r.course_id: r.viewers for r in estimate_course_viewers(views, chapters).collect()}
    assert abs(est[1] - 5000) <= 0.05 * 5000 + 1 and est[2] == 1


def test_funnel_counts_reach_from_the_furthest_chapter(spark):
    # course 1 has chapters 10, 20, 30 (positions 1-3); course 2 has chapter 40 and nobody views it
    chapters = spark.createDataFrame([(30, 1), (10, 1), (20, 1), (40, 2)], CHAPTERS)
    # user 1 skips chapter 20, user 2 repeats chapter 10, user 3 views only an unknown chapter
    views = spark.createDataFrame(
        [(1, 10, None), (1, 30, None), (2, 10, None), (2, 10, None), (2, 20, None), (3, 99, None)], VIEWS
    )
    rows = sorted(tuple(r) for r in completion_funnel(views, chapters).collect())
    assert rows == [(1, 1, 10, 2, 2), (1, 2, 20, 1, 2), (1, 3, 30, 1, 1), (2, 1, 40, 0, 0)]


def test_weekly_viewers_split_at_monday_and_count_repeats_once(spark):
    chapters = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], CHAPTERS)
    sunday, monday = datetime.datetime(2026, 3, 8, 23, 59, 59), datetime.datetime(2026, 3, 9, 0, 0)
    views = spark.createDataFrame(
        [(1, 1, sunday), (1, 1, sunday), (1, 2, monday), (2, 1, monday), (2, 3, None), (3, 99, monday)], VIEWS
    )
    rows = sorted(tuple(r) for r in weekly_viewers(views, chapters).collect())
    assert rows == [(10, datetime.date(2026, 3, 2), 1, 1), (10, datetime.date(2026, 3, 9), 2, 2)]


def test_cohorts_take_the_first_dated_view_of_the_course(spark):
    # course 1 has four chapters
    chapters = spark.createDataFrame([(c, 1) for c in (1, 2, 3, 4)], CHAPTERS)
    jan, feb = datetime.datetime(2026, 1, 20), datetime.datetime(2026, 2, 3)
    views = spark.createDataFrame(
        # user 1 starts in January and finishes in February; user 2 starts in February, sees half;
        # user 3 has only an undated view and belongs to no cohort
        [(1, 1, jan), (1, 2, feb), (1, 3, feb), (1, 4, feb), (1, 1, feb), (2, 1, feb), (2, 2, feb), (3, 1, None)],
        VIEWS,
    )
    rows = sorted(tuple(r) for r in cohort_drop_off(views, chapters).collect())
    assert rows == [(1, datetime.date(2026, 1, 1), 1, 1, 1, 1, 1), (1, datetime.date(2026, 2, 1), 1, 1, 1, 0, 0)]


def test_rewatch_counts_later_days_only(spark):
    chapters = spark.createDataFrame([(1, 1), (2, 1)], CHAPTERS)
    day1, day1_late, day3 = datetime.datetime(2026, 4, 1, 8), datetime.datetime(2026, 4, 1, 23), datetime.datetime(2026, 4, 3)
    views = spark.createDataFrame(
        # user 1 views chapter 1 twice on one day (no return), then chapter 2 on days 1 and 3 (one return);
        # user 2 views chapter 1 on three different occasions over two days; user 3 has only an undated view
        [(1, 1, day1), (1, 1, day1_late), (1, 2, day1), (1, 2, day3), (2, 1, day1), (2, 1, day3), (2, 1, day3),
         (3, 1, None)],
        VIEWS,
    )
    rows = [tuple(r) for r in rewatch_rates(views, chapters).collect()]
    assert rows == [(1, 2, 2, 2, 1.0)]


def test_daily_activity_splits_at_utc_midnight(spark):
    chapters = spark.createDataFrame([(1, 10), (2, 20)], CHAPTERS)
    late, early = datetime.datetime(2026, 5, 1, 23, 59, 59), datetime.datetime(2026, 5, 2, 0, 0)
    views = spark.createDataFrame(
        # an exact repeat, a second chapter of another course, an unknown chapter and an undated view
        [(1, 1, late), (1, 1, late), (1, 2, late), (2, 1, early), (3, 99, early), (4, 1, None)], VIEWS
    )
    rows = sorted(tuple(r) for r in daily_activity(views, chapters).collect())
    assert rows == [(datetime.date(2026, 5, 1), 1, 2, 2), (datetime.date(2026, 5, 2), 1, 1, 1)]


def test_rewatch_rates_spread_over_tasks_by_the_number_of_views(spark, monkeypatch):
    monkeypatch.setattr(engagement, "VIEWS_PER_TASK", 7)
    day = datetime.datetime(2026, 3, 2, 12)
    rows = [(user, chapter, day + datetime.timedelta(days=n)) for user in range(5) for chapter in (1, 2) for n in range(user + 1)]
    views = spark.createDataFrame([*rows, *rows, (9, 1, None)], "user_id long, chapter_id int, viewed_at timestamp")
    found = rewatch_rates(views, spark.createDataFrame([(1, 10), (2, 10)], "chapter_id int, course_id int"))
    assert f"hashpartitioning(user_id, chapter_id, {-(-61 // 7)})".replace(" ", "") in re.sub(r"#\d+L?| ", "", found._jdf.queryExecution().executedPlan().toString())
    assert [tuple(r) for r in found.collect()] == [(10, 5, 4, 20, 0.8)]
