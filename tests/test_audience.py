"""Distinct viewers, courses watched together and unfinished courses against plain counts of small made-up tables."""

import datetime
import itertools
import os
import random

from coursepulse.plans.audience import add_views, day_summaries, viewers_in_periods
from coursepulse.plans.bundles import watched_together

VIEWS = "user_id long, chapter_id int, viewed_at timestamp"
DAY = datetime.date(2026, 3, 1)


def at(day: int, hour: float = 12) -> datetime.datetime:
    return datetime.datetime(2026, 3, 1) + datetime.timedelta(days=day, hours=hour)


def test_viewers_of_any_period_and_late_views(spark, tmp_path):
    rng = random.Random(2)
    views = [(rng.choice([rng.randrange(40), 10**15 + rng.randrange(40), -5]), 1, at(rng.randrange(30))) for _ in range(300)]
    store = f"{tmp_path}/store"
    periods = [(DAY + datetime.timedelta(a), DAY + datetime.timedelta(b)) for a in range(-3, 33, 4) for b in range(a, 34, 5)]
    seen = []
    for part in (views[:200], views[200:] + views[:10] + [(1, 1, None)], [(999, 1, at(4))]):
        before = {name: os.listdir(f"{store}/days/{name}") for name in os.listdir(f"{store}/days") if name.startswith("day=")} if seen else {}
        add_views(spark.createDataFrame(part, VIEWS), store)
        seen += part
        summaries = day_summaries(spark, store)
        found = viewers_in_periods(summaries, spark.createDataFrame(periods, "first_day date, last_day date")).collect()
        assert {(r.first_day, r.last_day): r.viewers for r in found} == {
            (a, b): len({u for u, _, t in seen if t and a <= t.date() <= b}) for a, b in periods}
    # The last load held views of one day only, so all other summaries are still the same files.
    changed = {name for name, files in before.items() if os.listdir(f"{store}/days/{name}") != files}
    assert changed == {"day=2026-03-05"}
    assert summaries.groupBy("day").count().where("count > 1").count() == 0


def test_courses_watched_together_are_those_of_all_sets(spark):
    rng = random.Random(3)
    chapters = [(10 * course + n, course) for course in (2, 10, 31, 4, 5) for n in range(3)]
    views = [(user, rng.choice(chapters)[0], None) for user in range(200) for _ in range(rng.randrange(1, 6))] + [(500, 999, None)]
    views += [(1000 + user, 20 + user % 2, None) for user in range(500)]
    found = watched_together(spark.createDataFrame(views, VIEWS), spark.createDataFrame(chapters, "chapter_id int, course_id int"))
    course, baskets = dict(chapters), {}
    for user, chapter, _ in views:
        if chapter in course:
            baskets.setdefault(user, set()).add(course[chapter])
    assert len(baskets) == 700
    share = lambda items: sum(set(items) <= basket for basket in baskets.values()) / 700
    expected = {}
    for size in (2, 3, 4, 5):
        for items in itertools.combinations(sorted({2, 10, 31, 4, 5}), size):
            if share(items) * 700 >= 7:
                chance = 1
                for item in items:
                    chance *= share([item])
                expected[",".join(map(str, items))] = (size, round(share(items) * 700), round(share(items), 9), round(share(items) / chance, 9))
    assert len(expected) > 10
    assert {r.courses: (r.size, r.users, round(r.support, 9), round(r.lift, 9)) for r in found.collect()} == expected


def test_seven_of_seven_hundred_viewers_are_one_percent(spark):
    views = [(user, 1 if user > 6 else chapter, None) for user in range(700) for chapter in (1, 2)]
    found = watched_together(spark.createDataFrame(views, VIEWS), spark.createDataFrame([(1, 1), (2, 2)], "chapter_id int, course_id int"))
    assert [(r.courses, r.users) for r in found.collect()] == [("1,2", 7)]
    assert watched_together(spark.createDataFrame([], VIEWS), spark.createDataFrame([(1, 1)], "chapter_id int, course_id int")).collect() == []
