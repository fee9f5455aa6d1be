"""Jobs on small made-up tables, with results worked out by hand."""

import datetime
import math

import pytest

from coursepulse.plans.exams import grade_mismatches, subject_score_range, subject_year_pivot
from coursepulse.plans.houses import screen_features
from coursepulse.plans.records import course_watch_time, topic_totals
from coursepulse.plans.replay import publish_view_events
from coursepulse.plans.subtitles import timed_cues
from coursepulse.plans.trials import value_with_root

VIEWS = "user_id long, chapter_id int, viewed_at timestamp"
EXAMS = "student_id long, subject string, year int, score double, grade string"
RECORDS = "topic string, kafka_partition int, record_offset long, record_ts timestamp, payload binary"


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(f"2026-03-{text}")


def test_watch_time_of_shared_titles_goes_to_the_review_table(spark, tmp_path):
    payloads = [b"intro ", b"INTRO", b"Same", b"Unknown", b"\xff", b"", None]
    records = [("v", 0, n, at("02 10:00"), None if p is None else bytearray(p)) for n, p in enumerate(payloads)]
    spark.createDataFrame([*records, records[0]], RECORDS).write.parquet(f"{tmp_path}/view_records.parquet")
    titles = [(1, " Intro"), (2, "same"), (3, "SAME "), (4, "Other")]
    spark.createDataFrame(titles, "course_id int, title string").write.parquet(f"{tmp_path}/course_titles.parquet")
    found = course_watch_time(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(1, " Intro", 10)]
    review = spark.read.parquet(found.inputFiles()[0].removeprefix("file:").rsplit("/", 2)[0] + "/set_aside")
    assert {(r.name, r.seconds_watched) for r in review.collect()} == {("same", 5), ("unknown", 5), (None, 15)}


def test_grades_of_bands_that_share_a_lowest_score(spark):
    bands = [("Art", "A", 80), ("Art", "A+", 80), ("Art", "B", 50), ("Art", "F", 0)]
    exams = [(1, "art ", 2010, 80.0, "a+"), (2, "Art", 2010, 80.0, " A"), (3, "Art", 2010, 79.9, "A"), (4, "Art", 2010, -1.0, "F"),
             (5, "Art", 2011, math.nan, "A"), (6, "Law", 2010, 50.0, "B"), (7, "Art", 2011, 50.0, "B"), (7, "Art", 2011, 50.0, "B")]
    found = grade_mismatches(spark.createDataFrame(exams, EXAMS), spark.createDataFrame(bands, "subject string, grade string, min_score int"))
    assert {(r.subject, r.year): (r.exams, r.mismatches) for r in found.collect()} == {("art", 2010): (4, 2), ("art", 2011): (2, 0)}


def test_cues_end_at_blank_lines_and_time_lines(spark):
    time = "00:00:01,500 --> 99:61:02,000"
    lines = ["1", f" {time}\t", " red ", "blue", " \t", "not speech", "2", time + "\r", time, time, "a  b", "last"]
    rows = [("f", n, line) for n, line in enumerate(lines, 1)] + [("g", 1, "no cue")]
    found = timed_cues(spark.createDataFrame(rows, "source_file string, line_no int, line string"))
    end = (99 * 3600 + 61 * 60 + 2) * 1000
    assert sorted(map(tuple, found.collect())) == [
        ("f", 2, 1500, end, "red blue"), ("f", 9, 1500, end, ""), ("f", 10, 1500, end, "a  b last")]


def test_statistics_of_scores_that_are_large_or_no_numbers(spark):
    scores = {2001: [50.0, math.nan, 70.0], 2002: [2_000_000.0, 1.01], 2003: [3e15, 1e15], 2004: [math.inf], 2005: [None]}
    exams = [(1, "Art", year, score, "A") for year, values in scores.items() for score in values]
    row = subject_year_pivot(spark.createDataFrame(exams, EXAMS)).first()
    assert math.isnan(row["2001_avg_score"]) and math.isnan(row["2001_stddev_score"])
    assert row["2002_avg_score"] == 1_000_000.51 and row["2002_stddev_score"] == 1_414_212.85
    assert row["2003_avg_score"] == 2e15 and row["2004_avg_score"] == math.inf and row["2005_avg_score"] is None


def test_totals_ranges_and_roots(spark):
    records = [("v", 0, 1, at("02 10:00"), None), ("v", 0, 1, at("02 10:00"), None), ("v", 1, 1, at("02 10:00"), bytearray(b"x"))]
    assert tuple(topic_totals(spark.createDataFrame(records, RECORDS)).first()) == (3, 2, 10, 1)
    assert tuple(topic_totals(spark.createDataFrame([], RECORDS)).first()) == (0, 0, 0, 0)
    exams = [(1, "Art", 2010, 5.0, None), (2, "Art", 2011, 7.5, None), (3, "art", 2010, None, None), (4, None, 2010, 1.0, None)]
    found = subject_score_range(spark.createDataFrame(exams, EXAMS)).collect()
    assert {r.subject: (r.max_score, r.min_score) for r in found} == {"Art": (7.5, 5.0), "art": (None, None), None: (1.0, 1.0)}
    roots = value_with_root(spark.createDataFrame([(16,), (0,), (None,)], "n int"), "n").collect()
    assert sorted(map(tuple, roots), key=str) == [(0.0, 0.0), (16.0, 4.0), (None, None)]


def test_replay_keeps_repeats_in_order_of_time_and_file(spark, tmp_path):
    ticks = [(5, 2), (1, 1), (1, 9), (1, 1), (0, 2)]
    spark.createDataFrame(ticks, "tick long, course_key int").coalesce(1).write.parquet(f"{tmp_path}/view_ticks.parquet")
    spark.createDataFrame([(1, " One"), (2, "Two")], "course_id int, title string").write.parquet(f"{tmp_path}/course_titles.parquet")
    assert [tuple(r) for r in publish_view_events(spark, str(tmp_path)).collect()] == [
        (0, 2, "Two"), (1, 1, " One"), (1, 9, None), (1, 1, " One"), (5, 2, "Two")]


def test_screening_keeps_the_named_columns_out(spark):
    houses = spark.createDataFrame([(1.0, 2.0, 5.0, 1.0), (2.0, 4.0, 1.0, 0.0), (3.0, 6.0, 3.0, 5.0)], "price double, a double, b double, c double")
    found = {(r.stage, r.col_a, r.col_b): r.correlation for r in screen_features(houses, "price", ["c"], ["b"]).collect()}
    assert set(found) == {("target", "price", x) for x in ("price", "a", "b")} | {("pair", x, y) for x in ("price", "a") for y in ("price", "a")}
    assert found["target", "price", "a"] == pytest.approx(1) and found["target", "price", "b"] == pytest.approx(-0.5)
    with pytest.raises(ValueError):
        screen_features(houses, "price", ["z"], [])
