"""Business rules, text cleaning, parsing and decoding on hand-built rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from coursepulse.functions.decode import utf8_text
from coursepulse.functions.rules import country_group, exam_passed, month_number
from coursepulse.functions.text import clean_words, first_field
from coursepulse.plans.exams import pass_rates, subject_year_pivot
from coursepulse.plans.ingest import sorted_chapter_views, sorted_log_lines
from coursepulse.plans.logs import error_bursts, level_and_month, month_pivot, monthly_report, token_counts
from coursepulse.plans.replay import as_topic_records
from coursepulse.plans.subtitles import keyword_cooccurrence, rank_keywords


def test_pass_rule(spark):
    rows = [("B", "Biology"), ("A+", "Biology"), ("C", "French"), (None, "French"), ("B", "biology"), (" A", "Art"), ("a", "Art"), ("A", None)]
    df = spark.createDataFrame(rows, "grade STRING, subject STRING")
    got = [r.p for r in df.select(exam_passed(F.col("grade"), F.col("subject")).alias("p")).collect()]
    assert got == [False, True, True, None, True, False, False, None]


def test_country_groups(spark):
    df = spark.createDataFrame([("GB",), ("EL",), ("GR",), (None,), ("UNKNOWN",), ("de",)], "c STRING")
    got = [r.g for r in df.select(country_group(F.col("c")).alias("g")).collect()]
    assert got == ["GB", "EUROPE", "OTHER", "OTHER", "UNKNOWN", "OTHER"]


def test_month_number(spark):
    df = spark.createDataFrame([("April",), ("april",), (None,), ("December",)], "m STRING")
    assert [r.n for r in df.select(month_number(F.col("m")).alias("n")).collect()] == [4, None, None, 12]


def test_cleaning_and_words(spark):
    df = spark.createDataFrame([("Don't stop-me 42",), ("\t",), ("Café  au\tlait",)], "line STRING")
    got = [r.w for r in df.select(clean_words(F.col("line")).alias("w")).collect()]
    assert got == [["dont", "stopme"], [], ["caf", "au", "lait"]]


def test_keyword_ties_break_by_word(spark):
    df = spark.createDataFrame([("b a the c",), ("c b",), ("d",)], "line STRING")
    got = [(r.rank, r.word, r["count"]) for r in rank_keywords(df, k=3).orderBy("rank").collect()]
    assert got == [(1, "b", 2), (2, "c", 2), (3, "d", 1)]


def test_first_field(spark):
    df = spark.createDataFrame([("WARN,x",), ("no comma",), ("",), (" INFO,y",)], "line STRING")
    assert [r.l for r in df.select(first_field(F.col("line")).alias("l")).collect()] == ["WARN", "no comma", "", " INFO"]


def test_monthly_report_orders_months_then_levels(spark):
    lines = ["ERROR,2024-8-9 5:06:07", "DEBUG,2021-08-30 23:59:59", "DEBUG,2023-02-01 00:00:00", "DEBUG,2024-2-29 12:00:00",
             "ERROR,2023-02-29 12:00:00", "\t "]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    got = [(r.level, r.month, r.total, r.position) for r in monthly_report(df).orderBy("position").collect()]
    # 2023 had no 29 February, so that line has no month
    assert got == [("ERROR", None, 1, 1), ("DEBUG", "February", 2, 2), ("DEBUG", "August", 1, 3), ("ERROR", "August", 1, 4)]
    pivot = {r.level: r for r in month_pivot(df).collect()}
    assert set(pivot) == {"DEBUG", "ERROR"}
    assert pivot["DEBUG"].February == 2 and pivot["ERROR"].August == 1 and pivot["ERROR"].February == 0


def test_months_of_different_years_group_together(spark):
    df = spark.createDataFrame([("INFO,2019-6-1 1:2:3",), ("INFO,2022-06-30 10:20:30",)], "line STRING")
    rows = level_and_month(df).groupBy("level", "month").count().collect()
    assert [(r.month, r["count"]) for r in rows] == [("June", 2)]


def test_log_parsing_and_quarantine(spark):
    at = datetime.datetime(2026, 1, 1)
    lines = [" info ,2026-4-3 7:05:09 ", "ERROR,2026-04-03 07:05:09,disk, full", "\tat a.b(1)", "DEBUG,not-a-date", "NOTICE,2026-01-01 00:00:00", ""]
    df = spark.createDataFrame([(at, x) for x in lines], "received_at TIMESTAMP, line STRING")
    rows = sorted_log_lines(df)
    clean, quarantine = (rows.where(rows.outcome == name) for name in ("clean", "quarantine"))
    got = sorted((r.level, r.event_time, r.message) for r in clean.collect())
    assert got == [("ERROR", datetime.datetime(2026, 4, 3, 7, 5, 9), "disk, full"), ("INFO", datetime.datetime(2026, 4, 3, 7, 5, 9), None)]
    assert sorted(r.line for r in quarantine.collect()) == sorted(lines[2:])


def test_pass_rates_and_pivot_rounding(spark):
    rows = [(1, "Art", 2010, 1.0, "A"), (2, "Art", 2010, 1.01, "D"), (3, "Art", 2010, None, "B"), (4, "Art", None, 5.0, "A"),
            (5, "Art", 2011, 10.0, None)]
    df = spark.createDataFrame(rows, "student_id BIGINT, subject STRING, year INT, score DOUBLE, grade STRING")
    rates = {(r.subject, r.year): (r.exams, r.passes) for r in pass_rates(df).collect()}
    assert rates == {("Art", 2010): (3, 2)}
    pivot = subject_year_pivot(df).collect()[0]
    # mean of 1.0 and 1.01 is exactly 1.005, which rounds half away from zero to 1.01
    assert pivot["2010_avg_score"] == 1.01 and pivot["2011_stddev_score"] is None and pivot["2011_avg_score"] == 10.0


def test_pivot_rounds_the_exact_value(spark):
    scores = {2001: [0.0049999], 2002: [0.005], 2003: [0.1234567, 0.1434567], 2004: [99.9999999, 99.9899999], 2005: [0.00500000000001] * 3}
    rows = [(1, "Art", year, x, "A") for year, values in scores.items() for x in values]
    df = spark.createDataFrame(rows, "student_id BIGINT, subject STRING, year INT, score DOUBLE, grade STRING")
    got = subject_year_pivot(df).first()
    assert [got[f"{y}_avg_score"] for y in scores] == [0.0, 0.01, 0.13, 99.99, 0.01]
    # deviations: 0.02 / sqrt(2) = 0.0141 and 0.01 / sqrt(2) = 0.0071
    assert [got[f"{y}_stddev_score"] for y in scores] == [None, None, 0.01, 0.01, 0.0]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_log_times_are_utc_in_any_session(spark, zone):
    df = spark.createDataFrame([(None, "INFO,2026-3-8 2:30:00"), (None, "ERROR,2026-07-31 23:59:59")], "received_at TIMESTAMP, line STRING")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        seconds = sorted(r.s for r in sorted_log_lines(df).select(F.unix_seconds("event_time").alias("s")).collect())
        months = {r.level: r.month for r in level_and_month(df).collect()}
        hours = [r.h for r in error_bursts(df.where("line like 'ERROR%'")).select(F.unix_seconds("hour").alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    times = [datetime.datetime(2026, 3, 8, 2, 30), datetime.datetime(2026, 7, 31, 23, 59, 59)]
    assert seconds == [int(t.replace(tzinfo=datetime.timezone.utc).timestamp()) for t in times]
    assert months == {"INFO": "March", "ERROR": "July"}
    assert hours == [seconds[1] // 3600 * 3600]


def test_token_counts_keep_tokens_of_two_characters_or_more(spark):
    df = spark.createDataFrame([("a bb  bb\tcc,d",), ("",), (" é éé ",), ("bb",)], "line STRING")
    assert {r.token: r.token_count for r in token_counts(df).collect()} == {"bb": 3, "cc,d": 1, "éé": 1}


def test_stop_words_can_come_from_a_table(spark):
    df = spark.createDataFrame([("knots and more knots",), ("more rope",)], "line STRING")
    stop = spark.createDataFrame([("more",), ("and",), ("and",)], "word STRING")
    assert [(r.word, r["count"]) for r in rank_keywords(df, stop_words=stop).orderBy("rank").collect()] == [("knots", 2), ("rope", 1)]


def test_views_of_unknown_chapters_are_set_aside_with_their_repeats(spark):
    at = datetime.datetime(2026, 1, 1)
    views = [(1, 10, at), (1, 10, at), (1, 10, None), (1, 10, None), (2, 99, at), (2, 99, at), (3, 99, None)]
    rows = sorted_chapter_views(spark.createDataFrame(views, "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP"),
                                spark.createDataFrame([(10, 5), (11, 5)], "chapter_id INT, course_id INT")).collect()
    assert sorted(((r.user_id, r.course_id, r.viewed_at) for r in rows if r.outcome == "clean"), key=str) == sorted([(1, 5, at), (1, 5, None)], key=str)
    assert sorted((r.user_id for r in rows if r.outcome == "quarantine")) == [2, 2, 3]


def test_published_records_have_no_key_and_the_title_as_bytes(spark):
    events = spark.createDataFrame([(1, 1, " Été "), (2, 9, None)], "tick BIGINT, course_key INT, course_name STRING")
    rows = as_topic_records(events)
    assert rows.dtypes == [("key", "binary"), ("value", "binary")]
    assert [(r.key, r.value) for r in rows.collect()] == [(None, " Été ".encode()), (None, None)]


def test_utf8_decoding(spark):
    # made-up byte strings for the test: valid text, an invalid byte, a truncated sequence
    payloads = [b"Intro", b"A\xffB", b"\xe2\x82", None, b""]
    df = spark.createDataFrame([(p,) for p in payloads], "payload BINARY")
    got = [r.t for r in df.select(utf8_text(F.col("payload")).alias("t")).collect()]
    assert got == [p.decode("utf-8", "replace") if p is not None else None for p in payloads]


def test_error_bursts_fill_quiet_hours_and_compare_with_the_hours_before(spark):
    t = datetime.datetime(2026, 1, 1)
    lines = ["ERROR,2026-01-01 00:10:00", "fatal,2026-1-1 0:59:59", "INFO,2026-01-01 02:00:00",
             "ERROR,2026-01-01 02:30:00", "ERROR,not a date", "\tat stack.frame(1)"]
    df = spark.createDataFrame([(t, line) for line in lines], "received_at TIMESTAMP, line STRING")
    rows = [tuple(r) for r in error_bursts(df).orderBy("hour").collect()]
    hour = datetime.timedelta(hours=1)
    # hour 1 has no lines at all and still counts as 0 in the baseline of hour 2
    assert rows == [(t, 2, None, None), (t + hour, 0, 2.0, 0.0), (t + 2 * hour, 1, 1.0, 1.0)]


def test_cooccurrence_counts_lines_not_repeats(spark):
    lines = ["owl owl owl moon", "owl moon star", "owl star", "moon tide", "Tide tide"]
    df = spark.createDataFrame([("a.srt", i, t) for i, t in enumerate(lines, 1)], "source_file STRING, line_no INT, line STRING")
    got = [tuple(r) for r in keyword_cooccurrence(df, keywords=2, partners=2).orderBy("keyword_rank", "rank").collect()]
    # owl (5 occurrences) leads; moon and tide (3 each) tie and moon wins by word. owl shares two
    # lines with moon and two with star; moon shares two with owl and one each with star and tide
    assert got == [("owl", 1, 1, "moon", 2), ("owl", 1, 2, "star", 2), ("moon", 2, 1, "owl", 2), ("moon", 2, 2, "star", 1)]
