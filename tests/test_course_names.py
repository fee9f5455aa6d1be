"""Suggestions for misspelt course names against a comparison of all pairs. The names are made up for the test."""

import random

import pytest

from coursepulse.plans.course_names import similar_names, suggested_courses

TITLES = ["Intro to Go", "Java 8", "Java 9", " Éclair baking\t", "x", "Data", "Dada", "Long title " * 20, "Same", "same ", "Rust basics"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_similar_names_are_those_of_all_pairs(spark, most):
    rng = random.Random(most)
    texts = ["".join(rng.choice("abé1語") for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    names, titles = sorted(set(texts[:200])), sorted(set(texts[200:]))
    found = similar_names(spark.createDataFrame([(n,) for n in names], "name string"),
                          spark.createDataFrame([(t,) for t in titles], "title string"), most)
    only = lambda text: [c for c in text if c.isdigit()]
    assert sorted(map(tuple, found.select("name", "title", "edits").collect())) == sorted(
        (n, t, edits(n, t)) for n in names for t in titles if 0 < edits(n, t) <= most and only(n) == only(t))


def test_suggestions_by_hand(spark):
    names = ["intro to og", "JAVA 8 ", "jva 8", "java 7", "eclair baking", "date", "daa", "y", "long title " * 19 + "long ttle", "sam",
             "rust bscs", "rus bscs", "", " \t", None]
    records = [("v", 0, n, None, name if name is None else bytearray(name.encode())) for n, name in enumerate(names)]
    records += [records[2], ("v", 1, 2, None, bytearray(b"JVA 8")), ("v", 1, 3, None, bytearray(b"\xff"))]
    found = suggested_courses(
        spark.createDataFrame(records, "topic string, kafka_partition int, record_offset long, record_ts timestamp, payload binary"),
        spark.createDataFrame(list(enumerate(TITLES)), "course_id int, title string"))
    assert {r.name: (r.course_id, r.edits, r.seconds_watched) for r in found.collect()} == {
        "intro to og": (0, 2, 5), "jva 8": (1, 1, 10), "java 7": (None, None, 5), "eclair baking": (3, 1, 5), "date": (5, 1, 5),
        "daa": (None, None, 5), "y": (4, 1, 5), "long title " * 19 + "long ttle": (7, 1, 5), "sam": (None, None, 5),
        "rust bscs": (10, 2, 5), "rus bscs": (None, None, 5)}
