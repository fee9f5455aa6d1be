"""Text and CSV readers on small files written by the test, with odd rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from coursepulse.sources.files import read_csv_header, read_csv_inferred, read_csv_positional, read_text_lines


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_text_lines_keep_blank_and_non_ascii_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = _write(folder, "captions.txt", "1\n00:00:01,000 --> 00:00:02,500\nCafé in Zürich\n\n   \nlast")
    rows = [r.line for r in read_text_lines(spark, path).collect()]
    assert rows == ["1", "00:00:01,000 --> 00:00:02,500", "Café in Zürich", "", "   ", "last"]


def test_positional_csv_types_by_position_and_ignores_extra_fields(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "chapters-1.csv", "96,1\n97,1,unused\n")
    _write(folder, "chapters-2.csv", '98,"2"\n')
    df = read_csv_positional(spark, os.path.join(folder, "chapters-*.csv"), "chapter_id INT, course_id INT")
    assert sorted(tuple(r) for r in df.collect()) == [(96, 1), (97, 1), (98, 2)]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "int"]


def test_positional_csv_fails_fast_when_asked(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = _write(folder, "chapters.csv", "96,1\nninety-seven,1\n")
    lenient = read_csv_positional(spark, path, "chapter_id INT, course_id INT")
    assert sorted(lenient.collect(), key=str) == sorted([(96, 1), (None, 1)], key=str)
    strict = read_csv_positional(spark, path, "chapter_id INT, course_id INT", mode="FAILFAST")
    with pytest.raises(Exception, match="MALFORMED"):
        strict.collect()


def test_header_csv_is_all_strings_and_inferred_csv_is_typed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = _write(folder, "exams.csv", 'student_id,subject,score\n1,"Art, Modern",71.5\n2,Biology,\n')
    plain = read_csv_header(spark, path)
    assert [f.dataType.simpleString() for f in plain.schema.fields] == ["string"] * 3
    assert sorted(tuple(r) for r in plain.collect()) == [("1", "Art, Modern", "71.5"), ("2", "Biology", None)]
    typed = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["int", "string", "double"]
    assert sorted(tuple(r) for r in typed.collect()) == [(1, "Art, Modern", 71.5), (2, "Biology", None)]
