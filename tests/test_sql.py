"""SQL forms of the platform rules and SQL text over named tables and streams."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from coursepulse.functions.python import filter_batches, register_vectorised
from coursepulse.functions.rules import country_group, exam_passed, month_number, score_points
from coursepulse.functions.sql import register_rule_functions, run_sql
from coursepulse.plans.exams import subject_since
from coursepulse.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import normalise


def test_sql_rules_equal_column_rules(spark):
    register_rule_functions(spark)
    exams = read_table(spark, data_dir("odd"), "exam_results")
    both = exams.select(
        exam_passed(F.col("grade"), F.col("subject")).alias("a"),
        F.call_function("has_passed", F.col("grade"), F.col("subject")).alias("b"),
    )
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    trials = read_table(spark, data_dir("odd"), "free_trials")
    groups = trials.select(country_group(F.col("country")).alias("a"), F.expr("country_group(country)").alias("b"))
    assert groups.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    names = spark.createDataFrame([("January",), ("December",), ("june",), ("",), (None,)], "name STRING")
    got = names.select(month_number(F.col("name")).alias("a"), F.expr("month_number(name)").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(1, 1), (12, 12), (None, None), (None, None), (None, None)]
    shares = spark.createDataFrame([(x,) for x in (0.0, 0.25, 0.2500001, 0.5, 0.51, 0.9, 0.91, 1.0)], "share DOUBLE")
    got = shares.select(score_points(F.col("share")).alias("a"), F.expr("score_points(share)").alias("b")).collect()
    assert [r.a for r in got] == [r.b for r in got] == [0, 0, 2, 2, 4, 4, 10, 10]


def test_sql_text_with_named_tables_and_parameters(spark):
    exams = read_table(spark, data_dir("sf0.001"), "exam_results")
    text = "SELECT * FROM {exams} WHERE subject = :subject AND year >= :first_year"
    got = run_sql(spark, text, {"exams": exams}, {"subject": "Modern Art", "first_year": 2007})
    assert normalise(got.collect()) == normalise(subject_since(exams, "Modern Art", 2007).collect())


def test_vectorised_python_rule_called_by_name_and_batch_filter(spark):
    def grade_letter(grade: pd.Series) -> pd.Series:
        return grade.str.strip().str.upper().str[:1]

    register_vectorised(spark, "grade_letter", grade_letter, "string")
    exams = read_table(spark, data_dir("odd"), "exam_results")
    native = F.upper(F.substring(F.trim(F.col("grade")), 1, 1))
    both = exams.select(native.alias("a"), F.call_function("grade_letter", F.col("grade")).alias("b"))
    # an empty trimmed grade gives "" on both sides; a null grade gives null on both
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    via_sql = run_sql(spark, "SELECT count(*) AS n FROM {exams} WHERE grade_letter(grade) = 'A'", {"exams": exams})
    assert via_sql.first().n == exams.where(native == "A").count()

    kept = filter_batches(exams, lambda b: (b["score"] >= 50) & b["subject"].str.startswith("M"))
    expected = exams.where((F.col("score") >= 50) & F.col("subject").startswith("M"))
    assert normalise(kept.collect()) == normalise(expected.collect())
