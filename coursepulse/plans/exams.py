"""Exam reports: pass flags by subject rule, score ranges, a subject-by-year pivot, pass rates and
the standard subject/year filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.numeric import exact_mean_stddev, exact_sums
from coursepulse.functions.rules import exam_passed
from coursepulse.operators.joins import join_lookup
from coursepulse.sources.tables import read_table

EXAM_COLUMNS = ("student_id", "subject", "year", "score", "grade")


def with_pass_flag(exams: DataFrame) -> DataFrame:
    """All exam columns plus ``passed`` under the subject's grade rule."""
    return exams.withColumn("passed", exam_passed(F.col("grade"), F.col("subject")))


def subject_score_range(exams: DataFrame) -> DataFrame:
    """Highest and lowest non-null score per exact subject (null subjects form one group)."""
    return exams.groupBy("subject").agg(F.max("score").alias("max_score"), F.min("score").alias("min_score"))


def subject_year_pivot(exams: DataFrame, years: Sequence[int] | None = None, places: int = 2) -> DataFrame:
    """Subject-by-year table of mean and sample standard deviation, rounded at ``places``.

    Each (subject, year) cell sums its scores exactly as decimals (a partial aggregate, so one row
    of sums per task and cell crosses the shuffle); the mean and deviation are then derived and
    rounded half away from zero from those exact sums, and the small cell table is pivoted.
    ``years`` fixes the pivot columns (else the years present are used).
    """
    sums = (
        exams.where(F.col("year").isNotNull())
        .groupBy("subject", "year")
        .agg(exact_sums(F.col("score")).alias("sums"))
    )
    stats = exact_mean_stddev(F.col("sums"), places)
    cells = sums.select(
        "subject", "year", stats.getField("mean").alias("avg_score"), stats.getField("stddev").alias("stddev_score")
    )
    pivot = cells.groupBy("subject").pivot("year", list(years) if years is not None else None)
    return pivot.agg(F.first("avg_score").alias("avg_score"), F.first("stddev_score").alias("stddev_score"))


def subject_since(exams: DataFrame, subject: str, first_year: int) -> DataFrame:
    """Exams of ``subject`` (exact match) from ``first_year`` on."""
    return exams.where((F.col("subject") == F.lit(subject)) & (F.col("year") >= F.lit(first_year)))


def pass_rates(exams: DataFrame) -> DataFrame:
    """Exams, passes and pass rate per (subject, year); rows lacking subject, year or a verdict drop out."""
    flagged = with_pass_flag(exams).where(
        F.col("subject").isNotNull() & F.col("year").isNotNull() & F.col("passed").isNotNull()
    )
    return (
        flagged.groupBy("subject", "year")
        .agg(F.count(F.lit(1)).alias("exams"), F.count_if(F.col("passed")).alias("passes"))
        .withColumn("pass_rate", F.col("passes") / F.col("exams"))
    )


def _exams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exam_results")


def grade_mismatches(exams: DataFrame, bands: DataFrame) -> DataFrame:
    """Per subject and year: exams, and those whose letter grade is not the one that their score earns.

    A score earns the grade with the highest ``min_score`` that it reaches; bands may share one.
    Subjects and grades are compared without regard to case and outer spaces. Exams that lack a value,
    or whose subject has no bands, are left out.
    """
    plain = lambda name: F.lower(F.trim(F.col(name)))
    by_subject = bands.groupBy(plain("subject").alias("subject")).agg(
        F.collect_list(F.struct("min_score", plain("grade").alias("grade"))).alias("bands"))
    complete = exams.dropna(subset=["subject", "year", "score", "grade"]).where(~F.isnan("score"))
    counted = complete.groupBy(plain("subject").alias("subject"), "year", "score", plain("grade").alias("grade")).agg(
        F.count(F.lit(1)).alias("exams"))
    reached = F.filter("bands", lambda b: b.min_score <= F.col("score"))
    best = F.array_max(F.transform(reached, lambda b: b.min_score))
    earned = F.exists("bands", lambda b: (b.min_score == best) & (b.grade == F.col("grade")))
    return join_lookup(counted, by_subject, "subject").withColumn("earned", F.coalesce(earned, F.lit(False))).groupBy(
        "subject", "year").agg(F.sum("exams").alias("exams"),
                               F.sum(F.when(F.col("earned"), 0).otherwise(F.col("exams"))).alias("mismatches"))


def exam_score_grade_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Exams per subject and year whose grade disagrees with the subject's score bands."""
    return grade_mismatches(read_table(spark, root, "exam_results"), read_table(spark, root, "grade_bands"))


def exam_pass_flags(spark: SparkSession, root: str) -> DataFrame:
    """Mark each exam as passed or failed by the subject's grade rule."""
    return with_pass_flag(_exams(spark, root))


def exam_subject_range(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest score recorded in each subject."""
    return subject_score_range(_exams(spark, root))


def exam_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Subject-by-year table of mean score and sample standard deviation, rounded to two places."""
    return subject_year_pivot(_exams(spark, root))


def exam_filtered(spark: SparkSession, root: str, subject: str = "Modern Art", first_year: int = 2007) -> DataFrame:
    """Exams of one subject from a given year onward."""
    return subject_since(_exams(spark, root), subject, first_year)


def exam_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pass counts and pass rate per subject and year."""
    return pass_rates(_exams(spark, root))


_PASSED = """CASE WHEN grade IS NULL OR subject IS NULL THEN NULL
     WHEN subject = 'Biology' THEN starts_with(grade, 'A')
     ELSE starts_with(grade, 'A') OR starts_with(grade, 'B') OR starts_with(grade, 'C') END"""

EXAM_PASS_FLAGS_SQL = f"SELECT *, {_PASSED} AS passed FROM exam_results"

EXAM_SUBJECT_RANGE_SQL = """
SELECT subject, max(score) AS max_score, min(score) AS min_score FROM exam_results GROUP BY subject
"""

EXAM_FILTERED_SQL = """
SELECT * FROM exam_results WHERE subject = 'Modern Art' AND year >= 2007
"""

EXAM_PASS_RATES_SQL = f"""
WITH flagged AS (SELECT subject, year, {_PASSED} AS passed FROM exam_results)
SELECT subject, year, CAST(count(*) AS BIGINT) AS exams,
       CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passes,
       count(*) FILTER (WHERE passed) / count(*) AS pass_rate
FROM flagged
WHERE subject IS NOT NULL AND year IS NOT NULL AND passed IS NOT NULL
GROUP BY subject, year
"""

# Scores carry one decimal: the mean of tenths S/n is rounded half up exactly as (20 S + n) // (2 n).
EXAM_YEAR_PIVOT_SQL = "SELECT subject, " + ", ".join(
    f"(20 * sum(CAST(round(score * 10) AS BIGINT)) FILTER (WHERE year = {y}) + count(score) FILTER (WHERE year = {y}))"
    f" // (2 * count(score) FILTER (WHERE year = {y})) / 100.0 AS \"{y}_avg_score\", "
    f"round(stddev_samp(score) FILTER (WHERE year = {y}), 2) AS \"{y}_stddev_score\""
    for y in range(2005, 2021)
) + " FROM exam_results WHERE year IS NOT NULL GROUP BY subject"

EXAM_SCORE_GRADE_MISMATCH_SQL = """
WITH b AS (SELECT lower(trim(subject)) AS subject, lower(trim(grade)) AS grade, min_score FROM grade_bands),
e AS (
    SELECT row_number() OVER () AS id, lower(trim(subject)) AS subject, year, score, lower(trim(grade)) AS grade FROM exam_results
    WHERE subject IS NOT NULL AND year IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND grade IS NOT NULL
),
m AS (SELECT e.id, max(min_score) AS best FROM e JOIN b ON e.subject = b.subject AND b.min_score <= e.score GROUP BY e.id)
SELECT subject, year, CAST(count(*) AS BIGINT) AS exams,
       CAST(count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM b WHERE b.subject = e.subject AND b.grade = e.grade AND b.min_score = m.best)) AS BIGINT) AS mismatches
FROM e LEFT JOIN m USING (id) WHERE subject IN (SELECT subject FROM b) GROUP BY subject, year
"""
