"""How generously subjects are scored, allowing for the ability of the students who take them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.sources.tables import read_table


def subject_levels(exams: DataFrame, places: int = 4) -> DataFrame:
    """Per subject: exams, mean score, and its ``level`` in score points, above 0 if it is scored generously.

    Each score is explained by its student's ability and its subject's level, by least squares. Abilities are
    solved for within each student, which leaves one equation per subject; only sums over pairs of subjects reach
    the driver. Subjects that students link have levels of mean 0. Exams without a subject or a finite
    score are left out, and subjects are compared without regard to case and outer spaces.
    """
    score = F.col("score")
    used = exams.where(F.col("subject").isNotNull() & (F.abs(score) < float("inf"))).select(
        "student_id", F.lower(F.trim("subject")).alias("subject"), "score")
    taken = used.groupBy("student_id", "subject").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    students = taken.groupBy("student_id").agg(F.collect_list(F.struct("subject", "n", "total")).alias("subjects"),
                                               F.sum("n").alias("exams"), (F.sum("total") / F.sum("n")).alias("mean"))
    one = students.select("subjects", "exams", "mean", F.explode("subjects").alias("one"))
    above = one.groupBy("one.subject").agg(F.sum("one.n").alias("exams"), F.sum("one.total").alias("total"),
                                           F.sum(F.col("one.total") - F.col("one.n") * F.col("mean")).alias("above")).orderBy("subject").collect()
    pairs = one.select("one", "exams", F.explode("subjects").alias("other")).groupBy(
        F.col("one.subject").alias("a"), F.col("other.subject").alias("b")).agg(
        F.sum(F.col("one.n") * F.col("other.n") / F.col("exams")).alias("shared")).collect()

    place = {row.subject: i for i, row in enumerate(above)}
    equations = np.diag([float(row.exams) for row in above])
    for row in pairs:
        equations[place[row.a], place[row.b]] -= row.shared
    # Of all solutions this one is the shortest, which puts the mean of each linked group at 0.
    levels = np.linalg.pinv(equations, rcond=1e-10, hermitian=True) @ np.array([row.above for row in above]) if above else []
    rows = [(row.subject, row.exams, row.total / row.exams, round(float(level), places) + 0.0) for row, level in zip(above, levels, strict=True)]
    return exams.sparkSession.createDataFrame(rows, "subject STRING, exams BIGINT, mean_score DOUBLE, level DOUBLE")


def exam_subject_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """How generously each subject is scored."""
    return subject_levels(read_table(spark, root, "exam_results"))
