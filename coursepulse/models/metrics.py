"""Model metrics as DataFrame aggregates: regression fit, accuracy, confusion matrix, label rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: row_count, r2 (1 - SSres / SStot) and rmse of ``prediction`` against ``label``."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    sums = scored.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum((y - p) * (y - p)).alias("ss_res"),
        F.var_pop(y).alias("var_y"),
    )
    return sums.select(
        "row_count",
        (F.lit(1.0) - F.try_divide(F.col("ss_res"), F.col("var_y") * F.col("row_count"))).alias("r2"),
        F.sqrt(F.col("ss_res") / F.col("row_count")).alias("rmse"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) cell, as ints."""
    return scored.groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("cell_count")
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: row_count and the share of rows where prediction equals label."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("row_count"), F.avg(hit).alias("accuracy"))


def label_rates(cells: DataFrame, positive: int = 1) -> DataFrame:
    """From a confusion matrix: accuracy, true-positive rate of each label, and precision of ``positive``."""
    c = F.col("cell_count")
    lab, pred = F.col("label"), F.col("prediction")
    return cells.agg(
        F.try_divide(F.sum(F.when(lab == pred, c)), F.sum(c)).alias("accuracy"),
        F.try_divide(F.sum(F.when((lab == positive) & (pred == positive), c)), F.sum(F.when(lab == positive, c))).alias("tpr_positive"),
        F.try_divide(F.sum(F.when((lab != positive) & (pred != positive), c)), F.sum(F.when(lab != positive, c))).alias("tpr_negative"),
        F.try_divide(F.sum(F.when((lab == positive) & (pred == positive), c)), F.sum(F.when(pred == positive, c))).alias("precision"),
    )
