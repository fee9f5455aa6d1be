"""Feature preparation shared by the model workflows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SALT = "coursepulse-split"


def split_bucket(columns: Sequence[str], salt: str = SPLIT_SALT) -> Column:
    """A stable bucket 0..99 from a hash of the row's values.

    The split it drives depends only on row content, so it is the same however the table is
    partitioned or re-read; identical rows always fall on the same side.
    """
    return F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in columns]), F.lit(100))


def in_holdout(holdout_percent: int, columns: Sequence[str], salt: str = SPLIT_SALT) -> Column:
    """Whether ``hash_split`` on ``columns`` puts a row into the holdout."""
    return split_bucket(columns, salt) < holdout_percent


def hash_split(df: DataFrame, holdout_percent: int, columns: Sequence[str] | None = None,
               salt: str = SPLIT_SALT) -> tuple[DataFrame, DataFrame]:
    """(training, holdout) with about ``holdout_percent`` % of rows in the holdout."""
    held = in_holdout(holdout_percent, columns or df.columns, salt)
    return df.where(~held), df.where(held)


def one_hot_pipeline(categorical: Sequence[str], numeric_before: Sequence[str] = (),
                     numeric_after: Sequence[str] = (), features_col: str = "features",
                     handle_invalid: str = "keep", drop_last: bool = True) -> Pipeline:
    """Index and one-hot encode ``categorical`` columns, then assemble the feature vector.

    The vector holds ``numeric_before``, then the one-hot blocks in the given order, then
    ``numeric_after``. Categories are indexed most frequent first; with ``handle_invalid="keep"``
    a category unseen at fit time is scored in an extra slot instead of failing.
    """
    indexed = [f"{c}__idx" for c in categorical]
    encoded = [f"{c}__vec" for c in categorical]
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid=handle_invalid,
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=drop_last,
                                    handleInvalid="keep" if handle_invalid == "keep" else "error"))
    stages.append(VectorAssembler(inputCols=[*numeric_before, *encoded, *numeric_after], outputCol=features_col,
                                  handleInvalid="error"))
    return Pipeline(stages=stages)
