"""Python logic on Arrow batches, for the rare rule that Spark's column expressions cannot state.

Both helpers run the caller's function on pandas batches inside the tasks (never row by row, never
on the driver). Everything else in the library is a column expression; prefer one where it
exists, because Catalyst can push it into scans and compile it, and it cannot see into these.

* ``register_vectorised`` names a Series -> Series function for SQL text and ``F.call_function``.
* ``filter_batches`` keeps the rows for which a DataFrame -> boolean Series function holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_vectorised(spark: SparkSession, name: str, fn: Callable, return_type: str) -> None:
    """Register ``fn`` (pandas Series in, one per argument; a Series out) as function ``name``.

    ``fn`` needs no type hints: the batch signature is declared here.
    """

    def batch(*columns: pd.Series) -> pd.Series:
        return fn(*columns)

    spark.udf.register(name, F.pandas_udf(batch, return_type))


def filter_batches(df: DataFrame, predicate: Callable) -> DataFrame:
    """Rows of ``df`` for which ``predicate(batch)`` (a pandas DataFrame of ``df``'s columns) is
    True; a null or False result drops the row. The schema is unchanged."""

    def keep(batches: Iterator) -> Iterator:
        for batch in batches:
            mask = predicate(batch)
            yield batch[mask.fillna(False).astype(bool).to_numpy()]

    return df.mapInPandas(keep, df.schema)
