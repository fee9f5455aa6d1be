"""Joins against lookup tables.

A lookup side (catalog, titles, per-course totals) is broadcast only after its size has been
measured and found under a bound; beyond the bound the join is left to a shuffle join, where
adaptive execution splits skewed partitions (one hot chapter or course may hold a large share of
the fact rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this size are broadcast.
MAX_BROADCAST_BYTES = 64 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: the length of its text and binary columns, and 8 for each column."""
    lengths = [F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    return sum(lengths, F.lit(8 * len(df.columns)).cast("long"))


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows take at most ``max_bytes``, else ``df`` unchanged.

    The size is summed in every task, so one number per task crosses the network. Measuring runs the
    plan of ``df`` once more; use it for lookup tables, not for what is computed from a fact table.
    """
    size = df.agg(F.sum(row_bytes(df))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def join_lookup(fact: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column, how: str = "inner",
                max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join a large ``fact`` table to a ``lookup`` table, broadcasting the lookup when it is proven small.

    ``how`` is one the fact side drives: inner, left, left_semi or left_anti.
    """
    if how not in {"inner", "left", "left_outer", "left_semi", "semi", "left_anti", "anti"}:
        raise ValueError(f"join_lookup keeps the fact side; unsupported join type {how!r}")
    return fact.join(broadcast_if_small(lookup, max_bytes), on, how)


def join_with_default(left: DataFrame, right: DataFrame, on: str, how: str, defaults: dict[str, object]) -> DataFrame:
    """Outer join that replaces the missing side's columns with defaults (e.g. BLANK, 0)."""
    joined = left.join(right, on, how)
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
