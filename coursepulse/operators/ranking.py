"""Ranking operators that never gather an unbounded result into one task.

* ``with_global_position`` numbers the rows of a whole table 1..n along a total order. The table
  is range-partitioned on the order, each partition numbers its own rows, and a tiny table of
  per-partition sizes (one row per partition) turns local numbers into global ones. The numbered
  rows are checkpointed to the shared checkpoint folder first, so the sizes and the rows they
  offset come from one computation (range bounds are sampled, and a recomputation could draw
  different ones) and a lost executor cannot change them.
* ``top_k`` keeps the k first rows of a total order (per-partition top-k, then a merge of k rows
  per partition) and numbers them.
* ``top_k_per_group`` keeps the k first rows of each group; Spark computes a partial top-k before
  the shuffle, so a group never ships more than k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.session import checkpoint_root

_MID, _PID, _LOCAL, _SIZE, _OFFSET = "_cp_mid", "_cp_pid", "_cp_local", "_cp_size", "_cp_offset"
_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row along ``order``, which must be a total order.

    Ties in ``order`` get distinct but arbitrary positions, so callers end the order with a key.
    Runs the plan of ``df`` once, eagerly, to checkpoint the numbered rows.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(spark))
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn(_MID, F.monotonically_increasing_id())
    tagged = tagged.withColumn(_PID, F.shiftright(F.col(_MID), _BITS)).withColumn(
        _LOCAL, F.col(_MID) - F.shiftleft(F.col(_PID), _BITS)
    ).checkpoint(eager=True)
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    # offsets holds one row per partition, so broadcasting it is bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("int"))
        .drop(_MID, _PID, _LOCAL, _OFFSET)
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows along ``order`` (a total order), numbered 1..k in ``name``."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group along ``order``, numbered 1..k per group in ``name``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
