"""Arrival order of a file-backed table, and the running maximum of a value along it.

A feed written in arrival order keeps that order in its files: file after file (by path), row
after row. ``with_arrival_order`` exposes it as two columns taken from Spark's file metadata, so
it survives any re-partitioning.

``with_prior_max`` adds, to every row, the largest value of a column over all rows that arrived
before it: the stream clock a row met on arrival. It never orders the whole table in one task:

1. rows are cut into blocks of ``block_rows`` consecutive rows of one file; each block's maximum
   is a partial aggregate (the block table has one row per ``block_rows`` input rows);
2. each file's prior maximum is a running maximum over a table of one row per file, and each
   block's is a running maximum over the blocks of its own file (a window partitioned by file,
   a few hundred rows for a file of tens of millions of rows). The same steps run over any
   grouped, integer-ordered sequence, such as the offsets of each partition of a topic;
3. each block is then ordered by row within itself (a shuffle by block, so no task sorts more
   than ``block_rows`` rows per block), and the running maximum inside it is combined with the
   block's prior one.

Blocks are equal-sized by construction, so a hot key in the data cannot skew step 3.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_COLUMN, ROW_COLUMN = "_arrival_file", "_arrival_row"
_BLOCK, _BLOCK_MAX, _PRIOR = "_arrival_block", "_arrival_block_max", "_arrival_prior"
_FILE_MAX, _FILE_PRIOR = "_arrival_file_max", "_arrival_file_prior"
DEFAULT_BLOCK_ROWS = 1 << 16


def with_arrival_order(df: DataFrame) -> DataFrame:
    """``df`` (a file scan) with its file path and row position within the file."""
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COLUMN), F.col("_metadata.row_index").alias(ROW_COLUMN))


def with_prior_max(df: DataFrame, value: str, name: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                   group: Sequence[str] = (FILE_COLUMN,), order: str = ROW_COLUMN,
                   across_groups: bool = True) -> DataFrame:
    """Add ``name`` = max of ``value`` over the rows before each row (null for none).

    Rows are ordered by the integer ``order`` within each ``group``. With ``across_groups`` the
    groups form one sequence in ``group`` order (the files of one feed, the default, which needs
    the columns of ``with_arrival_order``); without it each group is a sequence of its own (the
    partitions of a topic, ordered by offset). Null values never raise the maximum.
    """
    keys = list(group)
    blocked = df.withColumn(_BLOCK, F.floor(F.col(order) / F.lit(block_rows)))
    block_max = blocked.groupBy(*keys, _BLOCK).agg(F.max(value).alias(_BLOCK_MAX))
    before_block = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    within = F.max(_BLOCK_MAX).over(before_block)
    if across_groups:
        # one row per group
        group_max = block_max.groupBy(*keys).agg(F.max(_BLOCK_MAX).alias(_FILE_MAX))
        before_group = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
        group_prior = group_max.select(*keys, F.max(_FILE_MAX).over(before_group).alias(_FILE_PRIOR))
        # Plain joins: adaptive execution measures the block and group tables after their shuffle
        # and broadcasts them when small, with no extra pass over the input to size them first.
        prior = block_max.join(group_prior, keys).select(
            *keys, _BLOCK, F.greatest(F.col(_FILE_PRIOR), within).alias(_PRIOR)
        )
    else:
        prior = block_max.select(*keys, _BLOCK, within.alias(_PRIOR))
    joined = blocked.join(prior, [*keys, _BLOCK])
    before_row = Window.partitionBy(*keys, _BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # greatest() skips nulls: the first row of a block, or of the table, takes the other side
    return joined.withColumn(name, F.greatest(F.col(_PRIOR), F.max(value).over(before_row))).drop(_BLOCK, _PRIOR)
