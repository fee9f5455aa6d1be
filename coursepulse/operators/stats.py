"""Column statistics in one pass: per-column summaries and Pearson correlations in long form.

Each statistic is a partial aggregate, so a whole table is summarised by one job whose shuffle
carries a single row of buffers per task, however many rows the table has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long_form(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: n, mean, sample stddev, min and max of its non-null values, as doubles."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return _long_form(wide, structs)


PAIR_STATS_SCHEMA = (
    "i INT, j INT, n DOUBLE, sx DOUBLE, sy DOUBLE, sxx DOUBLE, syy DOUBLE, sxy DOUBLE, "
    "min_x DOUBLE, max_x DOUBLE, min_y DOUBLE, max_y DOUBLE"
)


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Co-moments of every ordered pair of ``columns`` over rows where both are non-null.

    Values are centred on their column means (one small aggregate) so the sums stay accurate.
    Each task reduces its rows to k x k matrices with matrix products on Arrow batches and emits
    k * k rows; the shuffle that adds them up carries k * k rows per task, whatever the row count.
    Columns: i, j (positions in ``columns``), n, sx, sy, sxx, syy, sxy and the min and max of
    both columns on those rows.
    """
    import numpy as np
    import pandas as pd

    k = len(columns)
    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    means_row = values.agg(*[F.avg(f"v{i}").alias(f"v{i}") for i in range(k)]).first()
    shift = np.array([means_row[f"v{i}"] or 0.0 for i in range(k)])

    def moments(batches):
        n = np.zeros((k, k)); sx = np.zeros((k, k)); sxx = np.zeros((k, k)); sxy = np.zeros((k, k))
        lo = np.full((k, k), np.inf); hi = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - shift
            mask = ~np.isnan(x)
            m = mask.astype("float64")
            xz = np.where(mask, x, 0.0)
            n += m.T @ m
            sx += xz.T @ m
            sxx += (xz * xz).T @ m
            sxy += xz.T @ xz
            for j in range(k):
                both = mask & mask[:, [j]]
                lo[:, j] = np.minimum(lo[:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                hi[:, j] = np.maximum(hi[:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"), "n": n.ravel(),
            "sx": sx.ravel(), "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel(),
            "min_x": lo.ravel(), "max_x": hi.ravel(), "min_y": lo.T.ravel(), "max_y": hi.T.ravel(),
        })

    partial = values.mapInPandas(moments, PAIR_STATS_SCHEMA)
    sums = ["n", "sx", "sy", "sxx", "syy", "sxy"]
    return partial.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"),
    )


def moments_correlation() -> Column:
    """Pearson correlation from ``pair_moments`` columns; null with under two rows or a constant side."""
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    varying = (n >= 2) & (F.col("max_x") > F.col("min_x")) & (F.col("max_y") > F.col("min_y"))
    return F.when(varying, cov / F.sqrt(vx * vy))


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], tags: Sequence[tuple] = ()) -> DataFrame:
    """Pearson correlation of each ordered (a, b) pair over rows where both are non-null.

    Columns: one string column per tag field when ``tags`` (one tuple of (name, value) per pair)
    are given, then ``col_a``, ``col_b``, ``correlation``.
    """
    columns = sorted({c for pair in pairs for c in pair}, key=list(df.columns).index)
    position = {c: i for i, c in enumerate(columns)}
    tag_names = [name for name, _ in tags[0]] if tags else []
    wanted = df.sparkSession.createDataFrame(
        [(*[v for _, v in (tags[n] if tags else ())], a, b, position[a], position[b]) for n, (a, b) in enumerate(pairs)],
        ", ".join([f"{t} STRING" for t in tag_names] + ["col_a STRING", "col_b STRING", "i INT", "j INT"]),
    )
    stats = pair_moments(df, columns).select("i", "j", moments_correlation().alias("correlation"))
    # both sides hold one row per pair of columns
    return wanted.join(F.broadcast(stats), ["i", "j"]).select(*tag_names, "col_a", "col_b", "correlation")
