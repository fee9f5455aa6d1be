"""Whitening of embeddings: the leading principal components, each scaled to variance one.

Identical vectors are grouped first. Each distinct vector is weighted, multiplied and whitened once, and
the result is joined back to the rows that hold it. The distinct vectors are written to the shared
checkpoint folder and read from there in every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.vectors import is_complete, matrix, on_grid
from coursepulse.session import run_folder

COMPONENTS = 4
#: A vector that more than one row in this many holds is joined in several parts.
COMMON = 1000
# Variances below this share of the largest are rounding errors of it.
_SMALLEST = 1e-12


@dataclass
class Whitening:
    """What whitening needs: the weight and exact sums of the vectors fitted to, and directions by variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The components of each row of ``x``."""
        return (x - np.array(self.sums, float) / self.n) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The sum of ``(n * x - sums) ** 2`` over the entries of each row; null where it exceeds 64 bits."""
        fits = ((self.n * x.astype(float) - np.array(self.sums, float)) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
        exact = np.zeros(len(x), np.int64)
        exact[fits] = ((self.n * x[fits] - np.array([s if fits.any() else 0 for s in self.sums], np.int64)) ** 2).sum(1)
        return pa.array(exact, mask=~fits)


def distinct_vectors(rows: DataFrame, x: Column) -> DataFrame:
    """Each distinct ``x`` with the number of its ``copies`` and its ``digest``, kept in a table of its own."""
    path = run_folder(rows.sparkSession, "distinct_vectors")
    rows.groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("copies")).withColumn("digest", digest(F.col("x"))).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def digest(x: Column) -> Column:
    return F.unhex(F.sha2(F.array_join(x.cast("array<string>"), ","), 256))


def added_up(distinct: DataFrame, width: int, weighted: bool, of: Callable[[np.ndarray, np.ndarray], np.ndarray],
             kind: str = "double") -> list:
    """The sum over all distinct vectors of what ``of`` makes from a block of them and their weights.

    Each task adds up its own blocks, so that only as many numbers as one result has leave it.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [of(matrix(batch.column("x"), width), batch.column("copies").to_numpy() if weighted else np.ones(batch.num_rows, np.int64)).ravel()
                 for batch in batches]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts[0]))), pa.array(sum(parts))], names=["at", "value"])

    parts = distinct.select("x", "copies").mapInArrow(add, f"at long, value {kind}")
    value = F.col("value") if kind == "double" else F.col("value").cast("decimal(38,0)")
    return [row.value for row in parts.groupBy("at").agg(F.sum(value).alias("value")).orderBy("at").collect()]


def covariance(distinct: DataFrame, width: int, weighted: bool, n: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean outer product of ``change(x)`` with itself."""
    def outer(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        z = change(x)
        return (z * weights[:, None]).T @ z

    values = np.array(added_up(distinct, width, weighted, outer)) / n
    size = round(len(values) ** 0.5)
    return values.reshape(size, size)


def fit(distinct: DataFrame, weighted: bool = False, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of distinct vectors, each of weight one or ``weighted`` by its copies.

    Directions without variance are left out. Without any vector there is no result.
    """
    weight = F.col("copies") if weighted else F.lit(1).cast("long")
    n, width = distinct.agg(F.sum(weight), F.max(F.size("x"))).first()
    if not width:
        return None
    sums = [int(value) for value in added_up(distinct, width, weighted, lambda x, weights: weights @ x, "long")]
    mean = np.array(sums, float) / n
    spread = covariance(distinct, width, weighted, n, lambda x: x - mean)
    variances, directions = np.linalg.eigh(spread)
    leading = [i for i in np.argsort(-variances)[:components] if variances[i] > _SMALLEST * variances.max()]
    return Whitening(n, sums, directions[:, leading], variances[leading], float(np.trace(spread)))


def whiten(rows: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",), weighted: bool = False,
           components: int = COMPONENTS) -> DataFrame:
    """The columns ``keep`` and a struct ``whitening`` with the components of each row's vector.

    Rows whose vector is null or holds null or infinite entries or NaN are left out. Vectors are put on a
    grid first (``coursepulse.llm.vectors``), which makes them comparable and their sums exact.

    The struct holds ``n``, the weight of the vectors fitted to, the exact ``deviation`` of the vector, the
    values ``whitened``, the share of all variance that each of them ``explained``, and ``identity_error``,
    how far the covariance of the whitened vectors is from the identity. If all vectors are equal there are
    no components. Repeated rows are kept, and count as copies.
    """
    rows = rows.where(is_complete(F.col(vector)))
    x = on_grid(F.col(vector))
    distinct = distinct_vectors(rows, x)
    fields = "digest binary, deviation long, whitened array<double>"
    model = fit(distinct, weighted, components)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    width = len(model.sums)
    error = 0.0
    if len(model.variances):
        found = covariance(distinct, width, weighted, model.n, model.apply)
        error = float(np.abs(found - np.eye(len(found))).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("x"), width)
            made = model.apply(values)
            borders = pa.array(np.arange(len(made) + 1) * made.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), model.deviations(values), pa.ListArray.from_arrays(borders, pa.array(made.ravel()))],
                names=["digest", "deviation", "whitened"])

    # At most COMMON vectors are common, so their list is small.
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    parts = F.ceil(F.col("copies") * COMMON / max(total, 1)).cast("int")
    common = distinct.where(F.col("copies") * COMMON > total).select("digest", parts.alias("parts"))
    whitened = distinct.mapInArrow(apply, fields)
    whitened = whitened.join(F.broadcast(common), "digest", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    placed = rows.select(*keep, digest(x).alias("digest")).join(F.broadcast(common), "digest", "left")
    part = F.pmod(F.xxhash64(*keep), F.coalesce("parts", F.lit(1))).cast("int")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return placed.withColumn("part", part).join(whitened, ["digest", "part"]).select(*keep, F.struct(
        F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(error).alias("identity_error")).alias("whitening"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Four whitened components of every complete embedding, fitted to the distinct vectors."""
    rows = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    each = F.posexplode(F.arrays_zip("whitening.whitened", "whitening.explained")).alias("at", "value")
    return rows.select("vec_id", "whitening", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "whitening.n", "whitening.deviation", "value.whitened",
        "value.explained", "whitening.identity_error")
