"""Embeddings as whole numbers: on a fixed grid, inner products and sums are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def on_grid(vector: Column, scale: int = SCALE) -> Column:
    """Each entry in steps of ``1 / scale``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """A row for each vector. One with fewer entries than ``width`` ends in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width), flat.dtype)
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows
