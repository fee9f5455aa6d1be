"""Quality classifier: gradient-boosted trees over document statistics.

Training fits shallow trees to histograms of binned statistics. The fitted trees are complete binary
trees kept in flat arrays, so a whole block of documents walks down each of them with a few array
look-ups per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from coursepulse.llm.text_statistics import RATIOS, labelled_texts, text_statistics, with_statistics
from coursepulse.llm.textarrays import map_texts

#: At most this many labelled documents are used to fit; only their statistics reach the driver.
TRAINING_ROWS = 20_000
SCORE = StructType().add("score", DoubleType())


@dataclass
class BoostedTrees:
    """Complete trees of one depth in flat arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15, n_bins: int = 64,
            ridge: float = 2.0, least_weight: float = 1.0) -> BoostedTrees:
        """Fit to rows ``x`` and labels ``y`` in {0, 1}. Without two classes the score is the smoothed mean label."""
        share = (y.sum() + 0.5) / (len(y) + 1)
        base = float(np.log(share / (1 - share)))
        inner = 2**depth - 1
        features, thresholds = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
        leaves = np.zeros((n_trees, inner + 1))
        if len(np.unique(y)) < 2:
            return cls(base, features[:0], thresholds[:0], leaves[:0])
        edges = np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0)
        bins = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], 1)
        cells = bins + np.arange(x.shape[1]) * n_bins
        margin = np.full(len(y), base)
        for tree in range(n_trees):
            p = 1 / (1 + np.exp(-margin))
            slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                at = ((node - first)[:, None] * x.shape[1] * n_bins + cells).ravel()
                g, h = (np.bincount(at, np.repeat(v, x.shape[1]), width * x.shape[1] * n_bins)
                        .reshape(width, x.shape[1], n_bins).cumsum(2) for v in (slope, weight))
                rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
                gain = (g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge))[:, :, :-1]
                gain[(h < least_weight)[:, :, :-1] | (rest_h < least_weight)[:, :, :-1]] = -1
                best = gain.reshape(width, -1).argmax(1)
                feature, cut = np.divmod(best, n_bins - 1)
                split = gain.reshape(width, -1).max(1) > 0
                features[tree, first:first + width] = feature
                thresholds[tree, first:first + width] = np.where(split, edges[cut, feature], np.inf)
                node = _descend(node, x, features[tree], thresholds[tree])
            leaf = node - inner
            g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
            leaves[tree] = rate * g / (h + ridge)
            margin += leaves[tree][leaf]
        return cls(base, features, thresholds, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        margin = np.full(len(x), self.base)
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(features):
                node = _descend(node, x, features, thresholds)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))


def _descend(node: np.ndarray, x: np.ndarray, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 2 * node + 1 + (x[np.arange(len(x)), features[node]] > thresholds[node])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", where: Column | None = None,
                limit: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit to a bounded choice of the labelled documents (see ``labelled_texts``)."""
    rows = with_statistics(labelled_texts(docs, labels, label, limit, where), keep=("doc_id", "label")).select(
        "label", *(f"statistics.{name}" for name in RATIOS)).toPandas().to_numpy(float).reshape(-1, len(RATIOS) + 1)
    return BoostedTrees.fit(rows[:, 1:], rows[:, 0])


def score_quality(docs: DataFrame, model: BoostedTrees, result: str = "quality",
                  keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and a struct column with the ``score`` (0 to 1) of every whole text.

    Null and empty texts are scored like any other, from statistics that are all 0.
    """
    def work(texts: pa.Array) -> list[pa.Array]:
        found = text_statistics(texts)
        return [pa.array(model.score(np.stack([found[name] for name in RATIOS], 1)))]

    return map_texts(docs, work, SCORE, result, keep)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: the remainder of its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, by a model fitted to the labels of two thirds of the ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"), where=~held_out(3, 1))
    score = F.col("quality.score")
    return score_quality(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score"),
                                             (score >= 0.5).cast("int").alias("predicted"))
