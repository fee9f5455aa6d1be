"""Hard negatives for contrastive training: for each anchor and positive, the closest vectors of other labels
that are still clearly less alike than the positive.

Two searches run over all vectors: one for each anchor's best rows of its own label, one for the best rows
of other labels within each positive's window of scores. Both are joins above a threshold that is lowered
until the windows are full (``NormIndex``). Anchors and rows meet in blocks of bounded size, each pair of
blocks in a task of its own, and of every task only the best few rows per window are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.textarrays import ranges
from coursepulse.llm.vectors import is_complete, matrix, on_grid

#: Anchors and rows that meet in one task.
ANCHOR_BLOCK, ROW_BLOCK = 1 << 15, 1 << 16
#: Scores kept at a time within a task.
PAIRS = 1 << 21
#: Coordinates in one step of the index, and the share of a threshold that the steps left out may still add.
STEP, LEFT_OUT = 8, 0.5
#: Thresholds as shares of a window's highest score, tried one after another. The last reaches its lowest.
LEVELS = (0.8, 0.65, 0.5, 0.25, 0.0)


@dataclass
class Windows:
    """Ranges of scores to fill: each belongs to a query and takes the ``size`` best vectors in its range."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: int


class NormIndex:
    """An index of vectors for all inner products above a threshold.

    Coordinates are taken in steps, those with the most weight first. The list of a step names only the
    vectors whose remaining coordinates could still add more than a share of the threshold, by the norms of
    what remains. As vectors are ordered by norm, a list is a leading part of them. Lower thresholds
    make the lists longer; sums made so far stay.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.coordinates = np.argsort(-(vectors**2).sum(0), kind="stable")
        order = np.argsort(-(vectors**2).sum(1), kind="stable")
        self.order, self.ids = order, ids[order]
        self.vectors = vectors[order][:, self.coordinates]
        self.rest = remaining_norms(self.vectors)

    def fill(self, queries: np.ndarray, windows: Windows,
             wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Window, vector and score of the best vectors in each window, equal scores by id.

        ``wanted`` says for pairs of a query and a vector (their positions) whether they count. Scores below
        zero are never looked for.
        """
        if not len(self.ids):
            return
        queries = queries[:, self.coordinates]
        rest = remaining_norms(queries)
        sums = np.zeros((len(queries), len(self.ids)))
        listed = np.zeros(rest.shape[1] - 1, np.int64)
        lows, highs = windows.low, np.minimum(windows.high, rest[windows.query, 0] * self.rest[0, 0])
        open_ = np.flatnonzero(lows <= highs)
        for share in LEVELS:
            query, low, high = windows.query[open_], lows[open_], highs[open_]
            threshold = np.full(len(queries), np.inf)
            np.minimum.at(threshold, query, np.maximum(low, high * share))
            steps = self._extend(queries, rest, threshold, sums, listed)
            # What is left out adds at most this share of a threshold, so that lower sums can't reach it.
            q, v = np.nonzero(sums >= ((1 - LEFT_OUT) * threshold)[:, None])
            near = (sums[q, v] + rest[q, steps[v]] * self.rest[v, steps[v]] >= threshold[q]) & wanted(q, self.order[v])
            q, v = q[near], v[near]
            score = self._products(queries, q, v)
            near = np.flatnonzero(score >= threshold[q])
            near = near[np.lexsort((self.ids[v[near]], -score[near], q[near]))]
            q, v, score = q[near], v[near], score[near]
            first, last = np.searchsorted(q, query), np.searchsorted(q, query, "right")
            at, window = ranges(first, last - first), np.repeat(np.arange(len(open_)), last - first)
            inside = (score[at] <= high[window]) & (score[at] >= low[window])
            at, window = at[inside], window[inside]
            taken = np.arange(len(window)) - np.searchsorted(window, window) < windows.size
            at, window = at[taken], window[taken]
            full = (np.bincount(window, minlength=len(open_)) == windows.size) | (threshold[query] <= low)
            final = full[window]
            yield open_[window[final]], self.order[v[at[final]]], score[at[final]]
            open_ = open_[~full]
            if not len(open_):
                return

    def _extend(self, queries: np.ndarray, rest: np.ndarray, threshold: np.ndarray, sums: np.ndarray, listed: np.ndarray) -> np.ndarray:
        """Lengthen the lists to suit ``threshold`` and add the new products to ``sums``. Returns in how many lists each vector is."""
        reach = (rest / np.maximum(threshold, 1e-9)[:, None]).max(0)
        for step in range(len(listed)):
            needed = np.flatnonzero(self.rest[:, step] * reach[step] > LEFT_OUT)
            if len(needed) and needed[-1] >= listed[step]:
                added, part = slice(listed[step], needed[-1] + 1), slice(step * STEP, (step + 1) * STEP)
                sums[:, added] += queries[:, part] @ self.vectors[added, part].T
                listed[step] = added.stop
        return np.searchsorted(-listed, -np.arange(len(self.ids)), "left")

    def _products(self, queries: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Whole inner products of pairs, some at a time."""
        size = PAIRS // 64
        return np.concatenate([np.zeros(0), *((queries[q[i:i + size]] * self.vectors[v[i:i + size]]).sum(1) for i in range(0, len(q), size))])


def remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector without its first 0, 1, 2... steps of coordinates, rounded up."""
    steps = range(0, vectors.shape[1], STEP)
    squares = np.array([*((vectors[:, at:at + STEP] ** 2).sum(1) for at in steps), np.zeros(len(vectors))])
    return np.sqrt(np.cumsum(squares[::-1], 0)[::-1]).T * (1 + 1e-12)


def best_in_block(anchors: pa.Table, rows: pa.Table, size: int, same_label: bool) -> pa.Table:
    """The best rows of a block for each window of a block of anchors, from the anchor's own label or from the others."""
    width = max([0, *(table["x"].combine_chunks().value_lengths().to_numpy().max() for table in (anchors, rows) if table.num_rows)])
    x, y = (matrix(table["x"].combine_chunks(), width).astype(float) for table in (anchors, rows))
    anchor_id, anchor_label, ids, labels = (table[name].to_numpy() for table, name in (
        (anchors, "anchor_id"), (anchors, "label"), (rows, "id"), (rows, "label")))
    ids, once = np.unique(ids, return_index=True)
    labels, y = labels[once], y[once]
    lists = anchors["windows"].combine_chunks()
    owner, flat = np.repeat(np.arange(len(x)), lists.value_lengths().to_numpy()), lists.flatten()
    low, high, positive = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("low", "high", "positive_id"))
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
    for label in np.unique(anchor_label) if same_label else [None]:
        mine = np.flatnonzero(anchor_label == label) if same_label else np.arange(len(x))
        theirs = np.flatnonzero(labels == label) if same_label else np.arange(len(y))
        index = NormIndex(ids[theirs], y[theirs])
        at_once = max(1, PAIRS // max(1, len(theirs)))
        for start in range(0, len(mine), at_once):
            some = mine[start:start + at_once]
            asked = np.flatnonzero((owner >= some[0]) & (owner <= some[-1]) & np.isin(owner, some))
            windows = Windows(np.searchsorted(some, owner[asked]), low[asked].astype(float), high[asked].astype(float), size)
            other = lambda q, v: (ids[theirs[v]] != anchor_id[some[q]]) & (same_label | (labels[theirs[v]] != anchor_label[some[q]]))
            for window, row, score in index.fill(x[some], windows, other):
                window = asked[window]
                found.append((anchor_id[owner[window]], positive[window], ids[theirs[row]], score))
    anchor, positive, row, score = (np.concatenate(part) for part in zip(*found, strict=True))
    return pa.table({"anchor_id": anchor, "positive_id": positive, "id": row, "score": score.astype(np.int64)})


def best_rows(anchors: DataFrame, rows: DataFrame, size: int, same_label: bool, blocks: tuple[int, int]) -> DataFrame:
    """The ``size`` best rows for each window of each anchor, ranked by score and then by id.

    Each block of anchors meets each block of rows in one task.
    """
    anchor_blocks, row_blocks = blocks
    block = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    anchors = anchors.withColumns({"a": block("anchor_id", anchor_blocks), "r": every(row_blocks)})
    rows = rows.withColumn("r", block("id", row_blocks)).withColumn("a", every(anchor_blocks))
    near = anchors.groupBy("a", "r").cogroup(rows.groupBy("a", "r")).applyInArrow(
        lambda left, right: best_in_block(left, right, size, same_label), "anchor_id long, positive_id long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds.

    A score is the inner product of two vectors on a grid (``coursepulse.llm.vectors``). Positives are the
    anchor's ``positives`` best other rows of its label. For each of them the ``negatives`` best rows of
    other labels follow whose score is from ``least`` to ``most`` percent of the positive's. Equal scores go by id.

    Rows with a null label or a vector that isn't complete take no part. Rows that repeat an id count once. A positive
    with a score below zero has no negatives. Scores are exact below 2**53.
    """
    rows = rows.where(F.col(label).isNotNull() & is_complete(F.col(vector)))
    anchors = rows.where(is_anchor)
    columns = F.col(label).cast("long").alias("label"), on_grid(F.col(vector)).alias("x")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    blocks = (max(1, -(-n_anchors // ANCHOR_BLOCK)), max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROW_BLOCK)))
    anchors = anchors.select(F.col(id).cast("long").alias("anchor_id"), *columns).dropDuplicates(["anchor_id"])
    rows = rows.select(F.col(id).cast("long").alias("id"), *columns)

    window = lambda positive, low, high: F.struct(positive.cast("long").alias("positive_id"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anything = F.array(window(F.lit(-1), F.lit(0), F.lit(1 << 62)))
    best = best_rows(anchors.withColumn("windows", anything), rows, positives, True, blocks)
    score = F.col("score")
    ranges_ = best.groupBy("anchor_id").agg(F.collect_list(window(F.col("id"), F.ceil(score * least / 100), F.floor(score * most / 100))).alias("windows"))
    found = best_rows(anchors.join(ranges_, "anchor_id"), rows, negatives, False, blocks)
    pairs = best.select("anchor_id", F.col("id").alias("positive_id"), score.alias("positive_score"))
    return found.join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", score.alias("negative_score"))
