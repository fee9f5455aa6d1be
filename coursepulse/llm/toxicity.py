"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Most toxic documents carry no label, so unlabelled text is no set of clean examples. The risk of a
classifier on clean text is estimated instead as its risk on unlabelled text less the share that toxic
text has in it. That difference can't truly be negative; where a flexible model drives it below 0, a
training step goes back up, which keeps the model from learning the examples by heart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from coursepulse.llm.quality_classifier import SCORE, held_out
from coursepulse.llm.text_statistics import labelled_texts
from coursepulse.llm.textarrays import BLOCK_BYTES, BYTE_CODES, blocks, map_texts, mix, owner, prefix_hashes, runs, span_hashes, text_bytes
from coursepulse.llm.words import IN_WORD, LOWER

#: At most so many toxic examples are used to fit, and so many unlabelled documents in the steps of training.
#: How common words are is counted over all documents.
TOXIC_ROWS = 4_000
UNLABELLED_ROWS = 8_000
#: Words also count by their beginnings of these lengths, which inflected forms share.
STEMS = (4, 5, 6, 7, 8)
FEATURE_BITS = 22
FEATURES = StructType().add("features", ArrayType(IntegerType()))


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of each text, each once, end to end, and where each text's begin."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = runs(IN_WORD[data], offsets)
    prefixes, doc = prefix_hashes(BYTE_CODES[data]), owner(starts, offsets)
    found = [(doc, span_hashes(prefixes, starts, ends))]
    for length in STEMS:
        long = ends - starts >= length
        found.append((doc[long], mix(span_hashes(prefixes, starts[long], starts[long] + length) + np.uint64(length))))
    doc, codes = (np.concatenate(x) for x in zip(*found, strict=True))
    both = np.unique((doc.astype(np.uint64) << np.uint64(FEATURE_BITS)) | (codes >> np.uint64(64 - FEATURE_BITS)))
    doc = (both >> np.uint64(FEATURE_BITS)).astype(np.int64)
    return (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(doc, np.arange(len(texts) + 1))


@dataclass
class WordModel:
    """A logistic model: a weight for each of the chosen features, which are in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if not len(self.features):
            return np.full(len(offsets) - 1, self.bias)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        values = np.where(self.features[at] == features, self.weights[at], 0.0)
        return self.bias + np.diff(np.concatenate(([0.0], np.cumsum(values)))[offsets])

    @classmethod
    def fit(cls, toxic: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray],
            common: tuple[np.ndarray, int], prior: float,
            n_features: int = 2_000, evidence: float = 4.0, steps: int = 300, rate: float = 0.1,
            ridge: float = 1e-4) -> WordModel:
        """Minimise the non-negative risk for a share ``prior`` of toxic text among the unlabelled.

        ``common`` says how many of how many documents have each feature.

        Only the ``n_features`` features whose document frequencies differ most between the two sets
        get weights, and of those only the ones that differ by ``evidence`` standard errors, so that
        a few examples can't be told apart by their rare words. Without toxic examples every text
        gets the score ``prior``.
        """
        prior = float(np.clip(prior, 1e-3, 0.999))
        sizes = [len(offsets) - 1 for _, offsets in (toxic, unlabelled)]
        bias = float(np.log(prior / (1 - prior)))
        if not min(sizes):
            return cls(np.zeros(0, np.int32), np.zeros(0), bias)
        p, u, n_all = np.bincount(toxic[0], minlength=1 << FEATURE_BITS) / sizes[0], common[0] / common[1], common[1]
        spread = np.sqrt(np.maximum(p * (1 - p), 1 / sizes[0]) / sizes[0] + np.maximum(u * (1 - u), 1 / n_all) / n_all)
        differs = np.abs(p - u) / spread
        chosen = np.argsort(-differs, kind="stable")[:n_features]
        chosen = np.sort(chosen[differs[chosen] >= evidence]).astype(np.int32)
        if not len(chosen):
            return cls(chosen, np.zeros(0), bias)
        # Every feature bounds the share of toxic text: unlabelled text has it at least that share times as
        # often as toxic text does. This matters where toxic documents are labelled more often than others.
        telling = np.argsort(-np.where(p > u, differs, 0), kind="stable")[:20]
        bound = ((u + 2 * np.sqrt(u / n_all)) / np.maximum(p, 1e-9))[telling].min()
        prior = float(np.clip(min(prior, bound), 1e-3, 0.999))

        def rows(features: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(chosen, features), len(chosen) - 1)
            right = chosen[at] == features
            return owner(np.flatnonzero(right), offsets), at[right]

        sets = [(*rows(*x), n) for x, n in zip((toxic, unlabelled), sizes, strict=True)]
        weights, pace, mean = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
        weights[-1] = bias

        def risk(side: int, sign: int) -> tuple[float, np.ndarray]:
            """Mean logistic loss of one set if all of it had the label ``sign``, and its gradient."""
            doc, at, n = sets[side]
            margin = sign * (np.bincount(doc, weights[at], n) + weights[-1])
            slope = -sign / (1 + np.exp(np.minimum(margin, 500))) / n
            return np.logaddexp(0, -margin).mean(), np.append(np.bincount(at, slope[doc], len(chosen)), slope.sum())

        for step in range(1, steps + 1):
            (_, up), (toxic_clean, down), (all_clean, rest) = risk(0, 1), risk(0, -1), risk(1, -1)
            clean = rest - prior * down
            slope = prior * up + clean if all_clean - prior * toxic_clean >= 0 else -clean
            slope[:-1] += ridge * weights[:-1]
            mean = 0.9 * mean + 0.1 * slope
            pace = 0.99 * pace + 0.01 * slope**2
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(pace / (1 - 0.99**step)) + 1e-8)
        return cls(chosen, weights[:-1], float(weights[-1]))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How many documents have each feature, and how many documents there are.

    A task counts all of its documents before it passes anything on. There are 2 ** ``FEATURE_BITS`` features at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n_docs = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                np.add.at(found, word_features(block.column("text"))[0], 1)
                n_docs += block.num_rows
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(there, -1)), pa.array(np.append(found[there], n_docs))], names=["feature", "n"])

    counts = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    feature, n = (counts.column(name).to_numpy() for name in ("feature", "n"))
    total = np.zeros(1 << FEATURE_BITS, np.int64)
    total[feature[feature >= 0]] = n[feature >= 0]
    return total, int(n[feature < 0].sum())


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", where: Column | None = None) -> WordModel:
    """Fit to documents labelled 1 and to unlabelled text: word counts of all documents, and a bounded choice of them to train on.

    The share of toxic text is at most that among the labelled rows. ``where`` is a condition on ``doc_id``
    for every label that is used.
    """
    labels = labels.where(F.lit(True) if where is None else where)
    prior = labels.agg(F.avg(label)).first()[0] or 0.0

    def features(rows: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
        made = map_texts(labelled_texts(docs, rows, label, limit), _feature_lists, FEATURES, "words", keep=())
        lists = made.select("words.features").toArrow().column(0).combine_chunks()
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))).astype(np.int64)

    return WordModel.fit(features(labels.where(F.col(label) == 1), TOXIC_ROWS),
                         features(docs.select("doc_id", F.lit(0).alias(label)), UNLABELLED_ROWS), document_frequencies(docs), prior)


def _feature_lists(texts: pa.Array) -> list[pa.Array]:
    features, offsets = word_features(texts)
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(features))]


def score_toxicity(docs: DataFrame, model: WordModel, result: str = "toxicity",
                   keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and a struct column with the ``score`` (0 to 1) of every whole text.

    Null and empty texts have no words and get the score of the model's bias.
    """
    return map_texts(docs, lambda texts: [pa.array(1 / (1 + np.exp(-model.margins(*word_features(texts)))))], SCORE,
                     result, keep)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, by a model fitted to the toxic examples of four fifths of the ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"), where=~held_out(5, 0))
    score = F.col("toxicity.score")
    return score_toxicity(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), score.alias("score"),
                                              (score >= 0.5).cast("int").alias("predicted"))
