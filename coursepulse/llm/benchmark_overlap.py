"""Benchmark decontamination: find the passages that training texts share with test items.

Winnowing: of the hashes of all ``gram``-word sequences in a stretch of ``window`` words, the smallest
is the stretch's fingerprint. Neighbouring stretches mostly agree on it, so few hashes of a document
have to be looked up, yet any ``window`` words that a document shares with an item share a
fingerprint. Each hit is then extended to the full windows around it, which are compared in turn.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from coursepulse.llm.textarrays import map_texts, owner, runs, span_hashes
from coursepulse.llm.words import Words

WINDOW = 10
GRAM = 5
#: Test items are searched in blocks of about this much text, which bounds what a task holds.
ITEM_BLOCK_BYTES = 16 << 20

OVERLAP = (StructType()
           .add("n_words", LongType())
           .add("hit_spans", ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType())))
           .add("items", ArrayType(StringType())))


def find_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM,
                 result: str = "overlap", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """What each document shares with the test items (``item_id``, ``text``), as a struct column ``result``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, compared without regard to
    the case of A-Z. ``hit_spans`` are the ranges of word positions (end exclusive) covered by any
    ``window`` consecutive words of an item; an item of fewer words counts as a whole. ``items`` are
    the distinct ids of the items found, as strings in order. Rows of ``items`` with the same id are
    one item; a row without an id marks words but is not listed. Null and empty texts have no words
    and no hits. Every row of ``docs`` gives one row. The items are taken in blocks
    of bounded size, one pass inside the same tasks for each, so neither side is shuffled.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / ITEM_BLOCK_BYTES))
    block = F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    parts = []
    for number in range(n_blocks):
        index = _Index.of(items.where(block == number).collect(), window, gram)
        parts.append(f"{result}_{number}")
        docs = map_texts(docs, index.search, OVERLAP, parts[-1],
                         keep=[*keep, *parts[:-1], *(["text"] if number + 1 < n_blocks and "text" not in keep else [])])
    if n_blocks == 1:
        return docs.withColumnRenamed(parts[0], result)
    return docs.select(*keep, _merged(parts).alias(result))


def _merged(parts: list[str]) -> Column:
    """The findings of several blocks of items as one: spans that overlap or touch are joined."""
    spans = F.array_sort(F.flatten(F.array(*(F.col(p).hit_spans for p in parts))))
    empty = F.slice(spans, 1, 0)

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end >= span.start),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    items = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(p)["items"] for p in parts)))))
    return F.struct(F.col(parts[0]).n_words.alias("n_words"), F.aggregate(spans, empty, add).alias("hit_spans"),
                    items.alias("items"))


@dataclass
class _Index:
    """Sorted hashes of the test items: fingerprint grams, and for each length of window its items."""

    window: int
    gram: int
    grams: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]
    names: np.ndarray

    @classmethod
    def of(cls, rows: list, window: int, gram: int) -> _Index:
        words = Words.of(pa.array([r.text for r in rows], pa.string()))
        lengths, found = np.diff(words.offsets), {}
        for length in np.unique(np.minimum(lengths[lengths > 0], window)).tolist():
            starts, hashes = words.grams(length)
            item = owner(starts, words.offsets)
            right = (lengths[item] == length) | (length == window)
            order = np.argsort(hashes[right])
            found[length] = (hashes[right][order], item[right][order])
        return cls(window, gram, np.unique(words.grams(gram)[1]), found,
                   np.array([r.item_id for r in rows], object))

    def search(self, texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        change = np.zeros(len(words.codes) + 1, np.int64)
        pairs = []
        for length, (hashes, item) in self.windows.items():
            if length == self.window:
                starts = self._extended(words)
                codes = span_hashes(words.prefixes, starts, starts + length)
            else:
                starts, codes = words.grams(length)
            first, last = np.searchsorted(hashes, codes), np.searchsorted(hashes, codes, "right")
            starts, first, count = (x[last > first] for x in (starts, first, last - first))
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
            each = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            pairs.append(np.stack([np.repeat(owner(starts, words.offsets), count), item[each]], 1))
        starts, ends = runs(np.cumsum(change[:-1]) > 0, words.offsets)
        text = owner(starts, words.offsets)
        spans = pa.StructArray.from_arrays(
            [pa.array(x - words.offsets[text], pa.int32()) for x in (starts, ends)], names=["start", "end"])
        names: dict[int, set[str]] = {}
        for doc, item in np.unique(np.concatenate(pairs), axis=0).tolist() if pairs else ():
            if self.names[item] is not None:
                names.setdefault(doc, set()).add(self.names[item])
        return [pa.array(np.diff(words.offsets), pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), spans),
                pa.array([sorted(names.get(i, ())) for i in range(len(texts))], pa.list_(pa.string()))]

    def _extended(self, words: Words) -> np.ndarray:
        """Starts of the full windows around every fingerprint that an item also has."""
        starts, hashes = words.grams(self.gram)
        at = np.full(len(words.codes), np.iinfo(np.uint64).max, np.uint64)
        at[starts] = hashes
        whole, _ = words.grams(self.window)
        if not len(whole) or not len(self.grams):
            return whole[:0]
        reach = self.window - self.gram + 1
        lowest = at[whole]
        for step in range(1, reach):
            lowest = np.minimum(lowest, at[whole + step])
        fresh = np.concatenate(([True], (lowest[1:] != lowest[:-1]) | (np.diff(whole) != 1)))
        marks = lowest[fresh]
        near = np.minimum(np.searchsorted(self.grams, marks), len(self.grams) - 1)
        return whole[(self.grams[near] == marks)[np.cumsum(fresh) - 1]]


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in ten consecutive words of a benchmark item, and the items found."""
    found = find_overlap(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    o = F.col("overlap")
    n_hit = F.aggregate(o.hit_spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", o.n_words.alias("n_words"), n_hit.alias("n_hit"),
                        F.size(o["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(o["items"], ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
