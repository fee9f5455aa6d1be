"""Counts and ratios that describe how a text is written, whatever its language."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from coursepulse.llm.textarrays import (
    BYTE_CODES,
    distinct_spans,
    map_texts,
    mix,
    owner,
    prefix_hashes,
    runs,
    span_hashes,
    text_bytes,
    totals,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("log_words", "word_length", "symbol_rate", "dup_line_share", "repeat_share", "distinct_share", "upper_share",
          "digit_share", "mark_rate", "stop_rate", "line_words", "non_ascii_share")
STATISTICS = StructType([*(StructField(n, LongType()) for n in COUNTS), *(StructField(n, DoubleType()) for n in RATIOS)])

_byte = np.arange(256)
_among = lambda characters: np.isin(_byte, list(characters.encode()))
_SPACE = _among(" \t\n\v\f\r")
_SYMBOL = _among("#*$%&|<>")
_FIRST_BYTE = (_byte < 0x80) | (_byte >= 0xC0)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` and ``RATIOS`` of each text; a null or empty text has 0 throughout.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier line; ``n_repeat_words`` counts words in three-word windows that the text has
    twice or more, first occurrences included.
    """
    data, offsets = text_bytes(texts)
    in_word = ~_SPACE[data]
    bytes_hashed = prefix_hashes(BYTE_CODES[data])
    starts, ends = runs(in_word, offsets)
    codes, doc = _kinds(data, starts, ends, bytes_hashed), owner(starts, offsets)
    n_words = np.bincount(doc, minlength=len(texts))
    chars = totals(_FIRST_BYTE[data], offsets)

    line_starts, line_ends = runs(data != 10, offsets)
    line_words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    worded = line_words > 0
    line_doc = owner(line_starts[worded], offsets)
    n_lines = np.bincount(line_doc, minlength=len(texts))
    lines = _of_text(_kinds(data, line_starts[worded], line_ends[worded], bytes_hashed), line_doc)
    _, first = np.unique(lines, return_index=True)
    n_dup_lines = n_lines - np.bincount(line_doc[first], minlength=len(texts))
    _, first = np.unique(_of_text(codes, doc), return_index=True)
    n_distinct = np.bincount(doc[first], minlength=len(texts))

    share = lambda part, whole: part / np.maximum(whole, 1)
    word_chars = totals(_FIRST_BYTE[data] & in_word, offsets)
    n_symbols, n_repeat_words = totals(_SYMBOL[data], offsets), _repeated_words(codes, doc, len(texts))
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(n_words), "word_length": share(word_chars, n_words),
        "symbol_rate": share(n_symbols, n_words), "dup_line_share": share(n_dup_lines, n_lines),
        "repeat_share": share(n_repeat_words, n_words), "distinct_share": share(n_distinct, n_words),
        "upper_share": share(totals((data >= 65) & (data <= 90), offsets), chars),
        "digit_share": share(totals((data >= 48) & (data <= 57), offsets), chars),
        "mark_rate": share(totals(_among("!?")[data], offsets), n_words),
        "stop_rate": share(totals(_among(".,;:")[data], offsets), n_words),
        "line_words": share(n_words, n_lines), "non_ascii_share": share(totals(data >= 0xC0, offsets), chars),
    }


def _kinds(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """A random code for each span; equal spans have the same, and no others in the block do."""
    return mix(distinct_spans(data, starts, ends, span_hashes(prefixes, starts, ends))[1].astype(np.uint64) + np.uint64(1))


def _of_text(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that also tell the texts of a block apart."""
    return mix(codes + (doc.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


def _repeated_words(codes: np.ndarray, doc: np.ndarray, n_texts: int) -> np.ndarray:
    starts = np.arange(max(0, len(codes) - 2))
    starts = starts[doc[starts] == doc[starts + 2]]
    windows = _of_text(span_hashes(prefix_hashes(codes), starts, starts + 3), doc[starts])
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    again = starts[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(starts) else starts
    covered = np.zeros(len(codes), bool)
    for step in range(3):
        covered[again + step] = True
    return np.bincount(doc[covered], minlength=n_texts)


def with_statistics(docs: DataFrame, result: str = "statistics", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the statistics of each text as a struct column, all 0 for a null or empty text."""
    def work(texts: pa.Array) -> list[pa.Array]:
        found = text_statistics(texts)
        return [pa.array(found[f.name], pa.int64() if f.name in COUNTS else pa.float64()) for f in STATISTICS]

    return map_texts(docs, work, STATISTICS, result, keep)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, where: Column | None = None) -> DataFrame:
    """Columns ``doc_id``, ``text`` and ``label`` of at most ``limit`` labelled documents.

    The choice depends on hashes of the ids only, so it is the same at every run. Rows with a null
    label are left out; of contradictory labels for one id the largest counts. ``where`` is a
    condition on ``doc_id``. The chosen labels are few, so only they are sent to the documents' tasks.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label is not null")
    chosen = (known.where(F.lit(True) if where is None else where).orderBy(F.xxhash64("doc_id"), "doc_id", "label")
              .limit(limit).groupBy("doc_id").agg(F.max("label").alias("label")))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
