"""Texts as numpy arrays: the bytes, words and hashes of a block of documents at once.

The operators of this package read whole texts inside Spark tasks. ``map_texts`` hands them Arrow
batches in blocks of bounded size; the helpers here find words and hash spans of a block without a
Python loop over its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
#: A random 64-bit value for each byte, so that bytes close in value hash far apart.
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def map_texts(docs: DataFrame, work: Callable[[pa.Array], pa.StructArray | list[pa.Array]], fields: StructType,
              result: str, keep: Sequence[str] = ("doc_id",), text: str = "text",
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a struct column ``result`` that ``work`` makes from the text column.

    ``work`` gets the texts of a block of rows as an Arrow array and returns one array for each of
    ``fields``. A block holds about ``block_bytes`` of text, or one longer text, which bounds a
    task's memory. There is no shuffle, and a lost task is simply run again. All results sit in one
    struct, so they can't clash with columns that the documents already have.
    """
    kept = text in keep
    name = text if kept else "__text"
    source = docs.select(*keep, *([] if kept else [F.col(text).alias(name)]))
    schema = StructType([*docs.select(*keep).schema.fields, StructField(result, fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, name, block_bytes):
                made = work(block.column(name))
                made = pa.StructArray.from_arrays(made, names=fields.names)
                yield pa.RecordBatch.from_arrays([*(block.column(i) for i in range(len(keep))), made],
                                                 names=[*keep, result])

    return source.mapInArrow(run, schema)


def blocks(batch: pa.RecordBatch, text: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``block_bytes`` of text each, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (UTF-8) or binary values end to end, and where each begins (plus the end). A null has none."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, positions, data = column.buffers()
    offsets = np.frombuffer(positions, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true positions; a run never reaches from one text into the next."""
    before, after = np.zeros_like(mask), np.zeros_like(mask)
    before[1:], after[:-1] = mask[:-1], mask[1:]
    before[offsets[offsets < len(mask)]] = False
    after[offsets[offsets > 0] - 1] = False
    return np.flatnonzero(mask & ~before), np.flatnonzero(mask & ~after) + 1


def owner(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The index of the text that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each text."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[offsets])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order and their low bits are as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def mix_one(value: int) -> int:
    """``mix`` for a single number."""
    value %= 1 << 64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % (1 << 64)
    value = (value ^ value >> 27) * 0x94D049BB133111EB % (1 << 64)
    return value ^ value >> 31


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes, modulo 2**64, of all prefixes of a sequence of 64-bit codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_tables(len(codes))[0][:len(codes)], out=sums[1:])
    return sums


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans, from ``prefix_hashes``. Equal spans have equal hashes wherever they lie."""
    return mix((prefixes[ends] - prefixes[starts]) * shifts(len(prefixes))[starts])


def shifts(size: int) -> np.ndarray:
    """What the difference of two prefix hashes is multiplied with, by its start, to be comparable."""
    return _power_tables(size)[1]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base of the polynomials, and of its inverse; kept for the next block."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, 1 << 16)
        tables = []
        for factor in (_BASE, _INVERSE):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tuple(tables)
    return _powers


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def distinct_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One span of each kind of equal spans of ``values``, and for every span the number of its kind.

    ``codes`` holds a hash for each span. Spans with one hash are compared value by value, and those
    that differ become kinds of their own.
    """
    _, sample, kind = np.unique(codes, return_index=True, return_inverse=True)
    lengths = ends - starts
    like = sample[kind]
    odd = lengths != lengths[like]
    alike = np.flatnonzero(~odd & (like != np.arange(len(like))))
    size = lengths[alike]
    differ = values[ranges(starts[alike], size)] != values[ranges(starts[like[alike]], size)]
    if differ.any():
        odd[alike[np.searchsorted(np.cumsum(size), np.flatnonzero(differ), "right")]] = True
    if odd.any():
        own, added = {}, []
        for i in np.flatnonzero(odd).tolist():
            span = values[starts[i]:ends[i]].tobytes()
            if span not in own:
                own[span] = len(sample) + len(added)
                added.append(i)
            kind[i] = own[span]
        sample = np.concatenate((sample, np.array(added, sample.dtype)))
    return sample, kind
