"""Removal of passages that an earlier document already has, byte for byte.

Every 50-byte string (window) of a document that also starts in a document with a smaller id is removed.
A suffix array of the corpus would show them all but has a row for each byte. Here a window is looked
up by the smallest hash among its 18-byte sequences. Neighbouring windows mostly share it, so a text
falls into stretches of windows with one hash each, and equal windows always lie in stretches with equal
hashes. Then, in turn:

1. Stretches meet by hash. One that an earlier document has in full is to be removed: the last document
   before it that has the stretch sends a digest of the bytes, and it goes if its own have the same.
   Where documents have different stretches with one hash, a passage may begin or end, so these
   stretches stay open.
2. Only the bytes of open stretches are fetched. Their windows are sorted as suffixes, equal ones come
   to lie side by side, and the smallest id among them decides.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.suffixes import Suffixes
from coursepulse.llm.textarrays import BLOCK_BYTES, BYTE_CODES, blocks, mix, owner, prefix_hashes, ranges, span_hashes, text_bytes

WINDOW = 50
GRAM = 18
#: Text for each group of hashes that is compared in one task.
GROUP_BYTES = 8 << 20

#: Stretches with one hash are compared in one task, unless there are more different ones than this. A
#: string that so many documents have in different surroundings is compared window by window instead.
COMMON_STRETCHES = 100_000

#: A stretch: its document and the document's group, first window, number of windows, hash, and a hash of all its bytes.
_STRETCH = np.dtype([("doc", "i8"), ("group", "i4"), ("at", "i4"), ("windows", "i4"), ("gram", "u4"), ("whole", "u8")])
#: A marked range of a document. Key -1: the document ``to`` of the group ``into`` has the same at ``at``, to be
#: removed there; key -2: open, with a very common hash. Others are open, and share the key with what they are compared with.
_MARK = np.dtype([("doc", "i8"), ("start", "i4"), ("end", "i4"), ("key", "i8"), ("to", "i8"), ("into", "i4"), ("at", "i4")])
#: A range to be removed, if its bytes have this digest; 0: they have been compared.
_GONE = np.dtype([("doc", "i8"), ("start", "i4"), ("end", "i4"), ("digest", "V16")])
_COMPARED = bytes(16)
_PACKED = "part int, packed binary"
_SNIPPETS = "part int, group int, doc_id long, start int, end int, bytes binary, digest binary"
_CLEANED = "doc_id long, spans array<struct<start:int,end:int>>, kept binary"


def _packed_by(part: np.ndarray, rows: np.ndarray) -> pa.Table:
    """The rows of each part in one binary value: first bytes first, then the second ones and so on, which compresses well."""
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    planes = np.ascontiguousarray(rows[order]).view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.copy()
    packed = [planes[:, a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(rows)), strict=True)] if len(found) else []
    return pa.table({"part": pa.array(found, pa.int32()), "packed": pa.array(packed, pa.binary())})


def _unpacked(packed: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    values = [np.frombuffer(value.as_buffer(), np.uint8).reshape(kind.itemsize, -1) for value in packed]
    rows, done = np.empty(sum(value.shape[1] for value in values), kind), 0
    flat = rows.view(np.uint8).reshape(len(rows), kind.itemsize)
    for value in values:
        flat[done:done + value.shape[1]] = value.T
        done += value.shape[1]
    return rows


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, hash and whole hash of each stretch of the texts."""
    prefixes = prefix_hashes(BYTE_CODES[data])
    starts = np.arange(max(0, len(data) - GRAM + 1))
    least, width = span_hashes(prefixes, starts, starts + GRAM), 1
    reach = WINDOW - GRAM + 1
    while width < reach:
        step = min(width, reach - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    inside = np.ones(len(least), bool)
    for end in offsets[1:-1]:
        inside[max(0, end - WINDOW + 1):end] = False
    at = np.flatnonzero(inside)
    least = least[at]
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (np.diff(at) != 1))[:len(at)])
    windows = np.diff(np.append(first, len(at)))
    at = at[first]
    # The smallest of many hashes is small, so it is spread over the whole range again.
    return at, windows, mix(least[first]), span_hashes(prefixes, at, at + windows - 1 + WINDOW)


def _stretches_by_hash(docs: DataFrame, n_parts: int) -> DataFrame:
    """The stretches of all texts, those of a block of texts and a part of the hashes together in one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 2 * BLOCK_BYTES):
                data, offsets = text_bytes(block["text"])
                at, windows, gram, whole = stretches(data, offsets)
                text = owner(at, offsets)
                rows = np.empty(len(at), _STRETCH)
                rows["doc"], rows["group"] = block["doc_id"].to_numpy()[text], block["group"].to_numpy()[text]
                rows["at"], rows["windows"] = at - offsets[text], windows
                rows["gram"], rows["whole"] = gram & np.uint64(0xFFFFFFFF), whole
                part = ((gram >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int32)
                yield from _packed_by(part, rows).to_batches()

    return docs.mapInArrow(run, _PACKED)


def _compared(table: pa.Table, common_stretches: int) -> pa.Table:
    """The removed and the open stretches among those of one part of the hashes, by groups of documents."""
    part = table["part"][0].as_py()
    rows = _unpacked(table["packed"], _STRETCH)
    rows = rows[np.lexsort((rows["doc"], rows["whole"], rows["gram"]))]
    new = np.append(True, (rows["gram"][1:] != rows["gram"][:-1]) | (rows["whole"][1:] != rows["whole"][:-1]))
    same = np.flatnonzero(new)
    of_doc = np.flatnonzero(new | np.append(True, rows["doc"][1:] != rows["doc"][:-1]))
    before = np.repeat(of_doc, np.diff(np.append(of_doc, len(rows)))) - 1
    gram = np.flatnonzero(np.append(True, rows["gram"][1:] != rows["gram"][:-1]))
    sizes = np.diff(np.append(gram, len(rows)))
    earliest = np.repeat(rows["doc"][same], np.diff(np.append(same, len(rows))))
    shared = np.minimum.reduceat(rows["doc"], gram) < np.maximum.reduceat(rows["doc"], gram)
    variants = np.diff(np.append(np.searchsorted(same, gram), len(same)))
    removed = rows["doc"] > earliest
    still = np.flatnonzero(~removed & np.repeat(shared & (variants > 1), sizes))
    common = np.repeat(variants > common_stretches, sizes)[still]
    removed = np.flatnonzero(removed)
    held, gone = rows[np.concatenate((still, before[removed]))], rows[removed]
    marks = np.zeros(len(held), _MARK)
    marks["doc"], marks["start"], marks["end"] = held["doc"], held["at"], held["at"] + held["windows"] - 1 + WINDOW
    marks["key"] = -1
    marks["key"][:len(still)] = np.where(common, -2, np.int64(part) << np.int64(32) | rows["gram"][still])
    for name, of in (("to", "doc"), ("into", "group"), ("at", "at")):
        marks[name][len(still):] = gone[of]
    order = np.lexsort((marks["start"], marks["doc"]))
    return _packed_by(held["group"][order], marks[order])


def _placed(docs: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of marks in the bytes of all texts, and the marks; those of a repeated row count each time."""
    marks = marks[np.argsort(marks["doc"], kind="stable")]
    first, last = np.searchsorted(marks["doc"], docs), np.searchsorted(marks["doc"], docs, "right")
    marks = marks[ranges(first, last - first)]
    shift = np.repeat(offsets[:-1], last - first)
    return marks["start"] + shift, marks["end"] + shift, marks


def _digests(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    view = memoryview(np.ascontiguousarray(data))
    return [hashlib.blake2b(view[a:b], digest_size=16).digest() for a, b in zip(start.tolist(), end.tolist(), strict=True)]


def _sent(data: np.ndarray, start: np.ndarray, end: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, document, start, end and digest of what other documents have from these; neighbouring ranges are joined."""
    shift = start - marks["at"]
    order = np.lexsort((start, shift, marks["to"]))
    start, end, shift, marks = start[order], end[order], shift[order], marks[order]
    new = np.append(True, (start[1:] > end[:-1]) | (shift[1:] != shift[:-1]) | (marks["to"][1:] != marks["to"][:-1]))[:len(start)]
    start, end, shift, marks = start[new], end[np.append(new[1:], True)[:len(end)]], shift[new], marks[new]
    return marks["into"], marks["to"], start - shift, end - shift, _digests(data, start, end)


def _single_windows(data: np.ndarray, docs: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray,
                    key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The marks with very common stretches cut into their windows, which are keyed by their own bytes.

    Of equal windows in this group of documents only those of the smallest id stay open, so however
    common a window is, a group sends it once.
    """
    common = key == -2
    if not common.any():
        return start, end, key
    window = np.unique(ranges(start[common], (end - start)[common] - WINDOW + 1))
    code = span_hashes(prefix_hashes(BYTE_CODES[data]), window, window + WINDOW)
    doc = docs[owner(window, offsets)]
    order = np.lexsort((doc, code))
    window, code, doc = window[order], code[order], doc[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    earliest, as_first = (np.repeat(x[first], np.diff(np.append(first, len(doc)))) for x in (doc, window))
    later = np.flatnonzero(doc > earliest)
    for at in range(WINDOW):
        later = later[data[window[later] + at] == data[as_first[later] + at]]
    gone = np.zeros(len(doc), bool)
    gone[later] = True
    keys = np.where(gone, -1, (code >> np.uint64(1)).astype(np.int64))
    return (np.concatenate((start[~common], window)), np.concatenate((end[~common], window + WINDOW)),
            np.concatenate((key[~common], keys)))


def _snippets(texts: pa.Table, packed: pa.Table, n_parts: int) -> pa.Table:
    """The bytes of each open stretch of a group of documents, and the removed ranges, joined, without bytes."""
    data, offsets = text_bytes(texts["text"].combine_chunks())
    docs = texts["doc_id"].to_numpy()
    start, end, marks = _placed(docs, offsets, _unpacked(packed["packed"], _MARK))
    sent = marks["key"] == -1
    into, to, sent_start, sent_end, digests = _sent(data, start[sent], end[sent], marks[sent])
    start, end, key = _single_windows(data, docs, offsets, start[~sent], end[~sent], marks["key"][~sent])
    gone = key == -1
    a, b = joined(start[gone], end[gone], offsets)
    start, end, n_open = np.concatenate((start[~gone], a)), np.concatenate((end[~gone], b)), int((~gone).sum())
    text = owner(start, offsets)
    group = np.full(len(start), texts["group"][0].as_py() if len(texts) else 0)
    part = np.concatenate((key[~gone] % n_parts, group[n_open:], into))
    size = np.zeros(len(part), np.int64)
    size[:n_open] = (end - start)[:n_open]
    content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [
        None, pa.py_buffer(np.concatenate(([0], np.cumsum(size)))),
        pa.py_buffer(data[ranges(start[:n_open], size[:n_open])].tobytes())])
    return pa.table({"part": pa.array(part, pa.int32()), "group": pa.array(np.concatenate((group, into)), pa.int32()),
                     "doc_id": np.concatenate((docs[text], to)),
                     "start": pa.array(np.concatenate((start - offsets[text], sent_start)), pa.int32()),
                     "end": pa.array(np.concatenate((end - offsets[text], sent_end)), pa.int32()),
                     "bytes": content.cast(pa.binary()), "digest": pa.array([_COMPARED] * len(start) + digests, pa.binary())})


def joined(start: np.ndarray, end: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, those joined that overlap or touch within one text."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    text = owner(start, offsets)
    first = np.append(True, (start[1:] > end[:-1]) | (text[1:] != text[:-1]))[:len(start)]
    return start[first], end[np.append(first[1:], True)[:len(end)]]


def _sorted(table: pa.Table) -> pa.Table:
    """The ranges of open stretches whose windows an earlier document has; ranges without bytes pass."""
    doc, group, start, end = (table[name].to_numpy() for name in ("doc_id", "group", "start", "end"))
    data, offsets = text_bytes(table["bytes"].combine_chunks())
    given = np.diff(offsets) == 0
    windows = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    suffixes = Suffixes(data, ranges(offsets[:-1], windows), WINDOW)
    stretch = np.repeat(np.arange(len(doc)), windows)
    order = suffixes.order()
    first = np.flatnonzero(~suffixes.equal_to_last(order))
    ids = doc[stretch[order]]
    earliest = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(order)))) if len(first) else ids
    found = np.sort(order[ids > earliest])
    a, b = joined(suffixes.starts[found], suffixes.starts[found] + WINDOW, offsets)
    of = owner(a, offsets)
    marks = np.zeros(int(given.sum()) + len(of), _GONE)
    marks["doc"] = np.concatenate((doc[given], doc[of]))
    marks["digest"][:int(given.sum())] = np.frombuffer(b"".join(table["digest"].filter(pa.array(given)).to_pylist()), "V16")
    marks["start"] = np.concatenate((start[given], a - offsets[of] + start[of]))
    marks["end"] = np.concatenate((end[given], b - offsets[of] + start[of]))
    return _packed_by(np.concatenate((group[given], group[of])), marks)


def _cleaned(texts: pa.Table, packed: pa.Table) -> pa.Table:
    """Each text of a group of documents without its marked ranges, and these ranges, joined where they meet."""
    data, offsets = text_bytes(texts["text"].combine_chunks())
    start, end, marks = _placed(texts["doc_id"].to_numpy(), offsets, _unpacked(packed["packed"], _GONE))
    given = [digest.tobytes() for digest in marks["digest"]]
    right = np.array([digest == _COMPARED for digest in given], bool)
    claimed = np.flatnonzero(~right)
    right[claimed] = [given[i] == own for i, own in zip(claimed.tolist(), _digests(data, start[claimed], end[claimed]), strict=True)]
    start, end = start[right], end[right]
    start, end = joined(start, end, offsets)
    text = owner(start, offsets)
    keep = np.ones(len(data), bool)
    keep[ranges(start, end - start)] = False
    kept = np.concatenate(([0], np.cumsum(keep)))[offsets].astype(np.int64)
    content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(kept), pa.py_buffer(data[keep].tobytes())])
    spans = pa.StructArray.from_arrays([pa.array(x - offsets[text], pa.int32()) for x in (start, end)], names=["start", "end"])
    lists = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    return pa.table({"doc_id": texts["doc_id"], "spans": pa.ListArray.from_arrays(lists, spans), "kept": content.cast(pa.binary())})


def without_repeats(docs: DataFrame, group_bytes: int = GROUP_BYTES, common_stretches: int = COMMON_STRETCHES) -> DataFrame:
    """``doc_id``, ``spans`` and ``kept`` for each row of ``docs``.

    ``spans`` are the byte ranges (end exclusive) covered by 50-byte strings of documents with smaller
    ids; they are in order and neither overlap nor touch. ``kept`` holds the other bytes; as ranges may
    cut a character, it is binary. ``doc_id`` names a document: repeated rows are one document. Rows
    without an id take no part, and a null text is empty.

    Documents are dealt into groups of about ``group_bytes`` of text by their ids, and hashes into as
    many parts. One shuffle of the texts serves both steps that need them.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(1, math.ceil(size / group_bytes))
    known = F.col("doc_id").isNotNull()
    texts = docs.where(known).withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)).cast("int"))
    by_group = lambda marks: texts.groupBy("group").cogroup(marks.withColumnRenamed("part", "group").groupBy("group"))
    marks = _stretches_by_hash(texts, n_parts).groupBy("part").applyInArrow(
        lambda table: _compared(table, common_stretches), _PACKED)
    snippets = by_group(marks).applyInArrow(lambda texts, marks: _snippets(texts, marks, n_parts), _SNIPPETS)
    removed = snippets.groupBy("part").applyInArrow(_sorted, _PACKED)
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return by_group(removed).applyInArrow(_cleaned, _CLEANED).unionByName(docs.where(~known).select(
        "doc_id", nothing.alias("spans"), F.coalesce("text", F.lit("")).cast("binary").alias("kept")))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a checksum of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
