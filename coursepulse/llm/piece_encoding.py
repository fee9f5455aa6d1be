"""SentencePiece encoding with seeded merge-dropout, and decoding.

Encoding merges neighbouring pieces, the best-scored merge of a chunk first. With dropout each candidate
merge is skipped when a hash of the seed, the text, the chunk's place in it and the two pieces' borders
is small, so every occurrence of a word is spelled anew, and the same seed always gives the same
spellings. Occurrences in which no merge is skipped share their pieces. Whatever is skipped, the pieces
still spell the text.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from coursepulse.llm.pieces import Chunks, Vocabulary, utf8_of
from coursepulse.llm.textarrays import map_texts, mix, mix_one, ranges, text_bytes

DROPOUT = 0.1
SEED = 1
BLOCK_BYTES = 2 << 20
ENCODED = StructType().add("pieces", ArrayType(IntegerType())).add("lossless", BooleanType())


@dataclass
class Encoder:
    """A vocabulary's merges as sorted pairs of piece ids, each with the merged piece."""

    vocabulary: Vocabulary
    dropout: float = DROPOUT
    seed: int = SEED

    def __post_init__(self) -> None:
        texts = self.vocabulary.texts
        ids = {text: i for i, text in enumerate(texts) if text}
        pairs = sorted((ids[text[:cut]] << 32 | ids[text[cut:]], i) for text, i in ids.items()
                       for cut in range(1, len(text)) if text[:cut] in ids and text[cut:] in ids)
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        order = np.unique(-self.vocabulary.scores, return_inverse=True)[1]
        self.rank = order.astype(np.int64)
        # A merge made by merging normally ranks behind its parts, so equal merges of a chunk can be made
        # at once. Parts for which that doesn't hold (runs of spaces, all of one rank) go one by one.
        length = np.array([len(text or "") for text in texts])
        self.single = np.zeros(order.max() + 1, bool)
        for part in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            self.single[self.rank[part[(length[part] > 1) & (self.rank[self.merged] <= self.rank[part])]]] = True
        spelled = [text.replace("▁", " ").encode() if text else b"" for text in texts]
        for byte, i in enumerate(self.vocabulary.byte_ids.tolist()):
            spelled[i] = bytes([byte])
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.array([len(s) for s in spelled])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The piece ids of each text; a null or empty text has none."""
        chunks = Chunks.of(texts, self.vocabulary.char_ids)
        short, sample, which = chunks.short()
        keys = self._occurrences(chunks) if self.dropout else None
        pieces, starts, word, span = self._merge(chunks, sample)
        lengths, starts = np.diff(starts), starts[:-1]
        if self.dropout and len(word):
            own_keys = keys[short]
            order = np.argsort(word, kind="stable")
            merges = np.bincount(word, minlength=len(sample))
            first = np.cumsum(merges) - merges
            each = order[ranges(first[which], merges[which])]
            at = np.repeat(np.arange(len(which)), merges[which])
            varied = np.zeros(len(which), bool)
            varied[at[self._skipped(own_keys[at], span[each])]] = True
            varied = np.flatnonzero(varied)
            own, own_starts, _, _ = self._merge(chunks, short[varied], own_keys[varied])
            which[varied] = len(sample) + np.arange(len(varied))
            starts = np.concatenate((starts, own_starts[:-1] + len(pieces)))
            lengths, pieces = np.concatenate((lengths, np.diff(own_starts))), np.concatenate((pieces, own))
        begins, sizes = np.zeros(len(chunks.starts), np.int64), np.zeros(len(chunks.starts), np.int64)
        begins[short], sizes[short] = starts[which], lengths[which]
        parts = [pieces]
        for i in chunks.long():
            parts.append(self._merge_long(chunks.points[chunks.starts[i]:chunks.ends[i]], None if keys is None else int(keys[i])))
            begins[i], sizes[i] = sum(map(len, parts[:-1])), len(parts[-1])
        ids = np.concatenate(parts)[ranges(begins, sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return pa.ListArray.from_arrays(pa.array(ends[chunks.text_chunks], pa.int32()), pa.array(ids, pa.int32()))

    def _occurrences(self, chunks: Chunks) -> np.ndarray:
        """A hash for each chunk of the seed, its text and its place there."""
        n_chunks = np.diff(chunks.text_chunks)
        within = (np.arange(len(chunks.codes)) - np.repeat(chunks.text_chunks[:-1], n_chunks)).astype(np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(chunks.codes + within))))
        of_text = mix(np.diff(sums[chunks.text_chunks]) + np.uint64(self.seed))
        return mix(np.repeat(of_text, n_chunks) + within)

    def _skipped(self, keys: np.ndarray, spans: np.ndarray) -> np.ndarray:
        return mix(keys + spans) < np.uint64(self._least_kept)

    @property
    def _least_kept(self) -> int:
        return min(int(self.dropout * 2**64), 2**64 - 1)

    def _merge(self, chunks: Chunks, sample: np.ndarray, keys: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """The pieces of the chunks ``sample``, end to end, and where each chunk's begin.

        Merges are skipped only if there are ``keys``. Without them, the merges made follow: the index of
        the chunk and the borders of the two pieces. Skipping others than these changes nothing.
        """
        size = (chunks.ends - chunks.starts)[sample]
        at = ranges(chunks.starts[sample], size)
        chunk = np.repeat(np.arange(len(sample)), size)
        points, known = chunks.points[at], chunks.known[at]
        ids = np.where(known, self.vocabulary.char_ids[np.where(known, points, 0)], -1).astype(np.int64)
        begin = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
        end = begin + 1
        done_chunk, done_begin, done_ids = [], [], []
        borders = lambda i: (begin[i] << 40 | end[i] << 20 | end[i + 1]).astype(np.uint64)
        made_chunk, made_span = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        merged, changed = np.full(len(ids), -1), np.ones(len(ids), bool)
        while len(ids):
            head = np.append(True, chunk[1:] != chunk[:-1])
            # Only next to a new piece are there new candidates.
            changed[:-1] |= changed[1:]
            merged[changed] = -1
            try_ = np.flatnonzero(changed[:-1] & ~head[1:])
            pair = ids[try_] << 32 | ids[try_ + 1]
            near = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            found = self.pairs[near] == pair
            try_, near = try_[found], near[found]
            if keys is not None:
                taken = ~self._skipped(keys[chunk[try_]], borders(try_))
                try_, near = try_[taken], near[taken]
            merged[try_] = self.merged[near]
            first = np.flatnonzero(head)
            size = np.diff(np.append(first, len(ids)))
            rank = np.where(merged >= 0, self.rank[merged], len(self.single))
            best = np.minimum.reduceat(rank, first)
            live = best < len(self.single)
            left = np.flatnonzero((rank == np.repeat(best, size)) & (merged >= 0))
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(left) != 1), np.arange(len(left)), 0)) if len(left) else left
            left = left[(np.arange(len(left)) - run) % 2 == 0]
            left = left[~self.single[rank[left]] | np.append(True, np.diff(chunk[left]) != 0)[:len(left)]]
            if keys is None and self.dropout:
                made_chunk.append(chunk[left])
                made_span.append(borders(left))
            ids[left], end[left] = merged[left], end[left + 1]
            stay, changed = np.ones(len(ids), bool), np.zeros(len(ids), bool)
            stay[left + 1], changed[left] = False, True
            active = np.repeat(live, size)
            for kept, values in zip((done_chunk, done_begin, done_ids), (chunk, begin, ids), strict=True):
                kept.append(values[~active])
            stay = np.flatnonzero(stay & active)
            chunk, begin, end, ids, merged, changed = (x[stay] for x in (chunk, begin, end, ids, merged, changed))
        made = np.concatenate(made_chunk), np.concatenate(made_span)
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(1, np.int64), *made
        chunk, begin, ids = (np.concatenate(x) for x in (done_chunk, done_begin, done_ids))
        order = np.argsort(chunk, kind="stable")
        chunk, ids = chunk[order], ids[order]
        lacking = np.flatnonzero(ids < 0)
        if len(lacking):
            spelled = [utf8_of(p) for p in chunks.points[chunks.starts[sample[chunk[lacking]]]].tolist()]
            copies = np.ones(len(ids), np.int64)
            copies[lacking] = [len(s) for s in spelled]
            ids, chunk = np.repeat(ids, copies), np.repeat(chunk, copies)
            ids[ids < 0] = self.vocabulary.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.searchsorted(chunk, np.arange(len(sample) + 1)), *made

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))

    def _merge_long(self, points: np.ndarray, key: int | None) -> np.ndarray:
        """The pieces of one chunk of known characters, merge by merge from a heap. With a ``key`` merges may be skipped."""
        merges, rank = self._merges, self.rank.tolist()
        ids = self.vocabulary.char_ids[points].tolist()
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        found: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            """Put the merge of the piece at ``i`` and the next on the heap, unless it is skipped."""
            j = after[i]
            merged = merges.get(ids[i] << 32 | ids[j]) if j < size else None
            if merged is None:
                return
            if key is not None and mix_one(key + (i << 40 | j << 20 | after[j])) < self._least_kept:
                return
            heapq.heappush(found, (rank[merged], i, after[j], merged))

        for i in range(size - 1):
            offer(i)
        while found:
            _, i, end, merged = heapq.heappop(found)
            j = after[i]
            # What was offered is still there if the same pieces reach from here to the same end.
            if ids[i] < 0 or j == size or after[j] != end or merges.get(ids[i] << 32 | ids[j]) != merged:
                continue
            ids[i], ids[j], after[i] = merged, -1, end
            if end < size:
                before[end] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array([i for i in ids if i >= 0], np.int64)

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The texts that lists of piece ids spell, without the space that encoding puts in front."""
        ids = pieces.flatten().to_numpy()
        begins = np.concatenate(([0], np.cumsum(self.lengths)))
        lengths = self.lengths[ids]
        data = self.spelling[ranges(begins[ids], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(pieces.value_lengths().to_numpy())))]
        full = np.diff(ends) > 0
        data = np.delete(data, ends[:-1][full])
        ends = (ends - np.concatenate(([0], np.cumsum(full)))).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(pieces), pa.py_buffer(ends), pa.py_buffer(data.tobytes()))


def encode(docs: DataFrame, encoder: Encoder, result: str = "encoded", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and a struct with the ``pieces`` of each whole text.

    ``lossless`` says that decoding the pieces gave exactly the text. A null text is read as empty.
    """
    def work(texts: pa.Array) -> list[pa.Array]:
        pieces = encoder.encode(texts)
        (data, offsets), (spelled, ends) = text_bytes(texts), text_bytes(encoder.decode(pieces))
        same = np.diff(offsets) == np.diff(ends)
        if same.all():
            wrong = np.searchsorted(offsets, np.flatnonzero(data != spelled), "right") - 1
            same[wrong] = False
        else:
            same = np.array([a.as_py() == b.as_py() for a, b in zip(texts.fill_null(""), encoder.decode(pieces), strict=True)])
        return [pieces, pa.array(same)]

    return map_texts(docs, work, ENCODED, result, keep, block_bytes=BLOCK_BYTES)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document under merge-dropout, and whether they decode to its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return encode(docs, Encoder(Vocabulary.load())).selectExpr(
        "doc_id", "size(encoded.pieces) as n_pieces", "encoded.pieces", "encoded.lossless")
