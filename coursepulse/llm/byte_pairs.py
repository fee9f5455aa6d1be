"""Byte-pair encoding and decoding of whole texts, the same as the ``tokenizers`` library gives.

The most frequent words of the corpus are looked up in a lexicon (``coursepulse.llm.lexicon``) that
holds their ids. Words that it lacks are merged pair by pair, so the lexicon only saves time: the ids
never depend on it.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType
from tokenizers import pre_tokenizers

from coursepulse.llm.lexicon import Lexicon, SharedLexicon
from coursepulse.llm.textarrays import (
    BYTE_CODES,
    distinct_spans,
    map_texts,
    prefix_hashes,
    ranges,
    span_hashes,
    text_bytes,
)

MODEL_FILE = "byte_bpe_50k.json"
#: Words in the lexicon, and the longest that may enter it, in bytes.
LEXICON_WORDS = 50_000
LEXICON_WORD_BYTES = 64
#: Words merged all at once are no longer than this, in bytes; time for these grows with the square of it.
SHORT_WORD_BYTES = 64
#: The lexicon's words are found at least once in so many documents, on average.
DOCUMENTS_PER_WORD = 10_000
OTHER, LETTER, NUMBER, SPACE = range(4)
# What a word may end with after an apostrophe, by the pattern that the vocabulary was made with.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def default_model() -> str:
    """The model file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def character_kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or something else, as the library has it.

    Its tables may be of another Unicode version than Python's. So characters of one kind by Python's
    tables are split by the library together, and one character of each piece is tried out.
    """
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def kind(char: str) -> int:
        alone = [len(split(near + char + near)) == 1 for near in ("!", "a", "1")]
        return alone.index(True) if any(alone) else SPACE

    groups: dict[str, list[str]] = {}
    for char in map(chr, range(0x110000)):
        category = unicodedata.category(char)
        if category != "Cs":
            groups.setdefault("white" if char.isspace() or category == "Cc" else category[0], []).append(char)
    kinds = np.zeros(0x110000, np.uint8)
    for char in groups.pop("white"):
        kinds[ord(char)] = kind(char)
    for chars in groups.values():
        points = np.array([ord(char) for char in chars])
        for _, (start, end) in split("".join(chars)):
            kinds[points[start:end]] = kind(chars[start])
    return kinds[:np.flatnonzero(kinds)[-1] + 2]


@dataclass
class BytePairs:
    """A vocabulary: ids of single bytes, the merge of each pair of ids with its rank, and special tokens."""

    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[bytes, int]
    spelling: list[bytes]
    kinds: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> BytePairs:
        """Read a byte-level model. Only the driver needs the file: tasks get its content."""
        with open(path or default_model(), encoding="utf-8") as file:
            content = json.load(file)
        # Bytes that print badly are written as the characters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(byte): byte for byte in plain}
        letters |= {chr(256 + i): byte for i, byte in enumerate(b for b in range(256) if b not in set(plain))}
        ids = content["model"]["vocab"]
        spelled = {i: bytes(letters[c] for c in text) for text, i in ids.items()}
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(content["model"]["merges"])}
        special = {token["content"].encode(): token["id"] for token in content["added_tokens"]}
        spelled |= {i: text for text, i in special.items()}
        ordered = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        byte_ids = {text[0]: i for i, text in spelled.items() if len(text) == 1}
        return cls([byte_ids[b] for b in range(256)], merges, special, ordered, character_kinds())

    def words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where each word begins in texts that lie end to end. It ends where the next begins.

        A word is a run of letters, numbers or other signs with a space before it, white space that no
        word takes, an ending after an apostrophe, or a special token.
        """
        whole = data.tobytes()
        fixed = []
        for token in self.special:
            at = whole.find(token)
            while at >= 0:
                text = np.searchsorted(offsets, at, "right") - 1
                fits = at + len(token) <= offsets[text + 1]
                if fits:
                    fixed.append((at, at + len(token)))
                at = whole.find(token, at + (len(token) if fits else 1))
        points = np.frombuffer(whole.decode().encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(0, np.int64)
        positions = np.flatnonzero((data & 0xC0) != 0x80)
        kinds = self.kinds[np.minimum(points, len(self.kinds) - 1)]
        edge = np.zeros(len(points) + 3, bool)
        borders = np.searchsorted(positions, np.concatenate((offsets, np.array(fixed, np.int64).ravel())))
        edge[borders] = True
        begins = edge[:len(points)].copy()
        begins[1:] |= kinds[1:] != kinds[:-1]
        begins[0] = True
        # The last white space before a word stands alone, or with the word if it is a space.
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:len(points)])
        begins[last] = True
        begins[last[points[last] == 32] + 1] = False
        # An apostrophe alone between a word and one of the endings.
        quote = np.flatnonzero(begins & (points == ord("'")))
        padded = np.concatenate((points, np.zeros(3, np.uint32)))
        for ending in ENDINGS:
            after = quote + 1
            fits = np.ones(len(after), bool)
            for step, char in enumerate(ending):
                fits &= (padded[after + step] == ord(char)) & ~edge[after + step]
            begins[after[fits]] = False
            end = after[fits] + len(ending)
            begins[end[end < len(points)]] = True
        for start, end in fixed:
            begins[np.searchsorted(positions, start) + 1:np.searchsorted(positions, end)] = False
        return positions[begins]

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: of all pairs that can be merged the first in rank goes first, from the left."""
        if word in self.special:
            return [self.special[word]]
        ids = [self.byte_ids[byte] for byte in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        found = [(self.merges[pair][0], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(found)
        while found:
            rank, i = heapq.heappop(found)
            j = after[i]
            if ids[i] < 0 or j == len(ids):
                continue
            now, merged = self.merges.get((ids[i], ids[j]), (-1, -1))
            if now != rank:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = j = after[j]
            if j < len(ids):
                before[j] = i
            for left, right in ((before[i], i), (i, j)):
                if left >= 0 and right < len(ids) and (pair := (ids[left], ids[right])) in self.merges:
                    heapq.heappush(found, (self.merges[pair][0], left))
        return [i for i in ids if i >= 0]

    def merge_short(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words at once, end to end, and how many each word has. The same as ``merge`` gives.

        In every round each word makes its first merge in rank, wherever it occurs. A pair with a merged id
        always ranks behind that merge, so the order is that of one merge after another.
        """
        pairs, merged = self._ranked
        none = len(merged)
        size = ends - starts
        word, ids = np.repeat(np.arange(len(starts)), size), np.array(self.byte_ids)[data[ranges(starts, size)]]
        rank, changed = np.full(len(ids), none), np.ones(len(ids), bool)
        done_words, done_ids = [word[:0]], [ids[:0]]
        while len(ids):
            rank[changed] = none
            look = np.flatnonzero(changed[:-1] & (word[1:] == word[:-1]))
            pair = ids[look] << 32 | ids[look + 1]
            near = np.minimum(np.searchsorted(pairs[0], pair), none - 1)
            rank[look] = np.where(pairs[0][near] == pair, pairs[1][near], none)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            count = np.diff(np.append(first, len(ids)))
            best = np.minimum.reduceat(rank, first)
            left = np.flatnonzero((rank == np.repeat(best, count)) & (rank < none))
            # Of pairs that overlap, every second one.
            run = np.maximum.accumulate(np.where(np.diff(left, prepend=-2) != 1, np.arange(len(left)), 0))
            left = left[(np.arange(len(left)) - run) % 2 == 0]
            stay = np.repeat(best < none, count)
            done_words.append(word[~stay])
            done_ids.append(ids[~stay])
            ids[left] = merged[rank[left]]
            changed[:] = False
            changed[left] = changed[left - 1] = True
            stay[left + 1] = False
            word, ids, rank, changed = word[stay], ids[stay], rank[stay], changed[stay]
        word = np.concatenate(done_words)
        return np.concatenate(done_ids)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(starts))

    @cached_property
    def _ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ids in order, each with its rank, and what the merge of each rank gives."""
        pairs = sorted((left << 32 | right, rank) for (left, right), (rank, _) in self.merges.items())
        return np.array(pairs, np.int64).T.copy(), np.array([merged for _, merged in sorted(self.merges.values())])

    def spell(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of any length, end to end, and how many each word has."""
        one_by_one = ends - starts > SHORT_WORD_BYTES
        for i in np.flatnonzero(np.isin(ends - starts, [len(token) for token in self.special])).tolist():
            one_by_one[i] |= data[starts[i]:ends[i]].tobytes() in self.special
        alone = np.flatnonzero(one_by_one)
        short = np.setdiff1d(np.arange(len(starts)), alone)
        ids, counts = self.merge_short(data, starts[short], ends[short])
        merged = [self.merge(data[starts[i]:ends[i]].tobytes()) for i in alone.tolist()]
        counts = np.concatenate((counts, np.array([len(one) for one in merged], np.int64)))
        ids = np.concatenate((ids, np.fromiter((i for one in merged for i in one), np.int64)))
        order = np.argsort(np.concatenate((short, alone)))
        return ids[ranges((np.cumsum(counts) - counts)[order], counts[order])], counts[order]

    def encode(self, texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
        """The ids of each text. A null or empty text has none."""
        data, offsets = text_bytes(texts)
        starts, ends, sample, kind = self.distinct(data, offsets)
        number = lexicon.find(data, starts[sample], ends[sample])
        unseen = np.flatnonzero(number < 0)
        spelled, counts = self.spell(data, starts[sample[unseen]], ends[sample[unseen]])
        ids = np.concatenate((lexicon.ids, spelled))
        begins = lexicon.starts[number]
        sizes = lexicon.starts[np.minimum(number + 1, len(lexicon.starts) - 1)] - begins
        begins[unseen], sizes[unseen] = len(lexicon.ids) + np.cumsum(counts) - counts, counts
        sizes = sizes[kind]
        borders = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids[ranges(begins[kind], sizes)], pa.int32()))

    def distinct(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where words start and end, one place of each different word, and the number of that for every word."""
        starts = self.words(data, offsets)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        return starts, ends, *distinct_spans(data, starts, ends, span_hashes(prefix_hashes(BYTE_CODES[data]), starts, ends))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids spell. Bytes that are no UTF-8 become U+FFFD; a null list spells nothing."""
        flat = ids.flatten().to_numpy()
        ends = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))).tolist()
        return pa.array([b"".join([self.spelling[i] for i in flat[start:end].tolist()]).decode("utf-8", "replace")
                         for start, end in zip(ends, ends[1:])], pa.string())


def frequent_words(docs: DataFrame, pairs: BytePairs, limit: int = LEXICON_WORDS, longest: int = LEXICON_WORD_BYTES) -> list[bytes]:
    """The ``limit`` most frequent words of all texts, sorted; of equally frequent ones the first in order.

    Words that are rarer than one in ``DOCUMENTS_PER_WORD`` documents are left out before the rest is ranked,
    so that what reaches the driver doesn't grow with the corpus.
    """
    fields = StructType().add("words", ArrayType(BinaryType())).add("counts", ArrayType(LongType()))

    def count(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        starts, ends, sample, kind = pairs.distinct(data, offsets)
        counts = np.bincount(kind, minlength=len(sample))
        short = np.flatnonzero((ends - starts)[sample] <= longest)
        words = [data[starts[i]:ends[i]].tobytes() for i in sample[short].tolist()]
        # One list for the whole block: it stands in the row of the block's first text.
        borders = pa.array([0, *[len(words)] * len(texts)], pa.int32())
        return [pa.ListArray.from_arrays(borders, pa.array(words, pa.binary())),
                pa.ListArray.from_arrays(borders, pa.array(counts[short], pa.int64()))]

    counted = map_texts(docs, count, fields, "found", keep=())
    each = counted.select(F.explode(F.arrays_zip("found.words", "found.counts"))).select("col.words", "col.counts")
    counted = each.groupBy("words").agg(F.sum("counts").alias("n"))
    top = counted.where(F.col("n") * DOCUMENTS_PER_WORD >= docs.count()).orderBy(F.desc("n"), "words").limit(limit)
    return sorted(bytes(row.words) for row in top.collect())


def build_lexicon(docs: DataFrame, pairs: BytePairs) -> SharedLexicon:
    """The lexicon of the corpus's most frequent words, ready for use in tasks."""
    words = frequent_words(docs, pairs)
    return Lexicon.build((word, pairs.merge(word)) for word in words).share(docs.sparkSession.sparkContext)


def encode(docs: DataFrame, pairs: BytePairs, lexicon: SharedLexicon, result: str = "encoded",
           keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and a struct with the ``ids`` of each whole text. A null text is read as empty."""
    return map_texts(docs, lambda texts: [pairs.encode(texts, lexicon.open())], StructType().add("ids", ArrayType(IntegerType())),
                     result, keep)


def decode(pairs: BytePairs, ids: Column) -> Column:
    """The texts that a column of id lists spells."""
    return F.arrow_udf(lambda lists: pairs.decode(lists), StringType())(ids)


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of its byte-pair ids, a digest of them, and a digest of the text they decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pairs = BytePairs.load()
    encoded = encode(docs, pairs, build_lexicon(docs, pairs)).select("doc_id", "encoded.ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(pairs, F.col("ids")), 256).alias("decoded_sha256"),
    )
