"""Token counts of whole texts under a unigram model, without writing the tokens out.

The distinct chunks of a block of texts form a trie, in which common beginnings are shared. The best
way to reach a node depends on the nodes above it alone, so it is worked out once for all chunks that
pass there, one level of the trie at a time. What a chunk's last node holds is its number of tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from coursepulse.llm.pieces import Chunks, Vocabulary, utf8_of
from coursepulse.llm.textarrays import map_texts, mix, totals

BLOCK_BYTES = 2 << 20
COUNTED = StructType().add("n_tokens", LongType()).add("n_chunks", LongType())
#: Costs hold the number of tokens in their lowest bits, so that of equally likely ways the shortest wins.
#: A chunk in the trie has at most ``LONG_CHUNK`` characters, so that its tokens fit there.
_COUNT_BITS = 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.int64(1) << np.int64(62)


@dataclass
class UnigramCounter:
    """Piece costs by the hash of the piece's characters.

    The model file lists pieces from common to rare but has no probabilities. They are taken to follow
    Zipf's law: the piece at place ``r`` has the probability ``1 / (r + 1)`` over the sum of all. A cost
    is the negative logarithm in thousandths, as a whole number.
    """

    vocabulary: Vocabulary

    def __post_init__(self) -> None:
        plain = [i for i, text in enumerate(self.vocabulary.texts) if text]
        plain.sort(key=lambda i: (-self.vocabulary.scores[i], i))
        place = np.arange(1, len(plain) + 1)
        costs = np.round(1000 * (np.log(place) + np.log((1 / place).sum()))).astype(np.int64)
        self.costs_by_text = dict(zip((self.vocabulary.texts[i] for i in plain), costs.tolist(), strict=True))
        hashes = np.zeros(len(plain), np.uint64)
        for at, i in enumerate(plain):
            for point in map(ord, self.vocabulary.texts[i]):
                hashes[at:at + 1] = hashes[at:at + 1] * _FACTOR + _code(np.array([point]))
        order = np.argsort(hashes)
        self.hashes, self.costs = hashes[order], (costs << _COUNT_BITS | 1)[order]
        self.longest = max(map(len, self.costs_by_text))

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of tokens and of chunks of each text; a character that no piece has counts its bytes."""
        chunks = Chunks.of(texts, self.vocabulary.char_ids)
        short, sample, kind = chunks.short()
        tokens = np.zeros(len(chunks.starts), np.int64)
        tokens[short] = self._tokens(chunks, sample)[kind]
        for i in chunks.long():
            tokens[i] = self._tokens_of_long("".join(map(chr, chunks.points[chunks.starts[i]:chunks.ends[i]].tolist())))
        return totals(tokens, chunks.text_chunks), np.diff(chunks.text_chunks)

    def _tokens_of_long(self, text: str) -> int:
        """The tokens of one chunk. It has no equals worth a trie, so its own best ways are enough."""
        costs, best = self.costs_by_text, [(0, 0)]
        for end in range(1, len(text) + 1):
            ways = [(best[start][0] + costs[piece], best[start][1] + 1)
                    for start in range(max(0, end - self.longest), end) if (piece := text[start:end]) in costs]
            best.append(min(ways))
        return best[-1][1]

    def _tokens(self, chunks: Chunks, sample: np.ndarray) -> np.ndarray:
        starts, sizes = chunks.starts[sample], (chunks.ends - chunks.starts)[sample]
        tokens = np.zeros(len(sample), np.int64)
        lacking = ~chunks.known[starts] if len(sample) else np.zeros(0, bool)
        tokens[lacking] = [len(utf8_of(p)) for p in chunks.points[starts[lacking]].tolist()]
        chunk = np.flatnonzero(~lacking)
        node = np.zeros(len(chunk), np.int64)
        # For each node of a level: the cost of the nodes above it, nearest first, and the hashes of
        # the 0, 1, 2 ... characters that lead to it.
        above = np.full((1, self.longest), _NONE)
        above[0, 0] = 0
        tails = np.zeros((1, self.longest), np.uint64)
        depth = 0
        while len(chunk):
            points = chunks.points[starts[chunk] + depth]
            keys, first, node = np.unique(node << 21 | points, return_index=True, return_inverse=True)
            parent = keys >> 21
            above, tails = above[parent], tails[parent] * _FACTOR + _code(points[first])[:, None]
            reach = min(depth + 1, self.longest)
            near = np.minimum(np.searchsorted(self.hashes, tails[:, :reach]), len(self.hashes) - 1)
            cost = np.where(self.hashes[near] == tails[:, :reach], above[:, :reach] + self.costs[near], _NONE)
            best = cost.min(1)
            above = np.concatenate((best[:, None], above[:, :-1]), 1)
            tails = np.concatenate((np.zeros((len(tails), 1), np.uint64), tails[:, :-1]), 1)
            depth += 1
            over = sizes[chunk] == depth
            tokens[chunk[over]] = best[node[over]] & ((1 << _COUNT_BITS) - 1)
            chunk, node = chunk[~over], node[~over]
        return tokens


def _code(points: np.ndarray) -> np.ndarray:
    return mix(points.astype(np.uint64) + np.uint64(1))


def count_tokens(docs: DataFrame, counter: UnigramCounter, result: str = "counted",
                 keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and a struct with ``n_tokens`` and ``n_chunks`` of each whole text.

    Null and empty texts have none. A count needs no other rows, so nothing is shuffled.
    """
    return map_texts(docs, lambda texts: [pa.array(x, pa.int64()) for x in counter.count(texts)], COUNTED, result, keep,
                     block_bytes=BLOCK_BYTES)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return count_tokens(docs, UnigramCounter(Vocabulary.load())).selectExpr("doc_id", "counted.n_tokens", "counted.n_chunks")
