"""The vocabulary of a SentencePiece model as arrays, and texts cut into the chunks that pieces never cross."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from coursepulse.llm.textarrays import distinct_spans, mix, prefix_hashes, span_hashes, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = 0x2581
_CODE_POINTS = 0x110000
#: Chunks of more characters are worked on one by one, in time that grows little faster than their length.
LONG_CHUNK = 1000


def default_model() -> str:
    """The model file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass
class Vocabulary:
    """Pieces in the order of their ids; special pieces and those for single bytes have the text ``None``."""

    texts: list[str | None]
    scores: np.ndarray
    byte_ids: np.ndarray
    char_ids: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model with byte fallback. Only the driver needs the file: tasks get the arrays."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or default_model())
        ids = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in ids]
        texts = [model.id_to_piece(i) if plain[i] else None for i in ids]
        char_ids = np.full(_CODE_POINTS, -1, np.int32)
        for i, text in enumerate(texts):
            if text and len(text) == 1:
                char_ids[ord(text)] = i
        known = np.flatnonzero(char_ids >= 0)
        return cls(texts, np.array([model.get_score(i) for i in ids]),
                   np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32),
                   char_ids[:known[-1] + 1])


@dataclass
class Chunks:
    """The chunks of a block of texts: characters as code points, and where chunks and texts begin.

    A text starts with one more space, and spaces are U+2581 as in the pieces. A chunk is a run of
    spaces with the word behind it, or a single character that the vocabulary lacks. A U+2581 in the
    text itself counts as such a character, so that it isn't read back as a space.
    """

    points: np.ndarray
    known: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_chunks: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_ids: np.ndarray) -> Chunks:
        data, offsets = text_bytes(texts)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        full = np.diff(begins) > 0
        literal = points == SPACE
        points = np.where(points == 32, SPACE, points)
        known = (char_ids[np.minimum(points, len(char_ids) - 1)] >= 0) & (points < len(char_ids)) & ~literal
        points = np.insert(points, begins[:-1][full], SPACE)
        known = np.insert(known, begins[:-1][full], True)
        begins = begins + np.concatenate(([0], np.cumsum(full)))
        space = (points == SPACE) & known
        first = np.ones(len(points), bool)
        first[1:] = (space[1:] & ~space[:-1]) | ~known[1:] | ~known[:-1]
        first[begins[:-1][full]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(points)) if len(starts) else starts
        codes = span_hashes(prefix_hashes(mix(points.astype(np.uint64) + np.uint64(1) + (~known).astype(np.uint64) * np.uint64(1 << 32))), starts, ends)
        return cls(points, known, starts, ends, np.searchsorted(starts, begins), codes)

    def short(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The chunks of ordinary length, one of each different kind of them, and the number of that for each."""
        short = np.flatnonzero(self.ends - self.starts <= LONG_CHUNK)
        values = self.points | (~self.known).astype(np.int64) << 32
        sample, kind = distinct_spans(values, self.starts[short], self.ends[short], self.codes[short])
        return short, short[sample], kind

    def long(self) -> list[int]:
        """The chunks that are longer. They consist of characters that the vocabulary has."""
        return np.flatnonzero(self.ends - self.starts > LONG_CHUNK).tolist()


def utf8_of(point: int) -> bytes:
    return chr(point).encode()
