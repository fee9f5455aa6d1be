"""Words of many texts at once, compared without regard to case and punctuation."""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from coursepulse.llm.textarrays import BYTE_CODES, owner, prefix_hashes, runs, span_hashes, text_bytes

_byte = np.arange(256)
#: Bytes with A-Z in lower case, and whether a lower-cased byte belongs to a word.
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
IN_WORD = (_byte >= 128) | ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 97) & (_byte <= 122))
# Some regular patterns of a thousand letters and more have the same polynomial hash. Such words get a digest.
_LONG_WORD = 512


@dataclass
class Words:
    """The words of a block of texts: a hash each, and which words belong to which text."""

    codes: np.ndarray
    offsets: np.ndarray
    prefixes: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.prefixes = prefix_hashes(self.codes)

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        starts, ends = runs(IN_WORD[data], offsets)
        codes = span_hashes(prefix_hashes(BYTE_CODES[data]), starts, ends)
        for i in np.flatnonzero(ends - starts >= _LONG_WORD).tolist():
            codes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest())
        return cls(codes, np.searchsorted(starts, offsets))

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each sequence of ``length`` words within one text starts, and its hash."""
        starts = np.arange(max(0, len(self.codes) - length + 1))
        starts = starts[starts + length <= self.offsets[owner(starts, self.offsets) + 1]]
        return starts, span_hashes(self.prefixes, starts, starts + length)


def word_digests(texts: pa.Array) -> list[bytes | None]:
    """A digest of each text's words in order, whatever their case and what stands between them; null without words."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = IN_WORD[data]
    # One space for all that stands between two words.
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    plain, borders = np.where(inside, data, 32).astype(np.uint8)[kept].tobytes(), np.concatenate(([0], np.cumsum(kept)))[offsets]
    words = [plain[start:end].strip(b" ") for start, end in zip(borders.tolist(), borders[1:].tolist())]
    return [blake2b(text, digest_size=16).digest() if text else None for text in words]
