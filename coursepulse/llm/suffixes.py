"""Suffix sorting by eight bytes at a time."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Bytes that are compared at once, as one number.
WORD = 8


@dataclass
class Suffixes:
    """Suffixes of ``data``, compared on their first ``depth`` bytes; all must have that many, and ``depth`` be 8 or more.

    They are sorted by their first eight bytes, those that agree by the next eight, and so on. The work is
    a few sorts of numbers, however many suffixes are alike.
    """

    data: np.ndarray
    starts: np.ndarray
    depth: int
    words: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        # The bytes from each position on as a number; the first one weighs most, so numbers sort as the bytes do.
        self.words, width = self.data.astype(np.uint64), 1
        while width < WORD:
            self.words = self.words[:-width] << np.uint64(8 * width) | self.words[width:]
            width *= 2

    def order(self) -> np.ndarray:
        """The suffixes in order."""
        order = np.arange(len(self.starts))
        group, tied = np.zeros(len(order), np.int64), order.copy()
        for at in range(0, self.depth, WORD):
            if not len(tied):
                break
            suffixes, groups = order[tied], group[tied]
            word = self._words(suffixes, at)
            by = np.lexsort((word, groups)) if at else np.argsort(word)
            order[tied], word = suffixes[by], word[by]
            first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (groups[1:] != groups[:-1])))
            sizes = np.diff(np.append(first, len(tied)))
            group[tied] = np.repeat(tied[first], sizes)
            tied = tied[np.repeat(sizes > 1, sizes)]
        return order

    def equal_to_last(self, order: np.ndarray) -> np.ndarray:
        """Whether each suffix in ``order`` equals the one before it."""
        same = np.zeros(len(order), bool)
        alike = np.arange(1, len(order))
        for at in range(0, self.depth, WORD):
            alike = alike[self._words(order[alike], at) == self._words(order[alike - 1], at)]
        same[alike] = True
        return same

    def _words(self, suffixes: np.ndarray, at: int) -> np.ndarray:
        """The eight bytes from ``at`` on, or the last eight: those before are equal where these are compared."""
        return self.words[self.starts[suffixes] + min(at, self.depth - WORD)]
