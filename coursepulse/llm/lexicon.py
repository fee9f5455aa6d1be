"""A word list as a minimal acyclic transducer: words share their beginnings and their endings, and
reading a word gives the ids it stands for.

An arc says how many words come before those behind it, so the sum along a word is its number in the
list, which names its ids. The automaton is a few flat arrays in one file. Spark copies the file to
every machine once, and all tasks there map the same memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext, SparkFiles


@dataclass
class Lexicon:
    """``arcs`` are sorted: a state and a byte. ``steps`` are the next state and the words passed over."""

    arcs: np.ndarray
    steps: np.ndarray
    accepts: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    @classmethod
    def build(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> Lexicon:
        """The transducer of words, each with its ids. Words come sorted, and each only once."""
        states: dict[tuple, int] = {}
        below: list[int] = []

        def close(path: list[list], depth: int) -> None:
            """Turn the nodes beyond ``depth`` into states; equal ones become one state."""
            while len(path) > depth + 1:
                byte, accepts, arcs = path.pop()
                node = (accepts, tuple(arcs))
                if node not in states:
                    states[node] = len(states)
                    below.append(accepts + sum(below[state] for _, state in arcs))
                path[-1][2].append((byte, states[node]))

        # The nodes along the last word, behind the root and a place to hang the root on.
        path = [[None, 0, []], [0, 0, []]]
        last, starts, ids = b"", [0], []
        for word, spelling in entries:
            shared = len(os.path.commonprefix((last, word)))
            close(path, shared + 1)
            path += [[byte, 0, []] for byte in word[shared:]]
            path[-1][1] = 1
            ids += spelling
            starts.append(len(ids))
            last = word
        close(path, 0)
        arcs, steps = [], []
        for state, (accepts, following) in enumerate(states):
            passed = accepts
            for byte, target in following:
                arcs.append(state << 8 | byte)
                steps.append(target << 32 | passed)
                passed += below[target]
        return cls(*(np.array(part, np.int64) for part in (arcs, steps, [accepts for accepts, _ in states], starts, ids)))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word, or -1 for a word that isn't in the list. Words are spans of bytes."""
        if not len(self.arcs):
            return np.full(len(starts), -1)
        state = np.full(len(starts), len(self.accepts) - 1)
        number = np.zeros(len(starts), np.int64)
        open_ = np.arange(len(starts))
        at = starts.copy()
        while len(open_ := open_[at[open_] < ends[open_]]):
            arc = state[open_] << 8 | data[at[open_]]
            near = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known = self.arcs[near] == arc
            number[open_[~known]] = -1
            open_, near = open_[known], near[known]
            step = self.steps[near]
            state[open_] = step >> 32
            number[open_] += step & 0xFFFFFFFF
            at[open_] += 1
        return np.where((number >= 0) & (self.accepts[state] == 1), number, -1)

    def share(self, context: SparkContext) -> SharedLexicon:
        """Put the lexicon into a file that Spark copies to every machine."""
        parts = [self.arcs, self.steps, self.accepts, self.starts, self.ids]
        path = os.path.join(SparkFiles.getRootDirectory(), f"lexicon-{uuid.uuid4().hex}.npy")
        np.save(path, np.concatenate(parts))
        context.addFile(path)
        return SharedLexicon(os.path.basename(path), np.cumsum([len(part) for part in parts])[:-1].tolist())


@dataclass
class SharedLexicon:
    """Where tasks find a lexicon's file."""

    file: str
    cuts: list[int]

    def open(self) -> Lexicon:
        """The lexicon in mapped memory, which all tasks of a machine share."""
        return Lexicon(*np.split(np.load(SparkFiles.get(self.file), mmap_mode="r"), self.cuts))
