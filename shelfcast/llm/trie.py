"""A byte trie for vectorised multi-pattern matching over a block of texts."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfcast.llm.arrays import run_start_mask
from shelfcast.llm.texts import TextBlock


class Arcs(NamedTuple):
    """Lattice arcs, each with an input byte range and an output id."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray

    @classmethod
    def union(cls, *parts: "Arcs") -> "Arcs":
        """Concatenate the arcs of all parts, preserving order."""
        return cls(*map(np.concatenate, zip(*parts)))

    def select(self, indexer: np.ndarray | slice) -> "Arcs":
        """Select arcs by boolean mask, slice or index array."""
        return Arcs(*(column[indexer] for column in self))

    def shifted(self, n_bytes: int) -> "Arcs":
        """Return the arcs with their positions offset by ``n_bytes``."""
        return Arcs(self.starts + n_bytes, self.ends + n_bytes, self.ids)

    def unbridged(self, n_bytes: int) -> np.ndarray:
        """Return the positions from 0 to ``n_bytes`` that are not strictly inside any arc."""
        n_opened = np.bincount(self.starts + 1, minlength=n_bytes + 1)
        n_closed = np.bincount(self.ends, minlength=n_bytes + 1)
        return np.flatnonzero(np.cumsum(n_opened - n_closed) == 0)

    def leftmost_longest(self) -> "Arcs":
        """Select non-overlapping arcs by greedy leftmost-longest matching."""
        order = np.lexsort((-self.ends, self.starts))
        starts, ends, _ = longest = self.select(
            order[run_start_mask(self.starts[order])]
        )
        successors = np.searchsorted(starts, ends)
        # An arc that overlaps no earlier arc is always selected, so all chains can start at once.
        frontier = np.flatnonzero(
            starts >= np.maximum.accumulate(np.append(0, ends))[:-1]
        )
        is_selected = np.append(np.zeros(len(starts), bool), True)
        while len(frontier):
            is_selected[frontier] = True
            frontier = successors[frontier][~is_selected[successors[frontier]]]
        return longest.select(is_selected[:-1])


NO_ARCS = Arcs(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))


class Trie:
    """A deterministic transducer that maps each byte pattern to its id."""

    def __init__(self, patterns: dict[bytes, int]):
        states = {b"": 0}
        for pattern in patterns:
            for size in range(1, len(pattern) + 1):
                states.setdefault(pattern[:size], len(states))
        # The n-th transition leads to state n + 1.
        self.transitions = pd.Index(
            [states[s[:-1]] << 8 | s[-1] for s in states if s], np.int64
        )
        self.outputs = np.array([patterns.get(state, -1) for state in states], np.int32)

    def matches(self, block: TextBlock) -> Arcs:
        """Return an arc for every pattern match within a single text, shortest first."""
        if self.transitions.empty:
            return NO_ARCS
        text_ends = np.repeat(block.offsets[1:], block.lengths)
        starts, depth = np.arange(len(block.data)), 0
        states, matches = np.zeros_like(starts), []
        while len(starts) or not matches:
            states = (
                self.transitions.get_indexer(states << 8 | block.data[starts + depth])
                + 1
            )
            depth, ids = depth + 1, self.outputs[states]
            accepted = np.flatnonzero(ids >= 0)
            matches.append(
                Arcs(starts[accepted], starts[accepted] + depth, ids[accepted])
            )
            active = np.flatnonzero((states > 0) & (starts + depth < text_ends[starts]))
            starts, states = starts[active], states[active]
        return Arcs.union(*matches)
