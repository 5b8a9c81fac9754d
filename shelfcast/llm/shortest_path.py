"""Shortest paths in the tropical (min-plus) semiring, over a lattice processed in chunks.

States are byte positions. A position that no arc crosses is a *cut*: every path goes through it,
so the sections between cuts are searched in parallel, advancing one byte in each per step.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np

from shelfcast.llm.arrays import lengths_to_row_indices, run_offsets
from shelfcast.llm.trie import Arcs

# Vectorising pays off from this many sections. With fewer, long sections use a scalar loop.
MIN_VECTORISED_SECTIONS = 8
LONG_SECTION_LENGTH = 256
# No arc ends at position 0, so it serves as the start state of every section.
START_STATE = 0


class ShortestPaths:
    """Tracks each state's shortest distance from its section's start, and its best incoming arc.

    ``weight_fn(previous_ids, ids)`` returns arc weights; ``start_id`` is the previous id at the
    start of a section.
    """

    def __init__(
        self,
        n_bytes: int,
        weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        start_id: int,
    ):
        self.weigh = weight_fn
        self.distances = np.full(n_bytes + 1, np.inf)
        self.distances[START_STATE] = 0
        self.last_ids = np.full(n_bytes + 1, start_id, np.int32)
        self.came_from = np.full(n_bytes + 1, START_STATE)
        self.is_cut = np.zeros(n_bytes + 1, bool)

    def extend(self, arcs: Arcs, cuts: np.ndarray) -> None:
        """Process the next chunk of the lattice, given the arcs that end in it and its cuts."""
        self.is_cut[cuts] = True
        bounds = np.concatenate([[arcs.starts.min()], cuts, [arcs.ends.max()]])
        lengths = np.diff(bounds)
        levels = (
            arcs.ends - bounds[lengths_to_row_indices(lengths)[arcs.starts - bounds[0]]]
        )
        order = np.argsort(
            levels.astype(np.min_scalar_type(levels.max())), kind="stable"
        )
        sources = np.where(self.is_cut[arcs.starts], START_STATE, arcs.starts)
        arcs = arcs._replace(starts=sources).select(order)
        levels = levels[order]

        max_vectorised_level = np.sort(lengths)[: 1 - MIN_VECTORISED_SECTIONS].max(
            initial=LONG_SECTION_LENGTH
        )
        n_vectorised = np.searchsorted(levels, max_vectorised_level, "right")
        level_offsets = run_offsets(levels[:n_vectorised]).tolist()
        for level_slice in map(slice, level_offsets, level_offsets[1:]):
            self._relax_together(arcs.select(level_slice))
        self._relax_in_turn(arcs.select(slice(n_vectorised, None)))

    def piece_ends(self) -> np.ndarray:
        """Backtrack the shortest paths and return their arcs' end positions in ascending order."""
        on_path = np.zeros(len(self.is_cut), bool)
        states = np.flatnonzero(self.is_cut)
        while len(states := states[states != START_STATE]) >= MIN_VECTORISED_SECTIONS:
            on_path[states] = True
            states = self.came_from[states]
        for state in states:
            while state != START_STATE:
                on_path[state] = True
                state = self.came_from[state]
        return np.flatnonzero(on_path)

    def _relax_together(self, arcs: Arcs) -> None:
        sources, targets, ids = arcs
        costs = self.distances[sources] + self.weigh(self.last_ids[sources], ids)
        np.minimum.at(self.distances, targets, costs)
        best_arcs = arcs.select(np.flatnonzero(costs == self.distances[targets]))
        self.last_ids[best_arcs.ends], self.came_from[best_arcs.ends] = (
            best_arcs.ids,
            best_arcs.starts,
        )

    def _relax_in_turn(self, arcs: Arcs) -> None:
        @lru_cache(maxsize=1 << 16)
        def arc_weight(previous_id: int, piece_id: int) -> float:
            return self.weigh(np.array([previous_id]), np.array([piece_id])).item()

        distances = self.distances.data
        last_ids = self.last_ids.data
        for source, target, piece_id in zip(*(column.data for column in arcs)):
            cost = distances[source] + arc_weight(last_ids[source], piece_id)
            if cost <= distances[target]:
                distances[target], last_ids[target], self.came_from[target] = (
                    cost,
                    piece_id,
                    source,
                )
