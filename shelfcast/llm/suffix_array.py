"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift smaller than the period maps both into the cover. Once the
suffixes at cover positions are ranked, two suffixes that share their first ``PERIOD`` bytes can
be compared with one rank lookup each, regardless of their common prefix length. Suffixes can
therefore be sorted one bucket at a time, holding only the ranks and one bucket in memory.
"""

from collections.abc import Iterator

import numpy as np

PERIOD = 21
# A perfect difference cover: every remainder modulo 21 is the difference of two of its members.
DIFFERENCE_COVER = (0, 1, 4, 14, 16)

_IN_COVER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.cumsum(_IN_COVER[0]) - 1


class SuffixSorter:
    """Sorts the suffixes of a byte string. The cover sample is ranked on construction."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        padded = np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)])
        self._eight_bytes = np.ndarray(self.size + PERIOD, ">u8", padded, strides=1)
        self._ranks = self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = 1 << 15, prefix_bytes: int = 8
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes in ascending order, in buckets of about ``bucket_size``.

        Suffixes that share their first ``prefix_bytes`` (at most 8) are in the same bucket.
        """
        prefixes = self._bytes(suffixes, prefix_bytes)
        splitters = np.unique(np.sort(prefixes[:: max(1, bucket_size // 32)])[32::32])
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            yield self._sort_bucket(suffixes[bucket_ids == bucket_id])

    def same_as_previous(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first ``length`` bytes with the previous one.

        Every suffix must be at least ``length`` bytes long.
        """
        candidates = np.arange(1, len(suffixes))
        for depth in range(0, length, 8):
            width = min(8, length - depth)
            current = suffixes[candidates] + depth
            previous = suffixes[candidates - 1] + depth
            candidates = candidates[
                self._bytes(current, width) == self._bytes(previous, width)
            ]
        is_match = np.zeros(len(suffixes), bool)
        is_match[candidates] = True
        return is_match

    def _sort_bucket(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break ties with a quicksort on cover ranks."""
        ties = self._sort_by_period(suffixes)
        while len(ties.places):
            tied = ties.suffixes[ties.places]
            pivots = ties.middles()
            shifts = _SHIFTS[tied % PERIOD, pivots % PERIOD]
            rank_diffs = (
                self._ranks[_to_sample_indices(tied + shifts)]
                - self._ranks[_to_sample_indices(pivots + shifts)]
            )
            ties.split((np.sign(rank_diffs) + 1).astype(np.uint64), "stable")
        return ties.suffixes

    def _rank_sample(self) -> np.ndarray:
        """Rank the cover suffixes by prefix doubling; steps of whole periods stay in the cover."""
        positions = (
            np.arange(self.size // PERIOD + 2)[:, None] * PERIOD + DIFFERENCE_COVER
        ).ravel()
        # Ranks past the end of the text are negative and decreasing, so shorter suffixes sort first.
        ranks = (self.size - 1 - positions).astype(np.int32)
        ties = self._sort_by_period(positions[positions < self.size])
        step = PERIOD
        changed = np.arange(len(ties.suffixes))
        while len(changed):
            ranks[_to_sample_indices(ties.suffixes[changed])] = ties.group_starts(
                changed
            )
            changed = ties.places
            shifted = ties.suffixes[changed] + step
            in_bounds = shifted < self.size
            keys = np.where(
                in_bounds,
                ranks[_to_sample_indices(shifted * in_bounds)],
                self.size - 1 - shifted,
            )
            ties.split((keys + step).astype(np.uint64))
            step *= 2
        return ranks

    def _sort_by_period(self, suffixes: np.ndarray) -> "_Ties":
        ties = _Ties(suffixes)
        width = min(ties.key_bits // 8, 7)
        for depth in range(0, PERIOD, width):
            ties.split(self._bytes(ties.suffixes[ties.places] + depth, width))
        return ties

    def _bytes(self, positions: np.ndarray, width: int) -> np.ndarray:
        return self._eight_bytes[positions].astype(np.uint64) >> (64 - 8 * width)


class _Ties:
    """Partially sorted suffixes. ``places`` holds the indices of those that are still tied."""

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.copy()
        self.places = np.arange(len(suffixes))
        self.is_head = np.zeros(len(suffixes) + 1, bool)
        self.is_head[[0, -1]] = True
        self.key_bits = 64 - max(1, len(suffixes) // 2).bit_length()

    def split(self, keys: np.ndarray, sort_kind: str = "quicksort") -> None:
        """Sort each tied group by ``keys`` (one per member), and split it where the keys differ."""
        composite_keys = (
            np.cumsum(self.is_head[self.places], dtype=np.uint64) << self.key_bits
            | keys
        )
        order = np.argsort(composite_keys, kind=sort_kind)
        composite_keys = composite_keys[order]
        self.suffixes[self.places] = self.suffixes[self.places[order]]
        self.is_head[self.places[1:]] = composite_keys[1:] != composite_keys[:-1]
        self.places = self.places[
            ~(self.is_head[self.places] & self.is_head[self.places + 1])
        ]

    def group_starts(self, indices: np.ndarray) -> np.ndarray:
        """Return the start of each index's group. ``indices`` must cover whole groups."""
        return np.maximum.accumulate(indices * self.is_head[indices])

    def middles(self) -> np.ndarray:
        """Return the pivot for each tied suffix: the suffix in the middle of its group."""
        starts = np.flatnonzero(self.is_head[self.places])
        sizes = np.diff(starts, append=len(self.places))
        return np.repeat(self.suffixes[self.places[starts + sizes // 2]], sizes)


def _to_sample_indices(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]
