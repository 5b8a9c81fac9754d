"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with a floating-point encoding.

Each hash is assigned to a bucket. A bucket's 16-bit register encodes its minimum hash as the
number of leading zeros and the ten bits after the leading one; 0 means that the bucket is empty.
"""

from functools import cache

import numpy as np

from shelfcast.llm.arrays import GOLDEN_GAMMA, splitmix64

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
VALUE_BITS = 53


def build_sketches(
    row_indices: np.ndarray, hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Build the registers of ``n_rows`` sets from each element's row index and 64-bit hash."""
    empty_sentinel = 1 << VALUE_BITS
    min_hashes = np.full(n_rows * N_BUCKETS, empty_sentinel, np.int64)
    flat_indices = row_indices * N_BUCKETS + (hashes >> (64 - BUCKET_BITS)).view(
        np.int64
    )
    np.minimum.at(
        min_hashes, flat_indices, (hashes & (empty_sentinel - 1)).view(np.int64) | 1
    )
    fraction, bit_length = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (VALUE_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa
    return registers.astype(np.uint16).reshape(n_rows, N_BUCKETS)


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that meets the false negative limit at ``threshold``."""
    widths = range(1, N_BUCKETS + 1)
    valid_widths = (
        w for w in widths if (1 - threshold**w) ** (N_BUCKETS // w) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of ``band_width`` registers in each sketch.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies the first non-empty
    one in its own fixed random probe order, so short texts do not collide on empty buckets alone.
    """
    tagged_registers = np.where(
        registers > 0, registers + (np.arange(N_BUCKETS) << 16), 0
    )
    densified = tagged_registers.astype(np.uint64)
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in _densification_order():
        if not len(rows):
            break
        densified[rows, buckets] = probed_values = tagged_registers[
            rows, probe_buckets[buckets]
        ]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    n_bands = N_BUCKETS // band_width
    bucket_hashes = splitmix64(
        densified + np.arange(N_BUCKETS, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        bucket_hashes[:, : n_bands * band_width]
        .reshape(-1, n_bands, band_width)
        .sum(axis=2)
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed, and two minima with ``i`` leading zeros
    collide if they fall in the same interval of width 2 ** -(i + 1 + MANTISSA_BITS).
    """
    bin_edges = 0.5 ** np.arange(32)
    tail_probs = np.exp(-np.outer((size + other_sizes) / N_BUCKETS, bin_edges))
    mean_widths = (np.diff(tail_probs, axis=1) * bin_edges[1:]).sum(axis=1) / (
        1 << MANTISSA_BITS
    )
    return size * other_sizes / (size + other_sizes) * mean_widths


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard similarity and number of buckets used per pair."""
    non_empty = registers > 0
    n_matches = ((other_registers == registers) & non_empty).sum(axis=1)
    n_used_buckets = ((other_registers > 0) | non_empty).sum(axis=1)
    return (
        n_matches - expected_collisions(size, other_sizes)
    ) / n_used_buckets, n_used_buckets


@cache
def _densification_order() -> np.ndarray:
    sort_keys = splitmix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64))
    return np.argsort(sort_keys.reshape(N_BUCKETS, N_BUCKETS), axis=0)
