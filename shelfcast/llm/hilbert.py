"""Randomly projected and shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001)."""

from dataclasses import dataclass

import numpy as np

N_AXES = 16
AXIS_BITS = 12
# On each axis, the cube's center is shifted to a random quantile within this range.
SHIFT_QUANTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Curve:
    """A low-dimensional projection and the bounding cube of a Hilbert curve in that space."""

    projection: np.ndarray
    corner: np.ndarray
    side: float

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Fit random orthogonal axes and a randomly shifted cube twice as wide as the sample."""
        projection = _fit_projection_axes(sample, rng)
        projected = sample @ projection
        low, high = np.quantile(projected, [0.01, 0.99], axis=0, method="nearest")
        width = float((high - low).max()) or 1.0
        center = [
            np.quantile(axis, rng.uniform(*SHIFT_QUANTILES)) for axis in projected.T
        ]
        return cls(projection, np.array(center) - width, 2 * width)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each vector, clipping vectors that fall outside the cube."""
        scaled = np.nan_to_num((vectors @ self.projection - self.corner) / self.side)
        cells = np.clip(scaled, 0, 1) * ((1 << AXIS_BITS) - 1)
        return hilbert_keys(cells.astype(np.uint16), AXIS_BITS)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, as bytes that sort in curve order.

    Uses Skilling's transform (2004): undo the curve's rotations and reflections from the coarsest
    level down, then decode the interleaved bits as a Gray code.
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    levels = np.arange(bits - 1, -1, -1, dtype=axes.dtype)[:, None]
    gray = (
        (axes.T[:, None, :] >> levels & 1)
        .astype(np.uint8)
        .reshape(len(cells), bits * len(axes))
    )
    return np.packbits(np.bitwise_xor.accumulate(gray, axis=1), axis=1)


def _fit_projection_axes(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return random axes biased towards the sample's principal directions by one power iteration.

    More iterations would give all curves the same axes. Rows are normalized so that outliers
    cannot dominate.
    """
    dimension = sample.shape[1]
    deviations = sample - np.median(sample, axis=0)
    scales = np.abs(deviations).max(axis=1, keepdims=True)
    deviations /= np.where(scales > 0, scales, 1)
    random_axes = rng.normal(size=(dimension, min(dimension, N_AXES)))
    return np.linalg.qr(deviations.T @ (deviations @ random_axes))[0]
