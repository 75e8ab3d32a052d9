"""Sort keys that order vectors along randomly projected and shifted Hilbert curves."""

from __future__ import annotations

import numpy as np

GRID_AXES = 16
GRID_BITS = 8
KEY_BYTES = GRID_AXES * GRID_BITS // 8
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates as big-endian bytes.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's
    reflections and axis swaps, interleave the bits, and decode them as a Gray code.
    """
    axes = cells.T.astype(np.int32, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axis ^= swap_bits
            axes[0] ^= swap_bits ^ low_mask * is_set
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


class HilbertCurves:
    """A set of Hilbert curves, each with its own random projection of the unit sphere and its own grid shift.

    Neighbours separated by a cell boundary on one curve are likely to be close on another.
    """

    def __init__(self, sample: np.ndarray, num_curves: int, seed: int):
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        random_matrices = rng.standard_normal(
            (num_curves, max(dimensions, GRID_AXES), GRID_AXES)
        )
        directions = np.hstack(
            [np.linalg.qr(matrix).Q[:dimensions] for matrix in random_matrices]
        )
        self._centre = sample.mean(axis=0)
        self._directions = directions / np.maximum(
            (sample @ directions).std(axis=0), 1e-9
        )
        self._shift = rng.uniform(0, MAX_SHIFT, num_curves * GRID_AXES)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one key of ``KEY_BYTES`` bytes per unit vector and curve, ordered by vector, then by curve."""
        # Approximate the normal CDF so that points are distributed evenly over the grid.
        quantiles = 0.5 + 0.5 * np.tanh(
            0.85 * ((unit_vectors - self._centre) @ self._directions)
        )
        cells = (quantiles + self._shift) / (1 + MAX_SHIFT) * (1 << GRID_BITS)
        return hilbert_keys(cells.reshape(-1, GRID_AXES), GRID_BITS)
