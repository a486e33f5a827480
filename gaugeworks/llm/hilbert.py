"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell; consecutive indices map to adjacent cells.

    Args:
        cells: One row of coordinates per cell, each less than ``2 ** bits``.
        bits: Bits per coordinate; the total across all dimensions must not exceed 63.
    """
    axes = cells.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("a key has room for 63 bits")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level) & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode by XOR with the previous decoded bit.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
