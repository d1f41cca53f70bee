"""Positions along a Hilbert curve through a grid of any dimension."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of `cells`, whose coordinates have
    `bits` bits (Skilling, "Programming the Hilbert curve", 2004)."""
    x = cells.T.astype(np.int64)
    dimensions = len(x)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for d in range(dimensions):
            high = x[d] >> bit & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap
    for d in range(1, dimensions):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for d in range(dimensions):
            keys = keys << 1 | (x[d] >> bit & 1)
    return keys
