"""A minimal perfect hash over 64-bit keys, held in a few flat arrays.

Keys are dealt over a bit array about twice their number. Those alone on
their bit are placed; the rest go on to the next, smaller level. A key's slot
is the number of set bits before its own, so n keys fill slots 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

SPREAD = 2
WORD_BITS = 64


def scattered(keys: np.ndarray, level: int) -> np.ndarray:
    """Keys mixed anew for each level."""
    x = keys + np.uint64((level * 0x9E3779B97F4A7C15 + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """`sizes` has the bits of each level, `bits` all levels packed into words."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """The keys must differ from each other."""
        sizes, levels = [], []
        while len(keys):
            size = -(-SPREAD * len(keys) // WORD_BITS) * WORD_BITS
            place = (scattered(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels or [np.empty(0, "<u8")]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; any slot, or -1, for keys that weren't built in."""
        found = np.full(len(keys), -1, np.int64)
        rest, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            bit = start + (scattered(keys[rest], level) % np.uint64(size)).astype(np.int64)
            word, shift = self.bits[bit // WORD_BITS], (bit % WORD_BITS).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << shift) - np.uint64(1))
            found[rest[hit]] = (self.before[bit // WORD_BITS] + np.bitwise_count(lower))[hit]
            rest, start = rest[~hit], start + size
        return found
