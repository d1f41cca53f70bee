"""Suffix arrays over flat arrays of symbols, by prefix doubling.

Only suffixes that still tie are sorted again, so texts with few repeats take
few short rounds.
"""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """`order` has the suffixes in sorted order, `ranks` for each length 1, 2,
    4... the class of the symbols from each place on. The class lengths are in `widths`.

    `ends` is for each place the end of its text; suffixes stop there. With
    `depth`, suffixes that agree in so many symbols stay in the order of their
    places.
    """

    def __init__(self, symbols: np.ndarray, ends: np.ndarray, depth: int | None = None):
        self.ends = ends
        self.order = np.argsort(symbols, kind="stable")
        fresh = np.diff(symbols[self.order], prepend=-1) != 0
        rank = np.empty(len(symbols), np.int64)
        rank[self.order] = group_starts(fresh)
        self.ranks, self.widths, width = [rank], [1], 1
        while depth is None or width < depth:
            slots = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
            if not len(slots):
                break
            tied, rank = self.order[slots], self.ranks[-1]
            step = width if depth is None else min(width, depth - width)
            after = tied + step
            after = np.where(after < ends[tied], rank[np.minimum(after, len(rank) - 1)], -1)
            sort = np.lexsort((after, rank[tied]))
            tied, after = tied[sort], after[sort]
            self.order[slots] = tied
            fresh[slots] = (np.diff(rank[tied], prepend=-1) != 0) | (np.diff(after, prepend=-2) != 0)
            rank = rank.copy()
            rank[self.order] = group_starts(fresh)
            self.ranks.append(rank)
            width += step
            self.widths.append(width)

    def common_prefixes(self) -> np.ndarray:
        """How many symbols each suffix has in common with the one sorted before it."""
        common = np.zeros(len(self.order), np.int64)
        slots = np.arange(1, len(self.order))
        slots = slots[self.ranks[0][self.order[slots]] == self.ranks[0][self.order[slots - 1]]]
        one, two = self.order[slots], self.order[slots - 1]
        shared = np.zeros(len(slots), np.int64)
        for rank, width in zip(reversed(self.ranks), reversed(self.widths)):
            a, b = one + shared, two + shared
            same = (a < self.ends[one]) & (b < self.ends[two])
            same[same] = rank[a[same]] == rank[b[same]]
            shared[same] += width
        common[slots] = shared
        return common


def group_starts(fresh: np.ndarray) -> np.ndarray:
    """For each slot, the first slot of its group; groups begin where `fresh`."""
    return np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
