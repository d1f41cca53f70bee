"""A compressed full-text index (FM-index) over passages of equal words.

It holds the words before each suffix in sorted order as a wavelet tree of
packed bits, and marks where suffixes begin to differ within a window's
length. Reading a passage backwards takes one step in the tree per word.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.suffixes import SuffixArray


class Bits:
    """Packed bits with the number of set bits before any place."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, place: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[place >> 6] + np.bitwise_count(self.words[place >> 6] & below)


class WaveletTree:
    """Counts a symbol before a place, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(symbols.max(initial=1)).bit_length())):
            set_bits = symbols >> bit & 1 == 1
            self.levels.append((bit, Bits(set_bits), len(symbols) - int(set_bits.sum())))
            symbols = np.concatenate([symbols[~set_bits], symbols[set_bits]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        first = np.zeros_like(place)
        for bit, bits, zeros in self.levels:
            high = symbol >> bit & 1 == 1
            ones, ones_first = bits.rank(place), bits.rank(first)
            place = np.where(high, zeros + ones, place - ones)
            first = np.where(high, zeros + ones_first, first - ones_first)
        return place - first


class PassageIndex:
    """Passages, given as consecutive runs of symbols from 1 on in one array."""

    def __init__(self, symbols: np.ndarray, first: np.ndarray, window: int):
        ends = np.repeat(first[1:], np.diff(first))
        suffixes = SuffixArray(symbols, ends, depth=window)
        before = np.append(0, symbols[:-1])
        before[first[:-1]] = 0
        self.window, self.tree = window, WaveletTree(before[suffixes.order])
        self.smaller = np.searchsorted(np.sort(symbols), np.arange(symbols.max(initial=0) + 2))
        # Suffixes of one word come before longer ones and follow no other suffix.
        self.longer = self.smaller + np.bincount(symbols[first[1:] - 1], minlength=len(self.smaller))
        common = suffixes.common_prefixes()
        self.groups = np.append(np.flatnonzero(common < window), len(symbols))
        self.wider = np.append(np.flatnonzero(common < window - 1), len(symbols))
        self.earliest = np.minimum.reduceat(suffixes.order, self.groups[:-1])

    def earliest_matches(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where each place's window first occurs in the index; -1 without a full window.

        The passages read must be among those indexed.
        """
        found = np.full(len(symbols), -1, np.int64)
        size = np.diff(first)
        low, high = np.zeros((2, len(size)), np.int64)
        for step in range(1, size.max(initial=0) + 1):
            live = np.flatnonzero(size >= step)
            place, a, b = first[1:][live] - step, low[live], high[live]
            if step > self.window:  # forget the last word, to stay within a window
                group = np.searchsorted(self.wider, a, "right")
                a, b = self.wider[group - 1], self.wider[group]
            symbol = symbols[place]
            if step == 1:
                low[live], high[live] = self.smaller[symbol], self.smaller[symbol + 1]
            else:
                low[live] = self.longer[symbol] + self.tree.rank(symbol, a)
                high[live] = self.longer[symbol] + self.tree.rank(symbol, b)
            if step >= self.window:
                found[place] = self.earliest[np.searchsorted(self.groups, low[live], "right") - 1]
        return found
