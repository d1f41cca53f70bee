"""Words of many texts as flat arrays, so that no Python code runs per word.

A word is a run of anything but ASCII white space. Its 64-bit hash is the sum
of random numbers for its bytes, each times a power for its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 1_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
LOWER_CODES = CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


@dataclass
class Words:
    """The words of consecutive texts."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text begins in `data`, and the end
    first: np.ndarray  # number of each text's first word, and of all words
    starts: np.ndarray  # where each word begins in `data`
    ends: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def joined(self, text: int, keep: np.ndarray) -> bytes:
        """The words of a text that are marked in `keep`, with one space between."""
        begin, words = self.offsets[text], slice(self.first[text], self.first[text + 1])
        raw = self.data[begin:self.offsets[text + 1]].tobytes()
        spans = zip((self.starts[words][keep] - begin).tolist(), (self.ends[words][keep] - begin).tolist())
        return b" ".join([raw[a:b] for a, b in spans])


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of `x`."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, STEP, np.uint64))


def split_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of `texts` in blocks of whole texts; null has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield words_of(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first],
                       LOWER_CODES if lower else CODES)
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    visible = np.concatenate([[False], ~BLANK[data], [False]])
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins, stops = visible[1:-1] & ~visible[:-2], visible[1:-1] & ~visible[2:]
    begins[borders] = visible[1:-1][borders]
    stops[borders - 1] = visible[1:-1][borders - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    lengths = ends - starts
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        inside = data[visible[1:-1]]
        heads = np.cumsum(lengths) - lengths
        place = np.arange(len(inside)) - np.repeat(heads, lengths)
        hashes = mixed(np.add.reduceat(codes[inside] * powers(int(lengths.max()))[place], heads))
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, hashes)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each word on, as far as there are so many."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for place, power in enumerate(powers(size)):
        total += hashes[place:place + count] * power
    return mixed(total)
