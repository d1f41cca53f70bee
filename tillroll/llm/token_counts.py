"""Count byte-pair tokens without producing identifiers.

A pre-token starts as one symbol per UTF-8 byte. Its adjacent pairs wait in a
heap ordered by merge rank, then position; a linked list over the symbols
tells the neighbours of a merged pair. Every merge removes one symbol, so the
count is the number of bytes less the number of merges.

Null texts count as empty, repeated rows are counted one by one, and columns
other than the text are never read.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import SAFE_BOUNDARY, documents, read_file, tokenizer_path

#: The pre-token pattern of byte-level BPE vocabularies.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces of text, and pre-tokens, whose counts a worker remembers; a memory is
#: emptied when full.
REMEMBERED = 600_000
#: Longer pieces are counted anew each time.
REMEMBERED_CHARS = 40
TOKEN_LIMIT = 512


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in a vocabulary file."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def remember(memory: dict[str, int], text: str, count: int) -> None:
    if len(text) <= REMEMBERED_CHARS:
        if len(memory) >= REMEMBERED:
            memory.clear()
        memory[text] = count


class PairCounter(dict):
    """Token counts of pieces of text, filled on first use."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        file = json.loads(vocabulary)
        merges = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self.symbols = byte_symbols()
        self.lengths: dict[str, int] = {}
        special = [t["content"] for t in file["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        lengths, count = self.lengths, 0
        for token in PRETOKEN.findall(piece):
            if (length := lengths.get(token)) is None:
                length = self.merged_length(token.encode())
                remember(lengths, token, length)
            count += length
        remember(self, piece, count)
        return count

    def merged_length(self, token: bytes) -> int:
        """Symbols left of one pre-token after all merges."""
        size, ranks = len(token), self.ranks
        parts: list[str | None] = [self.symbols[b] for b in token]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(parts, parts[1:]))
                if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        left = size
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= size or (parts[i], parts[j]) != pair:
                continue  # an earlier merge took one of the two
            parts[i], parts[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            left -= 1
            if k < size:
                before[k] = i
                pair = (parts[i], parts[k])
                if (rank := ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, i, pair))
            if (h := before[i]) >= 0:
                pair = (parts[h], parts[i])
                if (rank := ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, h, pair))
        return left

    def count(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token."""
        plain = self.special.split(text) if self.special else [text]
        total = len(plain) - 1
        for part in plain:
            if part:
                first, *others = SAFE_BOUNDARY.split(part)
                total += self[first] + sum(map(self.__getitem__, [" " + o for o in others]))
        return total


@lru_cache(maxsize=1)
def pair_counter(vocabulary: bytes) -> PairCounter:
    """The counter of this worker, kept from task to task."""
    return PairCounter(vocabulary)


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """The number of tokens of `text` under a byte-level BPE vocabulary (.json)."""
    vocabulary = spark.sparkContext.broadcast(read_file(vocabulary_path))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = pair_counter(vocabulary.value)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    tokens = token_count(spark, F.col("text"), tokenizer_path("byte_bpe_50k.json"))
    return documents(spark, folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
