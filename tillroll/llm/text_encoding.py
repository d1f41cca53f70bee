"""Encode texts to byte-level BPE ids and decode ids back to bytes.

The tiktoken library does both, from a local rank file. Long texts are first
cut at safe boundaries, which keeps its pattern matching and merging short
and changes no id. Decoding joins raw token bytes, so it restores any text.
Its pattern matching fails on very long runs of white space, so these are
taken out first and encoded as the single pieces that the pattern would give.

Null texts encode as empty, repeated rows are encoded one by one, and columns
other than the text are never read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import blocks, documents, read_file, tokenizer_path

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters encoded in one call at least, where a text has that many.
BLOCK_CHARS = 50_000
LONG_BLANK = regex.compile(r"\p{White_Space}{10000,}")


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding without special tokens from the lines of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in pairs})


def block_ids(codec: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text whose length is no concern, white space aside."""
    ids, start = [], 0
    for run in LONG_BLANK.finditer(text) if len(text) >= 10_000 else ():
        # The last blank of a run in front of something visible belongs to what follows.
        end = run.end() - (run.end() < len(text))
        ids += codec.encode_ordinary(text[start:run.start()])
        ids += codec._encode_single_piece(text[run.start():end])
        start = end
    return ids + codec.encode_ordinary(text[start:])


def encode_text(codec: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.array([i for block in blocks(text, BLOCK_CHARS) for i in block_ids(codec, block)], dtype="<u4")


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The ids of `text` as little-endian unsigned 32-bit integers."""
    ranks = spark.sparkContext.broadcast(read_file(ranks_path))

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(ranks.value)
        for batch in texts:
            yield pd.Series([encode_text(codec, t).tobytes() for t in batch], dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that `ids`, as `encode` returns them, stand for."""
    ranks = spark.sparkContext.broadcast(read_file(ranks_path))

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(ranks.value)
        for batch in batches:
            yield pd.Series([codec.decode_bytes(np.frombuffer(b or b"", "<u4").tolist())
                             for b in batch], dtype=object)

    return raw(ids)


def encoding_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = documents(spark, folder).select("doc_id", encode(spark, F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("ids"), path), 256).alias("decoded_sha256"))
