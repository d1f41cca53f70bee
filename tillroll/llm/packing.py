"""Pack documents into training sequences along a space-filling curve.

Each word adds a random +1 or -1 to a few coordinates of its document, so
documents with similar words lie near each other. The documents are sorted by
their place on a Hilbert curve through these coordinates and cut into full
sequences in that order. What is left at the end of a partition fills
sequences whose lengths are powers of two, so nothing is padded.

A null text is empty and, like every document, ends with the separator id.
Repeated rows are packed one by one. Ties on the curve are ordered by document
id, then text, so copies never need to be in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.llm.corpus import SAFE_BOUNDARY, documents, read_file, tokenizer_path
from tillroll.llm.hilbert import hilbert_keys
from tillroll.llm.text_encoding import PATTERN, block_ids
from tillroll.llm.token_counts import byte_symbols
from tillroll.llm.words import split_words

LENGTH, SEPARATOR = 1024, 0
DIMENSIONS, BITS = 4, 8
#: Pieces of text whose ids a worker remembers, and their length at most.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40
#: Sequences of one partition are numbered from its number times this.
SPAN = 1 << 36
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@F.arrow_udf(LongType())
def curve_key(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The place of each text on the curve."""
    for batch in texts:
        keys = [np.empty(0, np.int64)]
        for words in split_words(batch, lower=True):
            count = np.maximum(np.diff(words.first), 1)
            cells = np.empty((len(words), DIMENSIONS))
            for d in range(DIMENSIONS):
                signs = (words.hashes >> np.uint64(d) & np.uint64(1)).astype(np.int64) * 2 - 1
                cells[:, d] = np.diff(np.concatenate([[0], np.cumsum(signs)])[words.first]) / np.sqrt(count)
            # Coordinates of unrelated texts spread over about -4 to 4.
            cells = ((np.tanh(cells / 2) + 1) / 2 * (2**BITS - 1)).astype(np.int64)
            keys.append(hilbert_keys(cells, BITS))
        yield pa.array(np.concatenate(keys))


class TokenMemory(dict):
    """Token ids of pieces of text as little-endian 32-bit integers."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        file = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
        ranks = {bytes(byte[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        self.codec = tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = {s: np.array([i], "<u4").tobytes() for s, i in special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(block_ids(self.codec, piece), "<u4").tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        found = []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                first, *others = SAFE_BOUNDARY.split(part)
                found += [self[first], *map(self.__getitem__, [" " + o for o in others])]
        return b"".join(found)


def cut(total: int, length: int) -> list[int]:
    """Lengths of the sequences that hold the last `total` ids without padding."""
    return [1 << bit for bit in reversed(range(length.bit_length())) if total >> bit & 1]


class Packer:
    """Cuts a stream of documents into sequences of `length` ids."""

    def __init__(self, first_sequence: int, length: int):
        self.sequence, self.length, self.filled = first_sequence, length, 0
        self.open: list[tuple] = []  # pieces of the sequence that isn't full yet

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        """The pieces of all sequences that this document fills."""
        total, start = len(ids) // 4, 0
        while start < total:
            size = min(total - start, self.length - self.filled)
            self.open.append((doc_id, start, size, ids[4 * start:4 * (start + size)], total, self.sequence, self.filled))
            start, self.filled = start + size, self.filled + size
            if self.filled == self.length:
                yield from self.open
                self.sequence, self.filled, self.open = self.sequence + 1, 0, []

    def rest(self) -> Iterator[tuple]:
        """The pieces left over, dealt anew over shorter sequences."""
        pieces, self.open = self.open[::-1], []
        for size in cut(self.filled, self.length):
            filled = 0
            while filled < size:
                doc_id, start, length, ids, total, *_ = pieces.pop()
                taken = min(length, size - filled)
                yield doc_id, start, taken, ids[:4 * taken], total, self.sequence, filled
                if taken < length:
                    pieces.append((doc_id, start + taken, length - taken, ids[4 * taken:], total))
                filled += taken
            self.sequence += 1


def pack(docs: DataFrame, vocabulary_path: str, length: int = LENGTH, separator: int = SEPARATOR) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    `length` must be a power of two. Sequence numbers are unique within one
    evaluation; store the result before reading it more than once.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_file(vocabulary_path))
    end = np.array([separator], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = TokenMemory(vocabulary.value)
        packer = Packer(TaskContext.get().partitionId() * SPAN, length)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += packer.add(doc_id, memory.encode(text.as_py() or "") + end)
            yield as_batch(rows)
        yield as_batch(list(packer.rest()))

    ordered = (docs.select("doc_id", "text", curve_key("text").alias("key"))
               .repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "text"))
    return ordered.select("doc_id", "text").mapInArrow(pieces, SCHEMA)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    columns = list(zip(*rows)) or [()] * len(kinds)
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def document_packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, with a checksum of their ids."""
    packed = pack(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
