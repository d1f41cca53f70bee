"""Reject texts that repeat themselves, by a suffix array over their words.

Neighbours in the array and their common prefixes give every maximal repeated
passage of a text. A text fails if passages of at least `LONG` words that
occur twice or more cover too much of it, or if one of them is too long. Short
texts and texts made of repeated three-word phrases fail before that.

Null texts and texts without words have no repeats and fail as too short.
Repeated rows are judged one by one; only the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.corpus import documents
from tillroll.llm.suffixes import SuffixArray
from tillroll.llm.words import BLANK, Words, split_words

MIN_WORDS, PHRASE, MAX_PHRASE_SHARE = 50, 3, 0.5
#: Words of a passage that counts as copied, the share of a text that such
#: passages may cover, and how much of it one passage may.
LONG, MAX_COVERED, MAX_LONGEST = 10, 0.4, 0.25
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_copied_words", "longest_repeat")


def repeated_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words in repeated phrases, words in long repeats, longest repeat."""
    text = words.text_of_word()
    if not len(text):
        return (np.zeros(len(words), np.int64),) * 3
    _, symbols = np.unique(words.hashes, return_inverse=True)
    _, symbols = np.unique(symbols + text * (symbols.max() + 1), return_inverse=True)
    array = SuffixArray(symbols, words.first[1:][text])
    common = array.common_prefixes()
    longest = np.empty(len(text), np.int64)
    longest[array.order] = np.maximum(common, np.append(common[1:], 0))

    def covered(least: int) -> np.ndarray:
        reach = np.where(longest >= least, np.arange(len(text)) + longest, 0)
        return per_text(np.maximum.accumulate(reach) > np.arange(len(text)), words.first)

    most = np.zeros(len(words), np.int64)
    np.maximum.at(most, text, longest)
    return covered(PHRASE), covered(LONG), most


def per_text(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of marks in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[first])


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def measure(words: Words) -> list[np.ndarray]:
    """The columns `FIELDS` for a block of texts."""
    data, offsets = words.data, words.offsets
    raw = data.tobytes()
    visible = ~BLANK[data] & ((data & 0xC0) != 0x80)
    return [np.diff(words.first), per_text(visible, offsets), per_text(SYMBOLS[data], offsets),
            np.array([repeated_lines(raw[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())], np.int64),
            *repeated_words(words)]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in FIELDS]))
def repetition(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Counts of words, symbols and repeats for each text."""
    for batch in texts:
        blocks = [measure(words) for words in split_words(batch)]
        columns = [np.concatenate(c) for c in zip(*blocks)] if blocks else [np.empty(0, np.int64)] * len(FIELDS)
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(FIELDS))


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the columns of `repetition`, `base_failed` and `kept`."""
    measured = docs.withColumn("_measured", repetition(F.col(text)))
    measured = measured.select(*docs.columns, "_measured.*")
    too_short = F.col("n_words") < MIN_WORDS
    phrases = F.col("n_repeat_words") > MAX_PHRASE_SHARE * F.col("n_words")
    copied = ((F.col("n_copied_words") > MAX_COVERED * F.col("n_words"))
              | (F.col("longest_repeat") > MAX_LONGEST * F.col("n_words")))
    return (measured.withColumn("base_failed", too_short | phrases)
            .withColumn("kept", ~F.col("base_failed") & ~copied))


def document_repetition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it is worth keeping."""
    return judge(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_copied_words", "longest_repeat")
