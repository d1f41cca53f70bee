"""Helpers shared by the corpus operators: tables, folds, text boundaries."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A token never spans a single space that a visible character follows, so a
#: text may be cut in front of such spaces without changing its tokens.
SAFE_BOUNDARY = re.compile(r" (?=\S)")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def blocks(text: str, size: int) -> Iterator[str]:
    """Cut a text at safe boundaries into blocks of at least `size` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]
