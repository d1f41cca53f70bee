"""Identify languages with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds its
letters' vectors, each permuted by its place in the n-gram; a text's vector
bundles (adds) those of its n-grams. A language's prototype bundles the
unit-length vectors of its training texts, less what all languages share.
A text gets the language of the prototype with the largest cosine.

Texts that are null or have no letters, and all texts where there is nothing
to learn from, get `und` with score 0. Ties go to the language first in
alphabetical order. Repeated rows are predicted one by one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import documents, held_out

DIMENSIONS = 1024
GRAM = 3
#: Letters share this many random vectors: a to z have their own, all others
#: are dealt over the rest; vector 0 stands for anything between words.
SYMBOLS = 64
#: Texts whose n-grams are counted in one matrix.
BATCH = 64
UNKNOWN = "und"


def symbol_table() -> np.ndarray:
    """Symbol of each code point; 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.int32)
    for code in range(len(table)):
        if chr(code).isalpha():
            lower = ord(chr(code).lower()[0])
            table[code] = lower - 96 if lower < 128 else 27 + lower * 40503 % (SYMBOLS - 27)
    return table


def place_vectors() -> list[np.ndarray]:
    """Each place's letter vectors: the same random vectors, permuted once more."""
    rng = np.random.default_rng(20)
    vectors = rng.choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    shuffle = rng.permutation(DIMENSIONS)
    places = [vectors]
    for _ in range(GRAM - 1):
        places.append(places[-1][:, shuffle])
    return places


class Encoder:
    """Turns texts into bundled n-gram vectors of unit length."""

    def __init__(self) -> None:
        self.symbols, self.places = symbol_table(), place_vectors()

    def grams(self, text: str) -> np.ndarray:
        """Codes of a text's n-grams that hold a letter."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        symbols = self.symbols[points]
        if not symbols.any():
            return np.empty(0, np.int32)
        between = symbols == 0  # one gap between words, however long
        symbols = np.concatenate([[0], symbols[~(between & np.roll(between, 1))], [0]])
        codes = np.zeros(len(symbols) - GRAM + 1, np.int32)
        for place in range(GRAM):
            codes = codes * SYMBOLS + symbols[place:place + len(codes)]
        return codes

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        """One row per text, all 0 where a text has no letters."""
        found = [self.grams(t) if t else np.empty(0, np.int32) for t in texts]
        row = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        every = np.concatenate(found)
        column = np.zeros(SYMBOLS ** GRAM, np.int64)
        column[every] = 1
        codes = np.flatnonzero(column)
        column[codes] = np.arange(len(codes))
        counts = np.bincount(row * len(codes) + column[every], minlength=len(texts) * len(codes))
        bound = np.ones((len(codes), DIMENSIONS), np.int8)
        for place in range(GRAM):
            bound *= self.places[place][codes // SYMBOLS ** (GRAM - 1 - place) % SYMBOLS]
        bundled = counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
        return unit(bundled)

    def batches(self, texts: pd.Series) -> Iterator[np.ndarray]:
        for start in range(0, len(texts), BATCH):
            yield self.vectors(texts.iloc[start:start + BATCH].tolist())


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """The prototype of every language in `labelled`.

    Each task bundles its texts per language, so the driver adds up one short
    vector per task and language, whatever the number of texts.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for rows in encoder.batches(texts):
                    sums[name] = sums.get(name, 0) + rows.sum(axis=0, dtype=np.float64)
        place = np.arange(DIMENSIONS)
        for name, total in sums.items():
            yield pd.DataFrame({"lang": name, "place": place, "value": total})

    sums = (labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
            .select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
            .mapInPandas(bundle, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v"))
            .select("lang", "v.value").orderBy("lang").collect())
    if not sums:
        return {}
    rows = unit(np.array([row.value for row in sums]))
    if len(rows) > 1:
        rows = unit(rows - rows.mean(axis=0))
    return {row.lang: vector.tolist() for row, vector in zip(sums, rows)}


def identify(spark: SparkSession, text: Column, prototypes: dict[str, list[float]]) -> Column:
    """A struct of `lang_pred` and `score` (cosine, at least 0) for each text."""
    shared = spark.sparkContext.broadcast(prototypes)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder()
        names = np.array([*shared.value, UNKNOWN], dtype=object)
        profiles = np.array([*shared.value.values()]).reshape(-1, DIMENSIONS).T
        for texts in batches:
            found, scores = [], []
            for rows in encoder.batches(texts):
                cosines = rows @ profiles if len(names) > 1 else np.zeros((len(rows), 1))
                known = rows.any(axis=1) & (len(names) > 1)
                found.append(np.where(known, cosines.argmax(axis=1), len(names) - 1))
                scores.append(np.where(known, cosines.max(axis=1).clip(0, 1), 0.0))
            yield pd.DataFrame({"lang_pred": names[np.concatenate(found)],
                                "score": np.concatenate(scores)})

    return predict(text)


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned outside the held-out third."""
    table = documents(spark, folder)
    prototypes = learn_prototypes(table.where(~held_out(F.col("doc_id"))))
    return table.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        identify(spark, F.col("text"), prototypes).alias("found"),
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")
