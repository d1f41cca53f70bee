"""Turn a folder of documents into packed training sequences.

Toxic documents are rejected, then lines and passages that recur and near
copies of documents are removed, and what is left is packed. Each stage takes
the documents that the one before it kept, stored as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import corpus, line_dedup, near_dedup, packing, passage_dedup, toxicity
from tillroll.session import materialize


def changed(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with a new text, in their old columns."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.learn_from_labels(docs, corpus.table(spark, folder, "labels"))
    scored = docs.withColumn("_found", toxicity.score(spark, F.col("text"), model))
    return scored.where(F.col("_found.score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that a later document has too."""
    return changed(line_dedup.drop_repeated_lines(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.group_near_duplicates(docs).where("kept").select(*docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that occur earlier."""
    return changed(passage_dedup.drop_repeated_passages(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.pack(docs, corpus.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_copies),
    ("passage_dedup", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = corpus.documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
