"""Drop lines that recur across documents, keeping the latest document's.

A line's key is the line without ASCII white space at its ends, A to Z in
lower case, held as two 64-bit hashes. Keys that many documents share go to
shards; each shard is a minimal perfect hash that leads to arrays with the
key's fingerprint, document count and last document. Documents send the
hashes of their lines to the shards and look them up there, so neither lines
nor texts are joined with each other. A shard that popular lines would
overload is copied, and its look-ups are dealt over the copies.

Null and empty texts are one empty line. Rows with the same id are one
document. Rows without an id neither count nor lose lines. Other columns pass
through.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import documents
from tillroll.llm.perfect_hash import PerfectHash
from tillroll.session import materialize

MIN_CHARS, MIN_DOCUMENTS = 20, 3
#: Look-ups that one task should get.
PER_TASK = 500_000
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that is long enough: its place and the two hashes of its key."""
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("line", "key"))
    return (lines.where(F.length("key") >= min_chars).withColumn("key", line_key(F.col("key")))
            .where(F.length("key") >= min_chars)
            .select("doc_id", "version", "line", F.xxhash64("key").alias("hash"),
                    F.xxhash64(F.lit("fingerprint"), "key").alias("fingerprint")))


def build_shard(keys: pd.DataFrame) -> pd.DataFrame:
    """One row that holds a shard's perfect hash and the arrays it leads to."""
    at = address(keys)
    index = PerfectHash.build(at)
    order = np.empty(len(keys), np.int64)
    order[index.slots(at)] = np.arange(len(keys))
    arrays = {c: keys[c].to_numpy("int64")[order].tobytes() for c in ("fingerprint", "documents", "last_doc")}
    return pd.DataFrame([{"shard": keys["shard"].iloc[0], "looked_up": int(keys["documents"].sum()),
                          "sizes": index.sizes.tobytes(), "bits": index.bits.tobytes(), **arrays}])


def address(rows: pd.DataFrame) -> np.ndarray:
    """Both hashes mixed, so that keys which share one of them still differ."""
    return (rows["hash"].to_numpy("int64").view("u8")
            + rows["fingerprint"].to_numpy("int64").view("u8") * np.uint64(3))


def look_up(shard: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """The lines that another document keeps."""
    if shard.empty or lines.empty:
        return lines.iloc[:0][["doc_id", "version", "line"]]
    row = shard.iloc[0]
    arrays = {c: np.frombuffer(row[c], "i8") for c in ("fingerprint", "last_doc")}
    slot = PerfectHash(np.frombuffer(row["sizes"], "i8"), np.frombuffer(row["bits"], "<u8")).slots(address(lines))
    drop = ((slot >= 0) & (arrays["fingerprint"][slot] == lines["fingerprint"].to_numpy())
            & (arrays["last_doc"][slot] != lines["doc_id"].to_numpy()))
    return lines.loc[drop, ["doc_id", "version", "line"]]


def without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Texts without the lines whose numbers are listed; null without a list."""
    for texts, dropped in batches:
        kept = []
        for text, numbers in zip(texts, dropped):
            if text is not None:
                gone = set(numbers.tolist())
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            kept.append(text)
        yield pd.Series(kept, dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`docs` (doc_id, text, ...) with the kept text and a column `dropped_lines`,
    the numbers of the lines taken out, null if there are none."""
    lines = line_hashes(docs, min_chars)
    seen = Observation()
    repeated = materialize(
        lines.groupBy("hash", "fingerprint")
        .agg(F.countDistinct("doc_id").alias("documents"), F.max("doc_id").alias("last_doc"))
        .observe(seen, F.sum("documents").alias("lines"))
        .where(F.col("documents") >= min_documents), "repeated-lines")
    shards = max(1, -(-(seen.get["lines"] or 0) // PER_TASK))
    shard = F.pmod("hash", F.lit(shards)).alias("shard")
    index = materialize(
        repeated.select("*", shard).groupBy("shard").applyInPandas(
            build_shard, "shard long, looked_up long, sizes binary, bits binary, "
                         "fingerprint binary, documents binary, last_doc binary"), "line-index")
    copies = index.select("shard", F.ceil(F.col("looked_up") / PER_TASK).alias("copies"))
    dealt = (lines.select("*", shard).join(copies, "shard")
             .withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies")))
    copied = index.select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("looked_up") / PER_TASK) - 1)).alias("copy"))
    dropped = (copied.groupBy("shard", "copy").cogroup(dealt.groupBy("shard", "copy"))
               .applyInPandas(look_up, "doc_id long, version long, line int")
               .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
               .agg(F.collect_list("line").alias("_dropped")))
    found = docs.join(dropped, (docs["doc_id"] == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_version")), "left")
    changed = F.pandas_udf(without_lines, "string")(F.when(F.col("_dropped").isNotNull(), docs["text"]), F.col("_dropped"))
    return found.select(
        *[F.coalesce(changed, docs["text"]).alias(c) if c == "text" else docs[c] for c in docs.columns if c != "dropped_lines"],
        F.col("_dropped").alias("dropped_lines"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the kept text."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = drop_repeated_lines(docs.withColumn("n_lines", F.size(F.split("text", "\n", -1)).cast("long")))
    return kept.select(
        "doc_id", "n_lines", F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))
