"""Remove passages that occur earlier in the corpus, word by word.

A window of 20 words is repeated if the same words start earlier: in a
document with a smaller id, or before it in the same document. Every word of a
repeated window goes.

Equal windows share their anchor, the smallest hash among their runs of five
words. Consecutive windows around one anchor form a passage, and passages meet
by their anchors; anchors that occur once need no more work. Of equal
passages all but the earliest go. Different passages with a common anchor are
put into compressed full-text indexes, one per shard of anchors, and streamed
through them to find the windows that start earlier. Anchors with too many
different passages for one shard are resolved window by window.

Null texts have no words. Repeated rows are one document; of several texts
with one id the order is by a hash. Rows without an id keep their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.llm.corpus import documents
from tillroll.llm.fm_index import PassageIndex
from tillroll.llm.words import STEP, Words, gram_hashes, mixed, powers, split_words
from tillroll.session import materialize

WINDOW, GRAM = 20, 5
#: Passages of a shard, about, and of an anchor, at most.
PER_SHARD, PER_ANCHOR = 40_000, 20_000
PLACE = "doc_id long, version int, start int, windows int"
NAMES = ["anchor", "digest", "doc_id", "version", "start", "windows"]


def first_smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Where the smallest of the `size` values from each place on is found first."""
    def lower(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[left] <= values[right], left, right)

    place, width = np.arange(len(values)), 1
    while 2 * width <= size:
        place, width = lower(place[:-width], place[width:]), 2 * width
    rest = size - width
    return lower(place[:-rest], place[rest:]) if rest else place


def digests(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to its end."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes)))])
    back = np.cumprod(np.full(len(hashes) + 1, pow(int(STEP), -1, 2**64), np.uint64))
    return mixed((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def passages(words: Words) -> tuple[np.ndarray, ...]:
    """Text, first word, windows, anchor and digest of every passage.

    All windows of a passage have the same occurrence of the anchor as their
    first, so no two of them are equal.
    """
    text = words.text_of_word()
    if len(text) < WINDOW:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    grams = gram_hashes(words.hashes, GRAM)
    anchor = first_smallest(grams, WINDOW - GRAM + 1)
    place = np.flatnonzero(text[:len(anchor)] == text[WINDOW - 1:])
    anchor, text = anchor[place], text[place]
    begin = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    windows = np.diff(np.append(begin, len(place)))
    start = place[begin]
    digest = digests(words.hashes, start, start + windows + WINDOW - 1)
    return text[begin], start - words.first[text[begin]], windows, grams[anchor[begin]], digest


def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for words in split_words(batch["text"]):
            text, start, windows, anchor, digest = passages(words)
            at = pa.array(text + row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), batch["doc_id"].take(at),
                 batch["version"].take(at), pa.array(start, pa.int32()), pa.array(windows, pa.int32())], names=NAMES)
            row += len(words)


def with_common_anchors(found: DataFrame) -> DataFrame:
    """Passages whose anchor occurs more than once.

    They are counted in place, as a join with the counts would have to find all
    passages a second time.
    """
    return found.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1").drop("n")


def later_copies(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first of each set of equal passages, and all others."""
    place = F.struct("doc_id", "start", "version")
    first = found.groupBy("anchor", "digest").agg(F.min(place).alias("first"), F.min("windows").alias("windows"))
    copies = found.join(first.drop("windows"), ["anchor", "digest"]).where(place != F.col("first"))
    return first.select("anchor", "digest", "first.*", "windows"), copies.select("doc_id", "version", "start", "windows")


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the listed passages of each text."""
    for batch in batches:
        row = 0
        for words in split_words(batch["text"]):
            raw = words.data.tobytes()
            for text in range(len(words)):
                listed = batch["listed"][row + text].as_py()
                begin = [words.first[text] + p["start"] for p in listed]
                end = [b + p["windows"] + WINDOW - 2 for b, p in zip(begin, listed)]
                yield pa.RecordBatch.from_pylist([
                    {"anchor": p["anchor"], "doc_id": batch["doc_id"][row + text].as_py(),
                     "version": batch["version"][row + text].as_py(), "start": p["start"],
                     "words": raw[words.starts[a]:words.ends[b]].decode()} for p, a, b in zip(listed, begin, end)],
                    pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("version", pa.int32()),
                               ("start", pa.int32()), ("words", pa.string())]))
            row += len(words)


def search_shard(table: pa.Table) -> pa.Table:
    """Windows of a shard's passages that start earlier in the shard."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("version", "ascending")]).combine_chunks()
    blocks = list(split_words(table["words"].combine_chunks()))
    hashes = np.concatenate([b.hashes for b in blocks])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b.first) for b in blocks]))])
    symbols = np.unique(hashes, return_inverse=True)[1] + 1
    match = PassageIndex(symbols, first, WINDOW).earliest_matches(symbols, first)
    place = np.arange(len(symbols))
    # A window may be in two passages of one document that overlap.
    passage = np.repeat(np.arange(len(table)), np.diff(first))
    doc, version, start = (table[c].to_numpy() for c in ("doc_id", "version", "start"))
    at, other = start[passage] + place - first[passage], passage[match]
    same = (doc[other] == doc[passage]) & (version[other] == version[passage]) & (start[other] + match - first[other] == at)
    hit = (match >= 0) & (match < place) & ~same
    return pa.table({"doc_id": doc[passage[hit]], "version": version[passage[hit]],
                     "start": pa.array(at[hit], pa.int32()), "windows": pa.array(np.ones(hit.sum()), pa.int32())})


def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the given passages as a passage of its own."""
    for batch in batches:
        row = 0
        for words in split_words(batch["words"]):
            text = words.text_of_word()
            start = np.flatnonzero(text[:max(len(text) - WINDOW + 1, 0)] == text[WINDOW - 1:])
            at, digest = text[start], digests(words.hashes, start, start + WINDOW)
            check = mixed(digests(mixed(words.hashes), start, start + WINDOW))
            yield pa.RecordBatch.from_arrays(
                [pa.array(check.view(np.int64)), pa.array(digest.view(np.int64)), batch["doc_id"].take(pa.array(at + row)),
                 batch["version"].take(pa.array(at + row)),
                 pa.array(batch["start"].to_numpy()[at + row] + start - words.first[at], pa.int32()),
                 pa.array(np.ones(len(at)), pa.int32())], names=NAMES)
            row += len(words)


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]))
def without_passages(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Texts without the words of the given windows; what is between words stays."""
    for texts, listed in batches:
        row, found = 0, [[], [], []]
        for words in split_words(texts):
            spans = listed.slice(row, len(words))
            owner = np.repeat(np.arange(len(words)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            spans, edge = spans.flatten(), np.zeros(len(words.starts) + 1, np.int64)
            if len(owner):
                start = words.first[owner] + spans.field("start").to_numpy()
                np.add.at(edge, start, 1)
                np.add.at(edge, start + spans.field("windows").to_numpy() + WINDOW - 1, -1)
            gone = np.cumsum(edge[:-1]) > 0
            follow = np.append(words.starts[1:], len(words.data))
            text = words.text_of_word()
            follow = np.minimum(follow, words.offsets[1:][text])
            drop = np.zeros(len(words.data) + 1, np.int64)
            np.add.at(drop, words.starts[gone], 1)
            np.add.at(drop, follow[gone], -1)
            keep = np.cumsum(drop[:-1]) == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
            found[0].append(pa.LargeStringArray.from_buffers(
                len(words), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep])).cast(pa.string()))
            found[1].append(pa.array(np.diff(words.first), pa.int64()))
            found[2].append(pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]), pa.int64()))
            row += len(words)
        kinds = (pa.string(), pa.int64(), pa.int64())
        yield pa.StructArray.from_arrays([pa.concat_arrays([pa.array([], k), *f]) for k, f in zip(kinds, found)],
                                         names=["text", "n_words", "n_removed"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Places of windows that start earlier, as runs of `windows` windows."""
    found = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "version", "text").mapInArrow(
        find_passages, "anchor long, digest long, " + PLACE)
    met = materialize(with_common_anchors(found), "met-passages")
    first, copies = later_copies(met)
    first = materialize(first, "first-passages")
    different = first.groupBy("anchor").agg(F.count("*").alias("passages")).where("passages > 1")
    listed = (first.join(different, "anchor").groupBy("doc_id", "version")
              .agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("listed")))
    texts = materialize(
        docs.select("doc_id", "version", "text").join(listed, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
        .mapInArrow(cut_out, "anchor long, doc_id long, version int, start int, words string")
        .join(different, "anchor"), "different-passages")
    shards = max(1, texts.count() // PER_SHARD)
    searched = (texts.where(F.col("passages") <= PER_ANCHOR).drop("passages")
                .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInArrow(search_shard, PLACE))
    _, single = later_copies(texts.where(F.col("passages") > PER_ANCHOR).drop("passages").mapInArrow(
        single_windows, "anchor long, digest long, " + PLACE))
    return copies.unionByName(searched).unionByName(single)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, ...) with the kept text, n_words and n_removed."""
    versioned = docs.withColumn("version", F.hash("text"))
    spans = (repeated_windows(versioned).groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
             .agg(F.collect_list(F.struct("start", "windows")).alias("_spans")))
    docs = docs.withColumn("_hash", F.hash("text"))
    joined = docs.join(spans, (docs["doc_id"] == F.col("_id")) & (docs["_hash"] == F.col("_version")), "left")
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed", "_hash")]
    return joined.select(*[docs[c] for c in others], docs["text"].isNull().alias("_null"), without_passages(docs["text"], "_spans").alias("_kept")).select(
        *[F.when(~F.col("_null"), F.col("_kept.text")).alias("text") if c == "text" else F.col(c)
          for c in docs.columns if c in others or c == "text"], "_kept.n_words", "_kept.n_removed")


def document_passage_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the words kept."""
    kept = drop_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    # Most words have a single space between them already, so only other gaps are replaced.
    gap = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), gap, " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
