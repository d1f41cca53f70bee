"""Group near-duplicate documents by bottom-k sketches of their word shingles.

A text's set holds its distinct runs of five words, A to Z in lower case. Its
sketch keeps the smallest hashes of the set. Inverted lists of these values
bring similar texts together: as two such texts share much of their sketches,
each text only needs its rarest values as lists, so passages that many texts
share make no long lists. The sketches of two texts together estimate their
similarity; texts that may be similar form candidate groups, in which the full
sets are compared.

Texts with equal sets are compared as one. Texts with fewer than five words
are one shingle; null texts and texts without words are alone. Rows with the
same id belong together; rows without an id are alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillroll.llm.blocks import comparable, smallest_reachable
from tillroll.llm.corpus import documents
from tillroll.llm.words import Words, gram_hashes, mixed, split_words
from tillroll.operators.graph import connected_components
from tillroll.session import materialize

SHINGLE, PERCENT = 5, 75
#: Hashes that a sketch keeps.
KEPT = 48
#: Standard deviations by which a sketch may miss the true similarity.
SLACK = 4.5
#: Members and shingles that are compared in one task at most.
LIST_MEMBERS, GROUP_SHINGLES = 2000, 2_000_000


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The sorted sets of all texts in one array, and where each set begins."""
    counts, text = np.diff(words.first), words.text_of_word()
    grams = gram_hashes(words.hashes, SHINGLE)
    whole = text[:len(grams)] == text[SHINGLE - 1:] if len(grams) else np.zeros(0, bool)
    values, owner = grams[whole], text[:len(grams)][whole]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    rest = [gram_hashes(words.hashes[words.first[i]:words.first[i + 1]], counts[i])[0] + np.uint64(counts[i]) for i in short]
    values, owner = np.concatenate([values, np.array(rest, np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = (np.diff(values, prepend=np.uint64(0)) != 0) | (np.diff(owner, prepend=-1) != 0)
    values, owner = values[fresh], owner[fresh]
    return values, np.searchsorted(owner, np.arange(len(words) + 1))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in ("shingles", "digest", "check")]
                        + [StructField("sketch", ArrayType(LongType()))]))
def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size and two digests of each text's set, and its smallest hashes in order."""
    for batch in texts:
        found = [pa.array([], pa.struct([("shingles", pa.int64()), ("digest", pa.int64()), ("check", pa.int64()),
                                         ("sketch", pa.list_(pa.int64()))]))]
        for words in split_words(batch, lower=True):
            values, first = shingle_sets(words)
            sizes = np.diff(first)
            sums = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values + np.uint64(salt)))])[first])
                    for salt in (1, 2)]
            low = np.arange(len(values)) - np.repeat(first[:-1], sizes) < KEPT
            starts = np.concatenate([[0], np.cumsum(np.minimum(sizes, KEPT))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(starts, pa.array(values[low].view(np.int64)))
            columns = [pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums), lists]
            found.append(pa.StructArray.from_arrays(columns, names=["shingles", "digest", "check", "sketch"]))
        yield pa.concat_arrays(found)


def flat(lists: pa.ChunkedArray | list) -> tuple[np.ndarray, np.ndarray]:
    """All values of ragged rows, and the row of each."""
    rows = lists if isinstance(lists, list) else list(lists.to_numpy())
    return np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])


def common_values(values: np.ndarray, row: np.ndarray, rows: int, chunk: int = 4096) -> np.ndarray:
    """How many values each two rows have in common."""
    _, column, often = np.unique(values, return_inverse=True, return_counts=True)
    shared = often[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[shared][order]
    common = np.zeros((rows, rows), np.float32)
    for start in range(0, column.max(initial=-1) + 1, chunk):
        part = slice(*np.searchsorted(column, [start, start + chunk]))
        held = np.zeros((rows, chunk), np.float32)
        held[row[part], column[part] - start] = 1
        common += held @ held.T
    return common


def maybe_similar(table: pa.Table) -> pa.Table:
    """Members of one list that sketches can't tell apart, as stars.

    Sketches that hold the whole of both sets decide exactly."""
    values, row = flat(table["sketch"])
    values, members = values.view(np.uint64), table.num_rows
    complete = table["shingles"].to_numpy() <= KEPT
    ends = np.cumsum(np.bincount(row, minlength=members))
    reach = np.where(complete, np.uint64(2**64 - 1), values[ends - 1])
    below = np.stack([np.searchsorted(values[a:b], reach, "right") for a, b in zip(ends - np.diff(ends, prepend=0), ends)])
    common = common_values(values, row, members)
    union = below + below.T - common
    share = PERCENT / 100
    estimated = common / union >= share - SLACK * np.sqrt(share * (1 - share) / union)
    exact = 100 * common >= PERCENT * union
    return stars(table, np.where(complete[:, None] & complete, exact, estimated))


def stars(table: pa.Table, found: np.ndarray) -> pa.Table:
    """Each linked member with the first member it is connected to."""
    members, root = table["first"].to_numpy(), smallest_reachable(found & comparable(table["block"].to_numpy()))
    linked = root != np.arange(len(root))
    return pa.table({"src": members[linked], "dst": members[root[linked]]})


def similar(table: pa.Table) -> pa.Table:
    """Members of one candidate group whose full sets are similar, as stars."""
    sets = []
    for words in split_words(table["text"].combine_chunks(), lower=True):
        values, first = shingle_sets(words)
        sets += np.split(values, first[1:-1])
    sizes = np.array([len(s) for s in sets])
    common = common_values(*flat(sets), len(sets)).astype(np.int64)
    return stars(table, 100 * common >= PERCENT * (sizes[:, None] + sizes - common))


def links_in_groups(members: DataFrame, group: str, sizes: DataFrame, weight: Column, most: int,
                    compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Pairs (src, dst) that connect all members of a group that `compare` finds similar.

    `sizes` has each group and what its members weigh; more than `most` don't
    fit into one task. Such groups are mostly copies of one text, so all their
    members are compared with the first one, in as many tasks as needed, and
    only those unlike it are then compared with all others.
    """
    def found(rows: DataFrame, *keys: str) -> DataFrame:
        def run(table: pa.Table) -> pa.Table:
            links = compare(table)
            return links.append_column("in", pa.array([table[group][0].as_py()] * links.num_rows, pa.int64()))

        return rows.groupBy(group, *keys).applyInArrow(run, "src long, dst long, in long")

    large = materialize(sizes.where(F.col("size") > most).select(
        F.col(group), F.ceil(2 * F.col("size") / most).alias("cells")), "large-groups")
    if large.isEmpty():
        return found(members.withColumn("block", F.lit(0))).drop("in")
    small = members.join(large, group, "left_anti").withColumn("block", F.lit(0))
    heads = members.join(large, group, "left_semi").groupBy(group).agg(F.min("first").alias("head"))
    spread = members.join(large.join(heads, group), group).withColumn("cell", F.pmod(F.xxhash64("first"), "cells"))
    every, is_head = F.sequence(F.lit(0).cast("long"), F.col("cells") - 1), F.col("first") == F.col("head")
    like_head = materialize(found(
        spread.withColumn("cell", F.explode(F.when(is_head, every).otherwise(F.array("cell"))))
        .withColumn("block", is_head.cast("int")), "cell"), "near-links")
    known = like_head.select(F.col("in").alias(group), F.explode(F.array("src", "dst")).alias("first")).distinct()
    others = spread.join(known, [group, "first"], "left_anti")
    rows = others.groupBy(group).agg(F.ceil(2 * F.sum(weight) / most).alias("rows"))
    grid = (spread.join(rows, group).withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)))
            .withColumn("block", F.lit(0)).unionByName(
        others.join(rows, group).withColumn("row", F.pmod(F.xxhash64("first", "head"), "rows"))
        .withColumn("cell", F.explode(every)).withColumn("block", F.lit(1))))
    return found(small).unionByName(like_head).unionByName(found(grid, "cell", "row")).drop("in")


def candidate_links(classes: DataFrame) -> DataFrame:
    """Pairs (src, dst) that connect all classes which may be similar."""
    values = classes.select("first", "digest", F.explode("sketch").alias("value"))
    often = materialize(values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1"), "shared-values")
    # Of `size` values, similar texts share `least` or more, so they also share
    # one of the `size - least + 1` rarest; values that only one text has are
    # the rarest of all and need no list.
    # The number is exact where no similar text is too long for its sketch.
    size, share = F.size("sketch"), PERCENT / 100
    least = F.when(100 * size <= PERCENT * KEPT, F.ceil(PERCENT * size / 100)).otherwise(
        F.greatest(F.floor(size * share - SLACK * F.sqrt(size * share * (1 - share))), F.lit(1)))
    rarest = (values.join(often, "value").groupBy("first", "digest")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("shared")))
    lists = (classes.join(rarest, ["first", "digest"])
             .withColumn("lists", size - least + 1 - (size - F.size("shared")))
             .where("lists > 0")
             .select("first", "shingles", "sketch", F.explode(F.slice("shared", F.lit(1), F.col("lists").cast("int"))).alias("s"))
             .select("first", "shingles", "sketch", F.col("s.value").alias("value")))
    sizes = often.select("value", F.col("texts").alias("size"))
    return links_in_groups(lists, "value", sizes, F.lit(1), LIST_MEMBERS, maybe_similar).distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, ...) with n_shingles, component_id and kept."""
    key = ["shingles", "digest", "check"]
    versioned = docs.withColumn("_version", F.xxhash64("text"))
    sketched = materialize(
        versioned.select("doc_id", "_version", sketch("text").alias("s")).select("doc_id", "_version", "s.*"), "sketches")
    classes = materialize(
        sketched.where("doc_id IS NOT NULL AND shingles > 0")
        .groupBy(*key).agg(F.min_by("sketch", "doc_id").alias("sketch"), F.min("doc_id").alias("first")), "shingle-sets")
    groups = connected_components(candidate_links(classes))
    members = (docs.select("doc_id", "text").join(groups.hint("merge"), F.col("doc_id") == F.col("node"))
               .select(F.col("component").alias("group"), F.col("doc_id").alias("first"), "text"))
    # Every two members take room too, however short they are.
    weight = F.greatest(F.octet_length("text") / SHINGLE, F.lit(GROUP_SHINGLES / LIST_MEMBERS))
    sizes = members.groupBy("group").agg(F.sum(weight).alias("size"))
    found = connected_components(links_in_groups(members, "group", sizes, weight, GROUP_SHINGLES, similar))
    decided = (sketched.drop("sketch").distinct().join(classes.drop("sketch"), key, "left")
               .join(found, F.col("first") == F.col("node"), "left")
               .select(F.col("doc_id").alias("_id"), F.col("_version").alias("_text"), F.col("shingles").alias("_shingles"),
                       F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("_component")))
    result = versioned.join(decided, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_text")))
    return result.select(
        *[versioned[c] for c in docs.columns if c not in ("n_shingles", "component_id", "kept")],
        F.col("_shingles").alias("n_shingles"), F.col("_component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("_component")).alias("kept"))


def document_near_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(documents(spark, folder).select("doc_id", "text")).drop("text")
