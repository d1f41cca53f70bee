"""Link vectors of similar direction with a forest of random-projection trees.

Every level of a tree splits the vectors at the median of a random projection;
vectors near the split go to both sides. Vectors are compared exactly within
leaves. Each pair counts in the first leaf that holds both, so link counts add
up over the trees without listing pairs, and a leaf reports only a star per
group of linked vectors. Equal vectors are compared as one. Leaves that dense
groups overfill are compared in blocks.

Vectors of each length have a forest of their own, as only vectors of equal
length can be compared. Vectors that are null or zero, that hold null or
non-finite values, or that have no id link with nothing. An id with several
vectors joins their groups; repeated rows are one vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import comparable, in_blocks, smallest_reachable
from tillroll.llm.corpus import table
from tillroll.operators.graph import connected_components
from tillroll.session import materialize

SIMILARITY = 0.95
TREES, LEAF = 4, 1000
#: Vectors that go to both sides of a split lie this near to it, in standard
#: deviations of a random projection.
SPILL = 0.25
#: Vectors that the splits are fitted to, about, and levels with splits of
#: their own for each node; deeper nodes share those of their ancestor.
SAMPLE, OWN_LEVELS = 20_000, 9


@dataclass
class Forest:
    directions: np.ndarray  # tree, level, dimension
    splits: list[list[np.ndarray]]  # tree, level, node

    @classmethod
    def fit(cls, sample: np.ndarray, vectors: int, trees: int = TREES) -> Forest:
        depth = max(0, math.ceil(math.log2(max(vectors, 1) / LEAF)))
        directions = np.random.default_rng(11).standard_normal((trees, depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        splits = []
        for tree in directions:
            node, levels = np.zeros(len(sample), np.int64), []
            for level, direction in enumerate(tree):
                place = sample @ direction
                group = node >> max(level - OWN_LEVELS, 0)
                medians = pd.Series(place).groupby(group).median()
                levels.append(np.full(1 << min(level, OWN_LEVELS), np.median(place)))
                levels[-1][medians.index] = medians
                node = node * 2 + (place >= levels[-1][group])
            splits.append(levels)
        return cls(directions, splits)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of vectors and of the leaves that hold them, sorted by vector."""
        margin = SPILL / math.sqrt(max(vectors.shape[1], 1))
        rows, codes = [], []
        for tree, (directions, splits) in enumerate(zip(self.directions, self.splits)):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for level, direction in enumerate(directions):
                off = (vectors @ direction)[row] - splits[level][node >> max(level - OWN_LEVELS, 0)]
                low, high = off < margin, off >= -margin
                row = np.concatenate([row[low], row[high]])
                node = np.concatenate([node[low] * 2, node[high] * 2 + 1])
            rows.append(row)
            codes.append(node + (tree << 48))
        row, code = np.concatenate(rows), np.concatenate(codes)
        order = np.lexsort((code, row))
        return row[order], code[order]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as rows of unit length."""
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked(leaf: int, block: np.ndarray, vectors: np.ndarray, leaves: np.ndarray, least: float) -> np.ndarray:
    """Which vectors of a leaf are linked and have no earlier leaf in common."""
    found = (vectors @ vectors.T >= least) & comparable(block)
    row = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
    code = np.concatenate(leaves)
    _, column = np.unique(code[code < leaf], return_inverse=True)
    held = np.zeros((len(leaves), column.max(initial=0) + 1), np.float32)
    held[row[code < leaf], column] = 1
    return found & (held @ held.T == 0)


def fit_forest(classes: DataFrame, length: int, count: int) -> Forest:
    """A forest for the `count` vectors of this length."""
    sample = []
    if count > LEAF:  # fewer are one leaf
        share = F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < SAMPLE / count * (1 << 20)
        sample = classes.where((F.size("embedding") == length) & share).select("embedding").toPandas()["embedding"]
    return Forest.fit(matrix(pa.array(sample)) if len(sample) else np.zeros((1, length)), count)


def link_vectors(vectors: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """`vectors` (vec_id, embedding, ...) with n_links, component_id and kept."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    classes = materialize(
        vectors.where(usable).select("vec_id", "embedding").distinct()
        .groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("class", F.xxhash64("first", "embedding")), "vector-classes")
    lengths = classes.groupBy(F.size("embedding")).count().collect()
    if not lengths:
        return vectors.select("*", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    forests = vectors.sparkSession.sparkContext.broadcast({n: fit_forest(classes, n, count) for n, count in lengths})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                alike = batch.filter(pa.array(sizes == size))
                row, leaf = forests.value[size].leaves(matrix(alike["embedding"]))
                starts = np.searchsorted(row, np.arange(alike.num_rows + 1)).astype(np.int32)
                yield alike.append_column("leaves", pa.ListArray.from_arrays(starts, pa.array(leaf)))

    placed = materialize(
        classes.withColumn("embedding", F.col("embedding").cast("array<double>")).mapInArrow(
            place, "embedding array<double>, first long, copies long, class long, leaves array<long>"), "placed-vectors")
    members = placed.withColumn("leaf", F.explode("leaves")).withColumn("group", F.struct(F.size("embedding").alias("length"), "leaf"))
    members = in_blocks(members, "group", "class", F.lit(1), 4 * LEAF)

    def compare(members: pa.Table) -> pa.Table:
        found = linked(members["leaf"][0].as_py(), members["block"].to_numpy(), matrix(members["embedding"]),
                       members["leaves"].to_numpy(), least)
        root = smallest_reachable(found)
        return pa.table({"class": members["class"], "first": members["first"],
                         "links": found @ members["copies"].to_numpy(), "root": members["first"].to_numpy()[root]})

    found = materialize(members.groupBy("group", "low", "high").applyInArrow(
        compare, "class long, first long, links long, root long").where("links > 0"), "vector-links")
    groups = connected_components(found, "first", "root")
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "class", "left").join(groups, F.col("first") == F.col("node"), "left")
             .select(F.col("embedding").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                     F.coalesce("component", "first").alias("_component")))
    result = vectors.join(known, usable & (vectors["embedding"] == F.col("_vector")), "left")
    component = F.coalesce("_component", "vec_id")
    return result.select(
        *[vectors[c] for c in vectors.columns], F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return link_vectors(vectors).drop("embedding")
