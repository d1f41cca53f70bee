"""A trie of conversations: how many begin with the same turns, and what that saves.

Each node stands for a sequence of first turns. Conversations are kept as
strings of turn ids, equal ones once, in containers below a head, the turns
that all of a container's conversations share. A container with too many turns
bursts: the nodes down to where its conversations part are made at once, and
the rest goes on in one container for each next turn. What is left in small
containers is sorted and swept into nodes, each container by one task.

Null roles and texts are empty, turns of equal number come in a fixed order,
and a null conversation id is one conversation. A conversation's ids, 24 bytes
a turn, lie in one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.session import materialize

#: Turns that a container holds before it bursts.
MOST_TURNS = 4_000
#: Bytes of a turn's id: a hash of role and text, then the text's length.
TURN, LENGTH = 24, 8
NOTHING = hashlib.sha256(b"").hexdigest()
DISTINCT = {"path": pa.binary(), "convs": pa.int64(), "smallest": pa.int64(), "ends": pa.string()}
NODES = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
         "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
         "above": pa.binary()}
SQL_TYPES = {pa.binary(): "binary", pa.int64(): "long", pa.string(): "string"}


def ddl(kinds: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {SQL_TYPES[kind]}" for name, kind in kinds.items())


def as_batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the ids of each conversation's turns in order.

    `conversations` may name further ids, which have no turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                       F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long"), turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join(F.col("turns.id"), "")).alias("path"))


def distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each path once, with how many conversations have it and a hash of their ids."""
    found = []
    for path, same in groupby(rows_of(batches), key=lambda row: row[0]):
        count, smallest, digest = 0, None, hashlib.sha256()
        for _, conversation in same:
            digest.update((b"," if count else b"") + str("" if conversation is None else conversation).encode())
            smallest = conversation if smallest is None else smallest
            count += 1
        found.append((path, count, smallest, digest.hexdigest()))
        if len(found) == 10_000:
            yield as_batch(found, DISTINCT)
            found = []
    yield as_batch(found, DISTINCT)


def shared_turns(one: bytes, two: bytes, known: int = 0) -> int:
    """How many first turns two paths share, of which `known` are known."""
    most = min(len(one), len(two)) // TURN
    while known < most and one[TURN * known:TURN * (known + 1)] == two[TURN * known:TURN * (known + 1)]:
        known += 1
    return known


def text_bytes(path: bytes, depth: int) -> int:
    return int.from_bytes(path[TURN * depth - LENGTH:TURN * depth], "big") if depth else 0


def lower(one: int | None, two: int | None) -> int | None:
    return two if one is None else one if two is None else min(one, two)


def swept(top: int, parent: int | None, above: bytes | None, paths: Iterator[tuple]) -> list[tuple]:
    """The nodes of one container, from sorted distinct paths that share `top` turns."""
    nodes, way, before = [], [], b""
    for path, convs, smallest, ends in paths:
        if way:
            del way[shared_turns(before, path, top) - top + 1:]
        for depth in range(top + len(way), len(path) // TURN + 1):
            nodes.append({"depth": depth, "up": way[-1] if way else None, "bytes": text_bytes(path, depth), "convs": 0,
                          "smallest": None, "children": 0, "leaves": 0, "saved": 0, "ends": NOTHING})
            way.append(nodes[-1])
        way[-1].update(convs=convs, smallest=smallest, ends=ends)
        before = path
    for node in reversed(nodes):  # children come after their parents
        node["leaves"] += not node["children"]
        node["saved"] += (node["convs"] - 1) * node["bytes"]
        if up := node["up"]:
            up["smallest"] = lower(up["smallest"], node["smallest"])
            up["children"] += 1
            for total in ("convs", "leaves", "saved"):
                up[total] += node[total]
    return [(n["smallest"], n["depth"], n["up"]["smallest"] if n["up"] else parent, n["convs"], n["children"],
             n["leaves"], n["saved"], n["ends"], None if n["up"] else above) for n in nodes]


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(rows_of(batches), key=lambda row: row[0]):
        _, top, parent, above, *first = next(rows)
        paths = (row[4:] for row in rows)
        yield as_batch(swept(top, parent, above, iter([tuple(first), *paths])), NODES)


def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that burst containers leave above the containers they burst into."""
    for top, part, parent, above, path, convs, smallest, ends, children, leaves, saved in rows_of(batches):
        nodes = []
        for depth in range(part, top - 1, -1):
            saved += (convs - 1) * text_bytes(path, depth)
            last = depth == part
            nodes.append((smallest, depth, parent if depth == top else smallest, convs, children if last else 1,
                          leaves, saved, ends if last else NOTHING, above if depth == top else None))
        yield as_batch(nodes, NODES)


@F.udf(LongType(), useArrow=True)
def parting(one: bytes, two: bytes) -> int:
    return shared_turns(bytes(one), bytes(two))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = MOST_TURNS) -> DataFrame:
    """One row per node: its smallest conversation (conv_id), depth, its parent's
    smallest conversation, the conversations that begin with it, its children,
    the leaves below it, the text bytes that storing shared turns once saves
    from it on, and a hash of the ids of the conversations that end with it."""
    paths = conversation_paths(turns, conversations)
    alike = paths.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    open_ = materialize(alike.mapInArrow(distinct_paths, ddl(DISTINCT)).select(
        F.lit(b"").alias("head"), F.lit(0).cast("long").alias("top"), F.lit(None).cast("long").alias("parent"),
        F.lit(None).cast("binary").alias("above"), *DISTINCT), "trie")
    small, bursts = [], []
    while True:
        weight = F.sum(F.length("path") / TURN - F.col("top") + 1)
        large = open_.groupBy("head", "top", "parent", "above").agg(
            weight.alias("weight"), F.min(F.struct("path", "ends")).alias("first"), F.max("path").alias("last"),
            F.sum("convs").alias("convs"), F.min("smallest").alias("smallest")).where(F.col("weight") > most)
        large = materialize(large.withColumn("part", parting("first.path", "last")), "trie-bursts")
        if large.isEmpty():
            small.append(open_)
            break
        bursts.append(large)
        small.append(open_.join(large.select("head"), "head", "left_anti"))
        parted = open_.select("head", *DISTINCT).join(
            large.select("head", "part", F.col("smallest").alias("parent")), "head")
        open_ = materialize(parted.where(F.length("path") > TURN * F.col("part")).select(
            F.expr(f"substring(path, 1, {TURN} * (part + 1))").alias("head"), (F.col("part") + 1).alias("top"),
            "parent", F.col("head").alias("above"), *DISTINCT), "trie")
    rows = reduce(DataFrame.unionByName, small).select("head", "top", "parent", "above", *DISTINCT)
    parts = [materialize(rows.repartition("head").sortWithinPartitions("head", "path").mapInArrow(sweep, ddl(NODES)), "trie-nodes")]
    below = parts[0]
    for large in reversed(bursts):
        totals = below.where("above IS NOT NULL").groupBy(F.col("above").alias("head")).agg(
            F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        ended = F.length("first.path") == TURN * F.col("part")
        whole = large.join(totals, "head", "left").select(
            "top", "part", "parent", "above", "first.path", "convs", "smallest",
            F.when(ended, F.col("first.ends")).otherwise(NOTHING).alias("ends"),
            F.coalesce("children", F.lit(0)), F.coalesce("leaves", F.lit(1)), F.coalesce("saved", F.lit(0)))
        parts.append(materialize(whole.mapInArrow(chains, ddl(NODES)), "trie-nodes"))
        below = parts[0].unionByName(parts[-1])
    return reduce(DataFrame.unionByName, parts).drop("above")
