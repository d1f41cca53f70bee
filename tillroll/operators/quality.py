"""Constraint checks and profiles as DataFrames.

Spark does not enforce PRIMARY KEY, UNIQUE, NOT NULL or REFERENCES on file
tables, so loads run these checks before writing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tillroll.functions.text import NULL_TOKENS


class Constraint(NamedTuple):
    """One declared constraint; `parent` and `parent_column` are for foreign keys."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None


def constraint_violations(tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]) -> DataFrame:
    """Rows that violate each constraint, as (table_name, column_name, kind, violations).

    - primary_key: NULL rows and rows whose value occurs more than once
    - unique: rows whose non-NULL value occurs more than once
    - not_null: NULL rows
    - foreign_key: rows whose non-NULL value is in no parent row

    Every table is read once and its checked columns are stacked as values. A
    column and those that refer to it share one row per value, with a count for
    each of them, so all kinds are judged after a single shuffle. Whole numbers
    aren't turned into text for it.
    """
    members: dict[tuple[str, str], list[tuple[str, str]]] = {}  # by checked or referred column, itself first
    for c in constraints:
        own = (c.table, c.column)
        group = members.setdefault((c.parent, c.parent_column) if c.parent else own, [])
        group += [m for m in ((c.parent, c.parent_column) if c.parent else own, own) if m not in group]
    kind = lambda table, column: tables[table].schema[column].dataType
    whole = {head: all(isinstance(kind(*m), IntegralType) for m in group) for head, group in members.items()}
    compared = {(c.table, c.column) for c in constraints if c.kind != "not_null"} | {(c.parent, c.parent_column) for c in constraints}

    entries: dict[str, list[Column]] = {}
    for number, (head, group) in enumerate(members.items()):
        for place, (table, column) in enumerate(group):
            value = F.col(column) if (table, column) in compared else F.when(F.col(column).isNotNull(), 0)
            entries.setdefault(table, []).append(F.struct(
                F.lit(number).alias("head"), F.lit(place).alias("place"),
                (value if whole[head] else F.lit(None)).cast("bigint").alias("number"),
                (F.lit(None) if whole[head] else value).cast("string").alias("text")))
    stacked = reduce(DataFrame.unionByName, [
        tables[table].select(F.explode(F.array(*columns)).alias("entry")).select("entry.*") for table, columns in entries.items()])
    places = range(max(map(len, members.values())))
    counts = stacked.groupBy("head", "number", "text").agg(
        *[F.count_if(F.col("place") == place).alias(f"n{place}") for place in places])

    missing = F.col("number").isNull() & F.col("text").isNull()
    rows = lambda place, condition: F.sum(F.when(condition, F.col(f"n{place}")).otherwise(0))
    judged = counts.groupBy("head").agg(F.array(*[F.struct(
        rows(place, missing).alias("nulls"), rows(place, ~missing & (F.col(f"n{place}") > 1)).alias("repeated"),
        rows(place, ~missing & (F.col("n0") == 0)).alias("orphans")) for place in places]).alias("found"))
    heads = list(members)
    placed = []
    for c in constraints:
        head = (c.parent, c.parent_column) if c.parent else (c.table, c.column)
        placed.append((c.table, c.column, c.kind, heads.index(head), members[head].index((c.table, c.column))))
    declared = tables[constraints[0].table].sparkSession.createDataFrame(
        placed, "table_name string, column_name string, kind string, head int, place int")
    found = lambda c: F.col("found")[F.col("place")][c]
    violations = (F.when(F.col("kind") == "primary_key", found("nulls") + found("repeated"))
                  .when(F.col("kind") == "unique", found("repeated"))
                  .when(F.col("kind") == "not_null", found("nulls")).otherwise(found("orphans")))
    return declared.join(judged, "head", "left").select(
        "table_name", "column_name", "kind", F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations"))


def null_cell(c: str, data_type) -> F.Column:
    """True when a value is NULL or, for text, one of the null tokens."""
    col = F.col(c)
    if isinstance(data_type, StringType):
        return col.isNull() | col.isin(*NULL_TOKENS)
    return col.isNull()


def profile_columns(df: DataFrame, dataset: str) -> DataFrame:
    """(dataset, column_name, position, data_type, null_count, row_count) for
    every column, all counted in one scan."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(null_cell(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(dataset).alias("dataset"), F.lit(f.name).alias("column_name"),
                 F.lit(i + 1).cast("int").alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("null_count"),
                 F.col("__rows").cast("bigint").alias("row_count"))
        for i, f in enumerate(fields)]))
    return wide.select(stack.alias("r")).select("r.*")


def row_audit(counts: dict[str, DataFrame], total_name: str | None = None) -> DataFrame:
    """(table_name, row_count) per table, plus a total row when named."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in counts.items()]
    audit = reduce(lambda a, b: a.unionByName(b), frames)
    if total_name:
        total = audit.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
            F.lit(total_name).alias("table_name"), "row_count")
        audit = audit.unionByName(total)
    return audit


def scalar_row(label_column: str, label: str, metrics: dict[str, DataFrame],
               data_type: str = "bigint") -> DataFrame:
    """One row holding several one-value aggregates, without joining them:
    the values are stacked and folded back by a single grouped aggregate."""
    parts = [df.select(F.lit(name).alias("_m"), F.col(df.columns[0]).cast(data_type).alias("_v"))
             for name, df in metrics.items()]
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    return stacked.groupBy(F.lit(label).alias(label_column)).agg(
        *[F.max(F.when(F.col("_m") == name, F.col("_v"))).alias(name) for name in metrics])
