"""Surrogate keys and key lookups.

`sequence_keys` numbers rows 1..N without gaps and without moving all rows to
one partition: rows are range-partitioned (when an order is asked for),
tagged with partition id and position, written once to the shared folder,
and each partition's count becomes an offset. Only the per-partition counts,
at most one row per partition, are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def sequence_keys(df: DataFrame, key: str, order_by: Sequence[str] | None = None,
                  complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add `key` = 1..N as the first column.

    With `order_by`, keys follow that order (ascending, NULLs last; text by
    code point). Without it, each row gets a distinct key in no fixed order,
    so identical rows are still told apart.

    `complete` may add columns to the rows, such as by a lookup, after they are
    put in order and before they are stored. It keeps every row once, in any
    order, which spares the wider rows the sort.
    """
    if order_by:
        ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    else:
        ordered = df
    tagged = ordered.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
        *[F.col(c) for c in df.columns],
    )
    if complete:
        tagged = complete(tagged)
    # One evaluation only: range bounds come from sampling and shuffle fetch
    # order varies, so a second evaluation could number rows differently.
    stored = materialize(tagged, "keys")
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"),
    )
    position = F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    keyed = stored.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + position + 1).cast("bigint").alias(key),
        *[F.col(c) for c in tagged.columns if c not in ("_part", "_id")],
    )
    return keyed


def lookup_key(df: DataFrame, dim: DataFrame, natural: str, key: str,
               dim_natural: str | None = None, result: str | None = None) -> DataFrame:
    """Left-join `dim`'s `key` onto `df` by exact equality of the natural id.

    `dim` must hold each natural id once, so the row count is unchanged; a
    miss or a NULL id gives a NULL key. The join strategy is left to adaptive
    execution: it broadcasts the dimension only when its runtime size is small.
    """
    dim_natural = dim_natural or natural
    result = result or key
    right = dim.select(F.col(dim_natural).alias("_lookup_id"), F.col(key).alias(result))
    joined = df.join(right, df[natural] == right["_lookup_id"], "left")
    return joined.drop("_lookup_id")
