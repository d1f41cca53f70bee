"""Generic cleaning operators: dedupe, projections, fills and keep-first.

Each takes and returns a DataFrame and runs no job by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Raise `ValueError` naming every missing column, in expected order.

    Case-sensitive check of the names only; extra columns pass. Runs no job.
    """
    present = set(df.columns)
    missing = [c for c in expected if c not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeats over all columns, NULL equal to NULL.

    A hash aggregate with a map-side partial step, so a row repeated many
    times is collapsed before the shuffle.
    """
    return df.distinct()


def fill_missing(c: Column | str, value: str) -> Column:
    """NULL becomes `value`; an empty string stays."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(value))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is NULL (or NaN)."""
    return df.dropna(subset=list(columns))


def optional_column(df: DataFrame, name: str, data_type: str = "timestamp_ntz") -> Column:
    """The column when present, else an all-NULL column of `data_type`."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(data_type)


def nulls_last_key(columns: Iterable[str | Column]) -> Column:
    """A struct that sorts rows ascending by `columns`, NULLs last in each.

    Struct comparison puts NULL fields first, so every value is preceded by its
    own is-NULL flag.
    """
    fields = []
    for i, c in enumerate(columns):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by `order_by` ascending, NULLs last.

    A grouped `min` over a struct of all other columns, so repeated keys are
    reduced map-side before the shuffle; no row order is assumed.
    """
    ordering = list(dict.fromkeys(c for c in [*order_by, *df.columns] if c not in keys))
    best = df.groupBy(*keys).agg(F.min(nulls_last_key(ordering)).alias("best"))
    return best.select(*keys, *[F.col(f"best.v{i}").alias(c) for i, c in enumerate(ordering)]).select(
        *df.columns)


def first_non_null(value: str | Column, ordering: Column) -> Column:
    """Aggregate: the first non-NULL `value` of a group in `ordering` order."""
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(v, F.when(v.isNotNull(), ordering))


def stack_columns(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """All values of several columns as one column (UNION ALL in one scan)."""
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name))


def preview_rows(df: DataFrame, order_by: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """The first `n` rows; repeatable when `order_by` is given."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)
