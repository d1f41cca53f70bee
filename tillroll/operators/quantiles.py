"""Exact per-group medians without gathering a group into one task.

Values are numbered in one global (group, value) order by `sequence_keys`,
which range-partitions the rows, so even a group holding a third of all rows
is spread over many partitions. The median is then read off the one or two
middle positions of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import sequence_keys


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Median of `value` per group (mean of the two middle values for an even
    count); NULL values are ignored. One row per group with a value."""
    values = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    numbered = sequence_keys(values, "_pos", [*groups, "_v"])
    bounds = numbered.groupBy(*groups).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    b = bounds.alias("b")
    joined = numbered.alias("v").join(b, _null_safe_on(numbered.alias("v"), b, groups))
    lower = F.col("_start") + F.floor((F.col("_n") - 1) / 2)
    upper = F.col("_start") + F.floor(F.col("_n") / 2)
    middle = joined.where((F.col("_pos") == lower) | (F.col("_pos") == upper))
    return middle.groupBy(*[F.col(f"v.{g}").alias(g) for g in groups]).agg(
        F.avg("_v").alias(name))
