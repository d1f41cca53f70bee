"""What a reload changed: two loads of the star schema compared row by row.

Surrogate keys are numbered anew by every load, so a fact's keys are compared
as the natural ids that they lead to. Rows with an id of their own are matched
by it; the lines and payments of an order have none and are compared together,
as a bag of rows that is counted, never collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import TableStore

#: The natural id of every table; an order has many rows in the last two.
NATURAL_IDS = {
    "dim_customer": "customer_id", "dim_merchant": "merchant_id", "dim_product": "product_id",
    "dim_payment_type": "payment_type", "dim_date": "date_key",
    "fact_orders": "order_id", "fact_order_items": "order_id", "fact_payments": "order_id",
}
ORDER_DETAILS = ("fact_order_items", "fact_payments")
KEYED_DIMENSIONS = {"customer_key": "dim_customer", "merchant_key": "dim_merchant", "product_key": "dim_product",
                    "payment_type_key": "dim_payment_type"}


def comparable(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """A table whose rows are equal in two loads if they mean the same."""
    rows = tables[name]
    own = [c for c in (rows.columns[0], "fact_order_key", "created_at") if c != NATURAL_IDS[name]]
    rows = rows.drop(*own)
    columns = rows.columns
    for key, dimension in KEYED_DIMENSIONS.items():
        if key in columns:
            ids = tables[dimension].select(key, F.col(NATURAL_IDS[dimension]).alias("_natural"))
            rows = rows.join(ids, key, "left").drop(key).withColumnRenamed("_natural", key)
    return rows.select(*columns)


def changed_rows(before: DataFrame, after: DataFrame, natural: str) -> DataFrame:
    """Ids on one side only, and ids whose rows differ with the columns that do."""
    values = [c for c in before.columns if c != natural]
    side = lambda df, name: df.select(F.col(natural).cast("string").alias("id"),
                                      F.struct(F.lit(True).alias("_present"), *values).alias(name))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in values])).cast("array<string>")
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (side(before, "before").join(side(after, "after"), "id", "full_outer")
            .select("id", change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def changed_bags(before: DataFrame, after: DataFrame, natural: str) -> DataFrame:
    """Ids whose rows, taken together and with repeats, aren't the same on both sides."""
    side = lambda df, old, new: df.select("*", F.lit(old).alias("_old"), F.lit(new).alias("_new"))
    counted = side(before, 1, 0).unionByName(side(after, 0, 1)).groupBy(*before.columns).agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    totals = counted.groupBy(F.col(natural).cast("string").alias("id")).agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"), F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"))
    return totals.where("_differs").select(
        "id", F.when(F.col("_old") == 0, "added").when(F.col("_new") == 0, "removed").otherwise("changed").alias("change"),
        F.lit(None).cast("array<string>").alias("changed_columns"))


def warehouse_load_diff(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and natural id that a load added, removed or changed.

    Both loads are given as their eight tables by name. `changed_columns` names
    the columns that differ, in table order; it is null for the lines and
    payments of an order. Load times don't count.
    """
    found = []
    for name, natural in NATURAL_IDS.items():
        compare = changed_bags if name in ORDER_DETAILS else changed_rows
        found.append(compare(comparable(before, name), comparable(after, name), natural)
                     .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def last_load_diff(store: TableStore) -> DataFrame:
    """What the newest stored load of the warehouse changed against the one before it."""
    runs = store.runs("warehouse")[-2:]
    if len(runs) < 2:
        raise ValueError(f"fewer than two complete warehouse loads under {store.root}")
    return warehouse_load_diff(*({name: store.read("warehouse", name, run) for name in NATURAL_IDS} for run in runs))
