"""Bring a stored star schema up to date from successive raw deliveries.

A delivery brings rows of the six raw tables, in any split. Dimensions take
over new and better rows of the ids in it. Facts, at the source grain, are
built anew for the orders that the delivery touches: those with new rows, and
those whose buyer, merchant or product it makes known. Every table adds the
rows of a delivery as a folder; an order's facts are those of its last one.
Natural ids keep the surrogate key that they first got.

A delivery counts once its last table is written. Applying it again then
changes nothing; after a stop midway, applying it again finishes it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.temporal import parse_timestamp
from tillroll.operators.cleaning import fill_missing, first_row_per_key
from tillroll.operators.keys import sequence_keys
from tillroll.plans import staging, warehouse
from tillroll.plans.warehouse import WAREHOUSE_SCHEMAS
from tillroll.session import materialize
from tillroll.sources.raw import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_TIMESTAMPS, SHOP_ORDERS
from tillroll.sources.sinks import declared_columns
from tillroll.streaming.tables import BatchTable

ORDER_TABLES = {"shop_orders": SHOP_ORDERS, "order_items": ORDER_ITEMS, "order_payments": ORDER_PAYMENTS}
#: Dimensions by the raw table they come from: cleaning, tidying, natural id.
DIMENSIONS = {
    "dim_customer": ("shop_customers", staging.clean_customers, warehouse.tidy_customers, "customer_id"),
    "dim_merchant": ("shop_sellers", staging.clean_merchants, warehouse.tidy_merchants, "merchant_id"),
    "dim_product": ("shop_products", staging.clean_products, warehouse.tidy_products, "product_id"),
}
#: Ids that the stored facts keep, to find rows whose dimension row comes later.
STORED_IDS = {"fact_orders": "customer_id string", "fact_order_items": "merchant_id string, product_id string"}
LAST = "fact_payments"


class IncrementalWarehouse:
    """Five dimensions and three facts stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        schemas = {name: f"{schema}, {STORED_IDS[name]}" if name in STORED_IDS else schema
                   for name, schema in WAREHOUSE_SCHEMAS.items()}
        schemas |= {name: ", ".join(f"{c} {t}" for c, t in spec.columns) for name, spec in ORDER_TABLES.items()}
        self.stored = {name: BatchTable(spark, f"{root}/{name}", schema) for name, schema in schemas.items()}

    def table(self, name: str) -> DataFrame:
        """A warehouse table as of the last complete delivery."""
        complete = max(self.stored[LAST].batches(), default=0)
        return self._current(name, complete + 1).select(*self._columns(name))

    def _columns(self, name: str) -> list[str]:
        return [column for column, _ in declared_columns(WAREHOUSE_SCHEMAS[name])]

    def _current(self, name: str, before: int) -> DataFrame:
        """Rows of a table as of the deliveries before one."""
        if name in ("fact_order_items", "fact_payments"):
            newest = self.stored["fact_orders"].rows(before).groupBy("order_id").agg(F.max("batch").alias("batch"))
            return self.stored[name].rows(before).join(newest, ["order_id", "batch"], "left_semi")
        return self.stored[name].newest([self._columns(name)[0]], before)

    def _add(self, name: str, rows: DataFrame, number: int, order_by: list[str] | None = None) -> None:
        """Write a delivery's rows; those without a key get the next free ones."""
        table, key = self.stored[name], self._columns(name)[0]
        if table.has(number):
            return
        used = table.rows(number).agg(F.coalesce(F.max(key), F.lit(0)).alias("used")).first().used
        has_key = key in rows.columns
        rows = materialize(rows, name) if has_key else rows
        fresh = rows.where(F.col(key).isNull()).drop(key) if has_key else rows
        keyed = sequence_keys(fresh, key, order_by).withColumn(key, F.col(key) + used)
        table.write(keyed.unionByName(rows.where(F.col(key).isNotNull())) if has_key else keyed, number)

    def _update_dimension(self, name: str, fresh: DataFrame, natural: str, number: int) -> None:
        """Add the rows of new ids and of ids with a row that now comes first."""
        key = self._columns(name)[0]
        known = self._current(name, number).join(fresh.select(natural), natural, "left_semi")
        best = first_row_per_key(known.drop(key).unionByName(fresh), [natural], fresh.columns)
        changed = best.subtract(known.select(*best.columns))
        self._add(name, changed.join(known.select(natural, key), natural, "left"), number, [natural])

    def _touched_orders(self, delivery: Mapping[str, DataFrame], number: int) -> DataFrame:
        """Ids of the orders whose facts this delivery may change."""
        ids = [delivery[name].select("order_id") for name in ORDER_TABLES]
        for fact, key, dimension, natural in (
                ("fact_orders", "customer_key", "dim_customer", "customer_id"),
                ("fact_order_items", "merchant_key", "dim_merchant", "merchant_id"),
                ("fact_order_items", "product_key", "dim_product", "product_id")):
            arrived = self.stored[dimension].rows(number + 1).where(F.col("batch") == number).select(natural)
            unresolved = self.stored[fact].rows(number).where(F.col(key).isNull())
            ids.append(unresolved.join(arrived, natural, "left_semi").select("order_id"))
        return reduce(DataFrame.unionByName, ids).where(F.col("order_id").isNotNull()).distinct()

    def _rows_of(self, name: str, orders: DataFrame, number: int) -> DataFrame:
        """All raw rows of some orders; deliveries without any aren't read whole."""
        rows = self.stored[name].rows(number + 1)
        found = rows.select("order_id", "batch").join(orders, "order_id", "left_semi").select("batch").distinct()
        batches = [r.batch for r in found.collect()]
        return rows.where(F.col("batch").isin(batches)).join(orders, "order_id", "left_semi").drop("batch")

    def apply(self, delivery: Mapping[str, DataFrame], number: int) -> None:
        """Take in delivery `number` (1, 2, ...), given as its raw tables by name."""
        if self.stored[LAST].has(number):
            return
        for name in ORDER_TABLES:
            self.stored[name].write(delivery[name], number)
        for name, (raw, clean, tidy, natural) in DIMENSIONS.items():
            self._update_dimension(name, tidy(clean(delivery[raw])), natural, number)

        touched = materialize(self._touched_orders(delivery, number), "touched")
        orders, items, payments = (clean(self._rows_of(name, touched, number)) for name, clean in zip(
            ORDER_TABLES, (staging.clean_orders, staging.clean_items, staging.clean_payments)))
        dims = {name: self._current(name, number + 1) for name in DIMENSIONS}
        created_at = warehouse.load_time_literal()
        rolled = warehouse.source_rollup(orders, items, payments)
        facts = warehouse.at_source_grain(warehouse.order_lines(rolled, dims["dim_customer"], created_at)).drop(*warehouse.SOURCE_DETAILS)
        keys = self._current("fact_orders", number).select("order_id", "fact_order_key")
        self._add("fact_orders", facts.join(keys, "order_id", "left"), number, ["order_id"])

        kept = self.stored["fact_orders"].rows(number + 1).where(F.col("batch") == number).drop("batch")
        types = warehouse.source_payments(payments).join(kept, "order_id", "left_semi").select(
            warehouse.tidy_payment_type(fill_missing("payment_type", "unknown")).alias("payment_type")).distinct()
        known = self._current("dim_payment_type", number)
        self._add("dim_payment_type", types.join(known, "payment_type", "left_anti"), number, ["payment_type"])
        days = orders.join(kept, "order_id", "left_semi").select(*[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS])
        limits = warehouse.source_item_lines(items).join(kept, "order_id", "left_semi").select(
            parse_timestamp("shipping_limit_date").alias("shipping_limit_date"))
        dates = warehouse.build_dim_date(days.unionByName(limits, allowMissingColumns=True))
        self.stored["dim_date"].write(dates.join(self._current("dim_date", number), "date_key", "left_anti"), number)

        self._add("fact_order_items", warehouse.build_item_lines(
            items, dims["dim_merchant"], dims["dim_product"], kept, created_at), number)
        self._add("fact_payments", warehouse.build_payment_lines(
            payments, self._current("dim_payment_type", number + 1), kept, created_at), number)


def sold_lines(stored: IncrementalWarehouse) -> DataFrame:
    """The stored item fact with the natural ids and categories that its keys lead to."""
    lines = stored.table("fact_order_items").select(
        "order_id", "customer_key", "merchant_key", "product_key", "purchase_date_key", "price")
    for name in DIMENSIONS:
        key, *_ = stored.table(name).columns
        lines = lines.join(stored.table(name), key, "left")
    return lines.select("order_id", "customer_id", "merchant_id", "product_id", "product_category_name",
                        "purchase_date_key", "price")
