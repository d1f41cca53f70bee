"""Star schema: five dimensions and three facts, at the joined or source grain.

The joined grain is the classic load: every measure comes from the
order x item x payment transaction rows, so an order with i lines and p
payments counts i*p rows (item_count), p times its item value and i times its
payments. The source grain keeps the same orders and keys but takes the
measures from the item lines and payments themselves. Given these, the order
fact has both without joining lines with payments.

Keys: dimension and order-fact keys are gap-free in natural-id order
(`sequence_keys`); detail-fact keys are 1..N in no fixed order. Facts look up
keys by exact id equality, so a padded id gets a NULL key. Date keys are
computed from the timestamps, because the date dimension holds every day of
the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE
from tillroll.functions.temporal import calendar_columns, date_key, parse_timestamp, sql_parse_timestamp
from tillroll.functions.text import sql_strip, sql_title_case, sql_upper_case, strip, title_case, upper_case
from tillroll.operators.cleaning import fill_missing, first_non_null, first_row_per_key, nulls_last_key, stack_columns
from tillroll.operators.keys import lookup_key, sequence_keys
from tillroll.plans import staging
from tillroll.plans.staging import CLEAN_CTES, TRANSACTION_COLUMNS, TRANSACTION_TIMESTAMPS
from tillroll.session import materialize
from tillroll.sources.raw import ORDER_TIMESTAMPS, RawSource
from tillroll.sources.sinks import declared_columns

ORDER_DATE_KEYS = {
    "purchase_date_key": "order_purchase_timestamp",
    "approved_date_key": "order_approved_at",
    "delivered_carrier_date_key": "order_delivered_carrier_date",
    "delivered_customer_date_key": "order_delivered_customer_date",
    "estimated_delivery_date_key": "order_estimated_delivery_date",
}
ORDER_FIRST_VALUES = ("customer_id", "order_status", "lifecycle_status", *ORDER_TIMESTAMPS)
ORDER_MEASURES = ("item_count", "distinct_product_count", "total_item_value", "total_payment_value")

# Declared columns and types of the stored tables, in order.
ORDER_CONTEXT = "order_status string, order_purchase_timestamp timestamp_ntz"
WAREHOUSE_SCHEMAS = {
    "dim_customer": "customer_key bigint, customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                    "customer_city string, customer_state string, country string",
    "dim_merchant": "merchant_key bigint, merchant_id string, merchant_zip_code_prefix string, merchant_city string, "
                    "merchant_state string, country string",
    "dim_product": "product_key bigint, product_id string, product_category_name string",
    "dim_payment_type": "payment_type_key bigint, payment_type string",
    "dim_date": "date_key int, full_date date, day_of_month int, month_number int, month_name string, quarter_number int, "
                "year_number int, week_of_year int, day_of_week_number int, day_of_week_name string, is_weekend boolean",
    "fact_orders": "fact_order_key bigint, order_id string, customer_key bigint, "
                   + "".join(f"{k} int, " for k in ORDER_DATE_KEYS) + "order_status string, lifecycle_status string, "
                   + "".join(f"{c} timestamp_ntz, " for c in ORDER_TIMESTAMPS)
                   + "item_count int, distinct_product_count int, "
                     f"total_item_value {MONEY_TYPE}, total_payment_value {MONEY_TYPE}, created_at timestamp_ntz",
    "fact_order_items": "fact_order_item_key bigint, fact_order_key bigint, order_id string, customer_key bigint, "
                        "merchant_key bigint, product_key bigint, purchase_date_key int, shipping_limit_date_key int, "
                        f"{ORDER_CONTEXT}, shipping_limit_date timestamp_ntz, price {MONEY_TYPE}, "
                        f"line_total_value {MONEY_TYPE}, created_at timestamp_ntz",
    "fact_payments": "fact_payment_key bigint, fact_order_key bigint, order_id string, customer_key bigint, "
                     "payment_type_key bigint, purchase_date_key int, payment_sequential int, "
                     f"payment_value {MONEY_TYPE}, {ORDER_CONTEXT}, created_at timestamp_ntz",
}
FACT_ORDERS_COLUMNS, FACT_ORDER_ITEMS_COLUMNS, FACT_PAYMENTS_COLUMNS = (
    tuple(name for name, _ in declared_columns(WAREHOUSE_SCHEMAS[t]))
    for t in ("fact_orders", "fact_order_items", "fact_payments"))

# Natural ids kept beside the looked-up keys of the detail facts ("wide" facts), for
# audits of unresolved lookups and for reports that need the ids themselves.
ITEM_IDS = ("customer_id", "merchant_id", "product_id")
PAYMENT_IDS = ("customer_id", "payment_type")
SOURCE_ITEM_IDS = ("merchant_id", "product_id", "freight_value")
SOURCE_PAYMENT_IDS = ("payment_type", "payment_installments")
#: What orders rolled up from their sources have besides the order fact's columns.
SOURCE_DETAILS = ("source", "further_days", "payment_types")


def load_time_literal(load_time: dt.datetime | None = None) -> Column:
    """One load timestamp for every fact row of a load."""
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return F.lit(load_time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# Dimensions.

def tidy_customers(customers: DataFrame, in_order: bool = False) -> DataFrame:
    """One tidied row per stripped buyer id. Rows dealt out `in_order` of their
    ids are numbered by them without another shuffle."""
    tidy = customers.where(F.col("customer_id").isNotNull()).select(
        strip("customer_id").alias("customer_id"),
        strip("customer_unique_id").alias("customer_unique_id"),
        "customer_zip_code_prefix",
        title_case("customer_city").alias("customer_city"),
        upper_case("customer_state").alias("customer_state"),
        title_case("country").alias("country"),
    )
    if in_order:
        tidy = tidy.repartitionByRange(F.col("customer_id").asc_nulls_last())
    return first_row_per_key(tidy, ["customer_id"], tidy.columns)


def tidy_merchants(merchants: DataFrame) -> DataFrame:
    """One tidied row per stripped merchant id."""
    tidy = merchants.where(F.col("merchant_id").isNotNull()).select(
        strip("merchant_id").alias("merchant_id"),
        "merchant_zip_code_prefix",
        title_case("merchant_city").alias("merchant_city"),
        upper_case("merchant_state").alias("merchant_state"),
        title_case("country").alias("country"),
    )
    return first_row_per_key(tidy, ["merchant_id"], tidy.columns)


def tidy_products(products: DataFrame) -> DataFrame:
    """One row per stripped product id with a title-cased category."""
    tidy = products.where(F.col("product_id").isNotNull()).select(
        strip("product_id").alias("product_id"),
        F.coalesce(title_case("product_category_name"), F.lit("Unknown")).alias(
            "product_category_name"),
    )
    return tidy.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))


def tidy_payment_type(c: str | Column) -> Column:
    """Stripped, title-cased payment type; NULL reads as 'Unknown'."""
    return F.coalesce(title_case(c), F.lit("Unknown"))


def build_dim_payment_type(transactions: DataFrame) -> DataFrame:
    """One row per tidied payment type of the surviving transactions.

    Tidying is applied to the distinct raw values only, which are few.
    """
    raw_types = transactions.select("payment_type").distinct()
    types = raw_types.select(tidy_payment_type("payment_type").alias("payment_type")).distinct()
    return sequence_keys(types, "payment_type_key", ["payment_type"])


def build_dim_date(transactions: DataFrame) -> DataFrame:
    """One row per calendar day seen in the six transaction timestamps.

    The days are reduced map-side before the shuffle, and there are at most a
    few million calendar days, so the dimension stays small at any scale.
    """
    return calendar(stack_columns(transactions, TRANSACTION_TIMESTAMPS, "ts").select(F.col("ts").cast("date").alias("d")))


def calendar(days: DataFrame) -> DataFrame:
    """One date dimension row per day in column d."""
    return days.where(F.col("d").isNotNull()).distinct().select(*[v.alias(k) for k, v in calendar_columns("d").items()])


# Facts.

def _date_keys(mapping: dict[str, str]) -> dict[str, Column]:
    return {k: date_key(v) for k, v in mapping.items()}


def order_rollup(transactions: DataFrame, in_order: bool = False) -> DataFrame:
    """One row per order id: first non-NULL values in transaction order and
    the joined-grain measures.

    Rows are dealt out by order id before grouping: a partial result would hold
    a row to sort by for each first value, and counting distinct products would
    deal these out twice. Rows of one order that agree in the order's own
    columns have the same first values, so the others needn't be sorted by.
    Rows dealt out `in_order` of the ids are numbered by them without another shuffle.
    """
    ordering = nulls_last_key([*staging.ORDER_COLUMNS, "lifecycle_status"])
    rows = transactions.where(F.col("order_id").isNotNull()).select(
        *staging.ORDER_COLUMNS, "lifecycle_status", "product_id", "price", "payment_value")
    dealt = rows.repartitionByRange(F.col("order_id").asc_nulls_last()) if in_order else rows.repartition("order_id")
    return dealt.groupBy("order_id").agg(
        *[first_non_null(c, ordering).alias(c) for c in ORDER_FIRST_VALUES],
        F.count("product_id").cast("int").alias("item_count"),
        F.count_distinct("product_id").cast("int").alias("distinct_product_count"),
        F.sum("price").cast(MONEY_TYPE).alias("total_item_value"),
        F.sum("payment_value").cast(MONEY_TYPE).alias("total_payment_value"),
    )


def source_rollup(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with a complete line and a payment: what `order_rollup`
    gives, the measures at the source grain in a struct, and the payment types and
    further days of all its rows, which the dimensions of these are made of.

    An order with k rows, i lines and p payments has k*i*p transaction rows, so
    the joined-grain measures are products of these counts and the sums.
    """
    ordering = nulls_last_key([*staging.ORDER_COLUMNS, "lifecycle_status"])
    order_days = F.array(*[F.col(c).cast("date") for c in ORDER_TIMESTAMPS])
    rows = staging.classify_orders(orders.where(F.col("order_id").isNotNull())).groupBy("order_id").agg(
        *[first_non_null(c, ordering).alias(c) for c in ORDER_FIRST_VALUES], F.count(F.lit(1)).alias("_rows"),
        F.flatten(F.collect_set(order_days)).alias("_days"))
    lines = source_item_lines(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_distinct("product_id").cast("int").alias("distinct_product_count"),
        F.sum("price").alias("_value"), F.collect_set(parse_timestamp("shipping_limit_date").cast("date")).alias("_limits"))
    paid = source_payments(payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_payments"), F.sum("payment_value").alias("_paid"),
        F.collect_set(fill_missing("payment_type", "unknown")).alias("payment_types"))
    times = lambda total, one, two: (F.col(total) * (F.col(one) * F.col(two)).cast("decimal(10,0)")).cast(MONEY_TYPE)
    return rows.join(lines, "order_id").join(paid, "order_id").select(
        "order_id", *ORDER_FIRST_VALUES,
        (F.col("_rows") * F.col("_lines") * F.col("_payments")).cast("int").alias("item_count"), "distinct_product_count",
        times("_value", "_rows", "_payments").alias("total_item_value"),
        times("_paid", "_rows", "_lines").alias("total_payment_value"),
        F.struct(F.col("_lines").cast("int").alias("item_count"), F.col("distinct_product_count"),
                 F.col("_value").cast(MONEY_TYPE).alias("total_item_value"),
                 F.col("_paid").cast(MONEY_TYPE).alias("total_payment_value")).alias("source"),
        F.array_except(F.concat("_days", "_limits"), order_days).alias("further_days"), "payment_types")


def order_lines(rolled: DataFrame, dim_customer: DataFrame, created_at: Column) -> DataFrame:
    """The order fact of rolled-up orders without its own key; beside its other
    columns it keeps the buyer's id and what `source_rollup` adds."""
    return shape_orders(lookup_key(rolled, dim_customer, "customer_id", "customer_key"), created_at)


def shape_orders(keyed: DataFrame, created_at: Column) -> DataFrame:
    """The columns of `order_lines` for orders with a buyer key, and their own key if they have one."""
    shaped = keyed.withColumns(_date_keys(ORDER_DATE_KEYS)).withColumn("created_at", created_at)
    return shaped.select(*[c for c in (*FACT_ORDERS_COLUMNS, "customer_id", *SOURCE_DETAILS) if c in shaped.columns])


def at_source_grain(orders: DataFrame) -> DataFrame:
    """The order fact's measures replaced by those of its source lines and payments."""
    return orders.withColumns({c: F.col(f"source.{c}") for c in ORDER_MEASURES})


def _order_context(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.select(
        "order_id", "fact_order_key", "customer_key", "purchase_date_key", "order_status",
        "order_purchase_timestamp")


def key_transactions(transactions: DataFrame, dim_customer: DataFrame, dim_merchant: DataFrame,
                     dim_product: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """The transaction rows with the keys that the item and payment facts need,
    numbered by `line_key`.

    Both facts have a row for each of them, so they share the lookups. The
    order comes first, as transactions are often dealt out by it already. An id
    that leads to a key isn't kept, which spares it the later shuffles.
    """
    rows = transactions.select(
        "order_id", "customer_id", "merchant_id", "product_id", "order_status", "order_purchase_timestamp",
        "shipping_limit_date", "price", "payment_type", "payment_value")
    rows = lookup_key(rows, fact_orders, "order_id", "fact_order_key")
    for dim, natural, key in ((dim_product, "product_id", "product_key"), (dim_merchant, "merchant_id", "merchant_key"),
                              (dim_customer, "customer_id", "customer_key")):
        rows = lookup_key(rows, dim, natural, key).withColumn(natural, F.when(F.col(key).isNull(), F.col(natural)))
    return sequence_keys(rows, "line_key")


def build_fact_order_items(keyed: DataFrame, created_at: Column) -> DataFrame:
    """One row per row of `key_transactions`, with the ids that have no key."""
    rows = keyed.withColumnRenamed("line_key", "fact_order_item_key")
    shaped = rows.withColumns({
        "purchase_date_key": date_key("order_purchase_timestamp"),
        "shipping_limit_date_key": date_key("shipping_limit_date"),
        "line_total_value": F.col("price"),
        "created_at": created_at,
    })
    return shaped.select(*FACT_ORDER_ITEMS_COLUMNS, *ITEM_IDS)


def payment_type_keys(payment_types: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Map each distinct raw payment type to its dimension key.

    The types are few, so the map is broadcast: dealing payments out by type
    would bring all of the commonest type to one task.
    """
    raw = payment_types.select("payment_type").distinct().where(F.col("payment_type").isNotNull())
    tidy = raw.select("payment_type", tidy_payment_type("payment_type").alias("_tidy"))
    return F.broadcast(lookup_key(tidy, dim_payment_type, "_tidy", "payment_type_key",
                                  dim_natural="payment_type").select("payment_type", "payment_type_key"))


def build_fact_payments(transactions: DataFrame, dim_customer: DataFrame, dim_payment_type: DataFrame,
                        fact_orders: DataFrame, created_at: Column) -> DataFrame:
    """One row per transaction row, with order, buyer and payment-type keys. Rows
    of `key_transactions` have the first two and a number already."""
    rows = lookup_key(transactions, payment_type_keys(transactions, dim_payment_type), "payment_type",
                      "payment_type_key")
    if "line_key" in rows.columns:
        rows = rows.withColumnRenamed("line_key", "fact_payment_key")
    else:
        rows = lookup_key(rows, dim_customer, "customer_id", "customer_key")
        rows = lookup_key(rows, fact_orders, "order_id", "fact_order_key")
    shaped = rows.withColumns({
        "purchase_date_key": date_key("order_purchase_timestamp"),
        "payment_sequential": F.lit(1).cast("int"),
        "created_at": created_at,
    })
    return shaped.select(*[c for c in FACT_PAYMENTS_COLUMNS if c in shaped.columns], *PAYMENT_IDS)


def source_item_lines(items: DataFrame) -> DataFrame:
    """Item lines that a transaction row could have come from."""
    return items.where(F.col("merchant_id").isNotNull() & F.col("product_id").isNotNull()
                       & F.col("price").isNotNull())


def source_payments(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("payment_value").isNotNull())


def build_item_lines(items: DataFrame, dim_merchant: DataFrame, dim_product: DataFrame,
                     fact_orders: DataFrame, created_at: Column) -> DataFrame:
    """One row per source item line of a kept order, without a key of its own."""
    lines = source_item_lines(items).select(
        "order_id", "merchant_id", "product_id", "shipping_limit_date", "price", "freight_value")
    rows = lines.join(_order_context(fact_orders), "order_id", "inner")
    rows = lookup_key(rows, dim_merchant, "merchant_id", "merchant_key")
    rows = lookup_key(rows, dim_product, "product_id", "product_key")
    shaped = rows.withColumns({
        "shipping_limit_date": parse_timestamp("shipping_limit_date"),
        "line_total_value": F.col("price"),
        "created_at": created_at,
    }).withColumn("shipping_limit_date_key", date_key("shipping_limit_date"))
    return shaped.select(*FACT_ORDER_ITEMS_COLUMNS[1:], *SOURCE_ITEM_IDS)


def build_payment_lines(payments: DataFrame, dim_payment_type: DataFrame,
                        fact_orders: DataFrame, created_at: Column) -> DataFrame:
    """One row per source payment of a kept order, without a key of its own."""
    rows = source_payments(payments).select(
        "order_id", F.coalesce("payment_type", F.lit("unknown")).alias("payment_type"),
        "payment_installments", "payment_value")
    rows = rows.join(_order_context(fact_orders), "order_id", "inner")
    rows = lookup_key(rows, payment_type_keys(rows, dim_payment_type), "payment_type",
                      "payment_type_key")
    shaped = rows.withColumns({
        "payment_sequential": F.lit(1).cast("int"),
        "created_at": created_at,
    })
    return shaped.select(*FACT_PAYMENTS_COLUMNS[1:], *SOURCE_PAYMENT_IDS)


class StarSchema:
    """The star schema of one load, each table built once and shared.

    Tables are lazy: asking for `fact_payments` builds only what it needs.
    Keyed tables are materialized in the shared folder as their keys are
    assigned, so every later lookup sees the same keys.
    """

    def __init__(self, customers: DataFrame, merchants: DataFrame, products: DataFrame,
                 transactions: DataFrame, orders: DataFrame | None = None, items: DataFrame | None = None,
                 payments: DataFrame | None = None, load_time: dt.datetime | None = None,
                 stage_transactions: bool = False):
        self._customers = customers
        self._merchants = merchants
        self._products = products
        self._transactions = transactions
        self._stage = stage_transactions
        self.orders = orders
        self.items = items
        self.payments = payments
        self.created_at = load_time_literal(load_time)

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, fmt: str = "parquet",
                 load_time: dt.datetime | None = None) -> "StarSchema":
        return cls.from_source(RawSource(spark, raw_dir, fmt), load_time)

    @classmethod
    def from_source(cls, raw: RawSource | Mapping[str, DataFrame], load_time: dt.datetime | None = None) -> "StarSchema":
        """The star schema of raw tables by name."""
        orders, items, payments = staging.order_tables(raw)
        return cls(
            staging.clean_customers(raw["shop_customers"]),
            staging.clean_merchants(raw["shop_sellers"]),
            staging.clean_products(raw["shop_products"]),
            staging.resolve_lifecycle(staging.merge_transactions(orders, items, payments)),
            orders=orders, items=items, payments=payments, load_time=load_time, stage_transactions=True)

    @cached_property
    def transactions(self) -> DataFrame:
        # Several builders may read the transactions; stage them once.
        return materialize(self._transactions, "transactions") if self._stage else self._transactions

    @cached_property
    def dim_customer(self) -> DataFrame:
        return sequence_keys(tidy_customers(self._customers, in_order=True), "customer_key", ["customer_id"])

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return sequence_keys(tidy_merchants(self._merchants), "merchant_key", ["merchant_id"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return sequence_keys(tidy_products(self._products), "product_key", ["product_id"])

    @cached_property
    def has_sources(self) -> bool:
        return None not in (self.orders, self.items, self.payments)

    @cached_property
    def kept_orders(self) -> DataFrame:
        """Ids of the orders with a complete line and a payment."""
        if "keyed_orders" in self.__dict__:
            return self.keyed_orders.select("order_id")
        ids = [df.select("order_id").distinct() for df in (source_item_lines(self.items), source_payments(self.payments))]
        return self.orders.select("order_id").distinct().join(ids[0], "order_id").join(ids[1], "order_id")

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        if not self.has_sources:
            return build_dim_payment_type(self.transactions)
        if "keyed_orders" in self.__dict__:
            return build_dim_payment_type(self.keyed_orders.select(F.explode("payment_types").alias("payment_type")))
        paid = source_payments(self.payments).join(self.kept_orders, "order_id", "left_semi")
        return build_dim_payment_type(paid.select(fill_missing("payment_type", "unknown").alias("payment_type")))

    @cached_property
    def dim_date(self) -> DataFrame:
        if not self.has_sources:
            return build_dim_date(self.transactions)
        if "keyed_orders" in self.__dict__:
            days = F.concat("further_days", F.array(*[F.col(c).cast("date") for c in ORDER_TIMESTAMPS]))
            return calendar(self.keyed_orders.select(F.explode(days).alias("d")))
        kept = self.kept_orders
        orders = self.orders.join(kept, "order_id", "left_semi").select(*[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS])
        lines = source_item_lines(self.items).join(kept, "order_id", "left_semi").select(
            parse_timestamp("shipping_limit_date").alias("shipping_limit_date"))
        return build_dim_date(orders.unionByName(lines, allowMissingColumns=True))

    @cached_property
    def keyed_orders(self) -> DataFrame:
        rolled = (source_rollup(self.orders, self.items, self.payments) if self.has_sources
                  else order_rollup(self.transactions, in_order=True))
        keyed = sequence_keys(rolled, "fact_order_key", ["order_id"], complete=lambda rows: lookup_key(
            rows, self.dim_customer, "customer_id", "customer_key"))
        # What follows from stored columns is added after numbering, not dealt out and stored with them.
        return shape_orders(keyed, self.created_at)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.keyed_orders.select(*FACT_ORDERS_COLUMNS)

    @cached_property
    def keyed_transactions(self) -> DataFrame:
        # With sources, nothing else reads the transactions: they needn't be staged.
        rows = self._transactions if self.has_sources and "transactions" not in self.__dict__ else self.transactions
        return key_transactions(rows, self.dim_customer, self.dim_merchant, self.dim_product, self.fact_orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.fact_order_items_wide.select(*FACT_ORDER_ITEMS_COLUMNS)

    @cached_property
    def fact_order_items_wide(self) -> DataFrame:
        """The item fact with the natural ids that found no key."""
        return build_fact_order_items(self.keyed_transactions, self.created_at)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return self.fact_payments_wide.select(*FACT_PAYMENTS_COLUMNS)

    @cached_property
    def fact_payments_wide(self) -> DataFrame:
        return build_fact_payments(self.keyed_transactions, self.dim_customer, self.dim_payment_type,
                                   self.fact_orders, self.created_at)

    def _source(self, name: str) -> DataFrame:
        table = getattr(self, name)
        if table is None:
            raise ValueError(f"the source grain needs the cleaned {name}")
        return table

    @cached_property
    def fact_orders_source_grain(self) -> DataFrame:
        for name in ("orders", "items", "payments"):
            self._source(name)
        return at_source_grain(self.keyed_orders).select(*FACT_ORDERS_COLUMNS)

    @cached_property
    def item_lines(self) -> DataFrame:
        """Source item lines of kept orders; numbering them takes a further
        pass over the table, which only the stored fact needs."""
        return build_item_lines(self._source("items"), self.dim_merchant, self.dim_product,
                                self.fact_orders, self.created_at)

    @cached_property
    def payment_lines(self) -> DataFrame:
        """Source payments of kept orders, not numbered either."""
        return build_payment_lines(self._source("payments"), self.dim_payment_type,
                                   self.fact_orders, self.created_at)

    @cached_property
    def fact_order_items_source_grain(self) -> DataFrame:
        return sequence_keys(self.item_lines.select(*FACT_ORDER_ITEMS_COLUMNS[1:]),
                             "fact_order_item_key").select(*FACT_ORDER_ITEMS_COLUMNS)

    @cached_property
    def fact_payments_source_grain(self) -> DataFrame:
        return sequence_keys(self.payment_lines.select(*FACT_PAYMENTS_COLUMNS[1:]),
                             "fact_payment_key").select(*FACT_PAYMENTS_COLUMNS)

    def tables(self, grain: str = "joined") -> dict[str, DataFrame]:
        """The eight warehouse tables, dimensions first, at the given grain."""
        if grain not in ("joined", "source"):
            raise ValueError("grain is 'joined' or 'source'")
        suffix = "" if grain == "joined" else "_source_grain"
        self.keyed_orders  # first, as the days and payment types come with the orders
        return {
            "dim_customer": self.dim_customer,
            "dim_merchant": self.dim_merchant,
            "dim_product": self.dim_product,
            "dim_payment_type": self.dim_payment_type,
            "dim_date": self.dim_date,
            "fact_orders": getattr(self, "fact_orders" + suffix),
            "fact_order_items": getattr(self, "fact_order_items" + suffix),
            "fact_payments": getattr(self, "fact_payments" + suffix),
        }


# Jobs over a raw folder.

def dim_customer_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).dim_customer


def dim_merchant_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).dim_merchant


def dim_product_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).dim_product


def dim_payment_type_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).dim_payment_type


def dim_date_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).dim_date


def fact_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).fact_orders


def fact_order_items_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).fact_order_items


def fact_payments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).fact_payments


def fact_orders_source_grain_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).fact_orders_source_grain


def fact_order_items_source_grain_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).fact_order_items_source_grain


def fact_payments_source_grain_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return StarSchema.from_raw(spark, raw_dir).fact_payments_source_grain


# The same tables in DuckDB SQL over the raw tables. Detail-fact keys and
# created_at have no fixed value, so checks compare the other columns.

def _sql_first(c: str) -> str:
    order = ", ".join(f"{x} NULLS LAST" for x in (*TRANSACTION_COLUMNS, "lifecycle_status"))
    return f"first({c} ORDER BY {order}) FILTER (WHERE {c} IS NOT NULL) AS {c}"


_SQL_DATE_KEY = "CAST(strftime(CAST({0} AS DATE), '%Y%m%d') AS INTEGER)"

WAREHOUSE_CTES = CLEAN_CTES + ",\n" + ",\n".join([
    f"""dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_unique_id,
         customer_zip_code_prefix, customer_city, customer_state, country
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST,
               customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST,
               country NULLS LAST) AS rn
        FROM (SELECT {sql_strip('customer_id')} AS customer_id, {sql_strip('customer_unique_id')} AS customer_unique_id,
                     customer_zip_code_prefix, {sql_title_case('customer_city')} AS customer_city,
                     {sql_upper_case('customer_state')} AS customer_state, {sql_title_case('country')} AS country
              FROM customers_clean WHERE customer_id IS NOT NULL))
  WHERE rn = 1)""",
    f"""dim_merchant AS (
  SELECT row_number() OVER (ORDER BY merchant_id) AS merchant_key, merchant_id, merchant_zip_code_prefix,
         merchant_city, merchant_state, country
  FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY merchant_zip_code_prefix NULLS LAST,
               merchant_city NULLS LAST, merchant_state NULLS LAST, country NULLS LAST) AS rn
        FROM (SELECT {sql_strip('merchant_id')} AS merchant_id, merchant_zip_code_prefix,
                     {sql_title_case('merchant_city')} AS merchant_city,
                     {sql_upper_case('merchant_state')} AS merchant_state, {sql_title_case('country')} AS country
              FROM merchants_clean WHERE merchant_id IS NOT NULL))
  WHERE rn = 1)""",
    f"""dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_category_name
  FROM (SELECT product_id, min(product_category_name) AS product_category_name
        FROM (SELECT {sql_strip('product_id')} AS product_id,
                     coalesce({sql_title_case('product_category_name')}, 'Unknown') AS product_category_name
              FROM products_clean WHERE product_id IS NOT NULL)
        GROUP BY product_id))""",
    f"""dim_payment_type AS (
  SELECT row_number() OVER (ORDER BY payment_type) AS payment_type_key, payment_type
  FROM (SELECT DISTINCT coalesce({sql_title_case('payment_type')}, 'Unknown') AS payment_type FROM transactions))""",
    """dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month_number,
         strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_number,
         CAST(year(d) AS INTEGER) AS year_number, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         CAST(isodow(d) AS INTEGER) AS day_of_week_number, strftime(d, '%A') AS day_of_week_name,
         isodow(d) IN (6, 7) AS is_weekend
  FROM (SELECT DISTINCT CAST(ts AS DATE) AS d
        FROM (SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                             order_delivered_customer_date, order_estimated_delivery_date,
                             shipping_limit_date]) AS ts FROM transactions)
        WHERE ts IS NOT NULL))""",
    f"""order_rollup AS (
  SELECT order_id, {', '.join(_sql_first(c) for c in ORDER_FIRST_VALUES)},
         CAST(count(product_id) AS INTEGER) AS item_count,
         CAST(count(DISTINCT product_id) AS INTEGER) AS distinct_product_count,
         CAST(sum(price) AS DECIMAL(14,2)) AS total_item_value,
         CAST(sum(payment_value) AS DECIMAL(14,2)) AS total_payment_value
  FROM transactions WHERE order_id IS NOT NULL GROUP BY order_id)""",
    f"""fact_orders AS (
  SELECT row_number() OVER (ORDER BY r.order_id) AS fact_order_key, r.order_id, c.customer_key,
         {', '.join(_SQL_DATE_KEY.format('r.' + v) + ' AS ' + k for k, v in ORDER_DATE_KEYS.items())},
         r.order_status, r.lifecycle_status,
         {', '.join('r.' + t for t in ORDER_TIMESTAMPS)},
         r.item_count, r.distinct_product_count, r.total_item_value, r.total_payment_value
  FROM order_rollup r LEFT JOIN dim_customer c ON r.customer_id = c.customer_id)""",
    """source_lines AS (
  SELECT * FROM items_clean
  WHERE merchant_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL)""",
    """source_payments AS (SELECT * FROM payments_clean WHERE payment_value IS NOT NULL)""",
    f"""fact_orders_source_grain AS (
  SELECT f.fact_order_key, f.order_id, f.customer_key, {', '.join('f.' + k for k in ORDER_DATE_KEYS)},
         f.order_status, f.lifecycle_status, {', '.join('f.' + t for t in ORDER_TIMESTAMPS)},
         CAST(l.item_count AS INTEGER) AS item_count,
         CAST(l.distinct_product_count AS INTEGER) AS distinct_product_count,
         CAST(l.total_item_value AS DECIMAL(14,2)) AS total_item_value,
         CAST(p.total_payment_value AS DECIMAL(14,2)) AS total_payment_value
  FROM fact_orders f
  LEFT JOIN (SELECT order_id, count(*) AS item_count, count(DISTINCT product_id) AS distinct_product_count,
                    sum(price) AS total_item_value FROM source_lines GROUP BY order_id) l
         ON f.order_id = l.order_id
  LEFT JOIN (SELECT order_id, sum(payment_value) AS total_payment_value FROM source_payments
             GROUP BY order_id) p ON f.order_id = p.order_id)""",
    f"""fact_order_items AS (
  SELECT fo.fact_order_key, t.order_id, c.customer_key, m.merchant_key, p.product_key,
         {_SQL_DATE_KEY.format('t.order_purchase_timestamp')} AS purchase_date_key,
         {_SQL_DATE_KEY.format('t.shipping_limit_date')} AS shipping_limit_date_key,
         t.order_status, t.order_purchase_timestamp, t.shipping_limit_date, t.price,
         t.price AS line_total_value
  FROM transactions t
  LEFT JOIN fact_orders fo ON t.order_id = fo.order_id
  LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
  LEFT JOIN dim_merchant m ON t.merchant_id = m.merchant_id
  LEFT JOIN dim_product p ON t.product_id = p.product_id)""",
    f"""fact_payments AS (
  SELECT fo.fact_order_key, t.order_id, c.customer_key, pt.payment_type_key,
         {_SQL_DATE_KEY.format('t.order_purchase_timestamp')} AS purchase_date_key,
         1 AS payment_sequential, t.payment_value, t.order_status, t.order_purchase_timestamp
  FROM transactions t
  LEFT JOIN fact_orders fo ON t.order_id = fo.order_id
  LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
  LEFT JOIN dim_payment_type pt ON coalesce({sql_title_case('t.payment_type')}, 'Unknown') = pt.payment_type)""",
    f"""fact_order_items_source_grain AS (
  SELECT fo.fact_order_key, l.order_id, fo.customer_key, m.merchant_key, p.product_key,
         fo.purchase_date_key,
         {_SQL_DATE_KEY.format(sql_parse_timestamp('l.shipping_limit_date'))} AS shipping_limit_date_key,
         fo.order_status, fo.order_purchase_timestamp,
         {sql_parse_timestamp('l.shipping_limit_date')} AS shipping_limit_date,
         l.price, l.price AS line_total_value
  FROM source_lines l
  JOIN fact_orders fo ON l.order_id = fo.order_id
  LEFT JOIN dim_merchant m ON l.merchant_id = m.merchant_id
  LEFT JOIN dim_product p ON l.product_id = p.product_id)""",
    f"""fact_payments_source_grain AS (
  SELECT fo.fact_order_key, s.order_id, fo.customer_key, pt.payment_type_key, fo.purchase_date_key,
         1 AS payment_sequential, s.payment_value, fo.order_status, fo.order_purchase_timestamp
  FROM source_payments s
  JOIN fact_orders fo ON s.order_id = fo.order_id
  LEFT JOIN dim_payment_type pt ON coalesce({sql_title_case('s.payment_type')}, 'Unknown') = pt.payment_type)""",
])

DIM_CUSTOMER_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_customer"
DIM_MERCHANT_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_merchant"
DIM_PRODUCT_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_product"
DIM_PAYMENT_TYPE_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_payment_type"
DIM_DATE_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_date"
FACT_ORDERS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM fact_orders"
FACT_ORDER_ITEMS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM fact_order_items"
FACT_PAYMENTS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM fact_payments"
FACT_ORDERS_SOURCE_GRAIN_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM fact_orders_source_grain"
FACT_ORDER_ITEMS_SOURCE_GRAIN_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM fact_order_items_source_grain"
FACT_PAYMENTS_SOURCE_GRAIN_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM fact_payments_source_grain"
