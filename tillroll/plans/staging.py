"""Staging layer: clean six raw datasets, join and classify transactions.

Each `clean_*` function takes a raw DataFrame (as read by
`tillroll.sources.raw`) and returns the staging rows; the `*_job` functions
take a session and a raw folder. Repeats are removed on whole raw rows before
projection, so rows that differ only in a dropped column both stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import parse_money, sql_parse_money
from tillroll.functions.temporal import parse_timestamp, sql_parse_timestamp
from tillroll.functions.text import sql_strip, strip
from tillroll.operators.cleaning import distinct_rows, drop_incomplete, fill_missing, optional_column, require_columns
from tillroll.sources.raw import (
    ORDER_ITEMS, ORDER_PAYMENTS, ORDER_TIMESTAMPS, SHOP_CUSTOMERS, SHOP_ORDERS, SHOP_PRODUCTS,
    SHOP_SELLERS, RawSource, conform_declared_types, map_null_tokens, normalize_column_names, sql_raw_view,
)

COUNTRY = "Brazil"  # every buyer and seller of the marketplace is in one country

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS)
TRANSACTION_TIMESTAMPS = (*ORDER_TIMESTAMPS, "shipping_limit_date")
TRANSACTION_COLUMNS = (
    *ORDER_COLUMNS, "merchant_id", "price", "product_id", "shipping_limit_date",
    "payment_type", "payment_value",
)

SELLER_TO_MERCHANT = {
    "seller_id": "merchant_id",
    "seller_zip_code_prefix": "merchant_zip_code_prefix",
    "seller_city": "merchant_city",
    "seller_state": "merchant_state",
}


def clean_customers(raw: DataFrame) -> DataFrame:
    """Distinct raw buyer rows; postal prefix stripped (kept as text with its
    leading zeros); a constant country."""
    require_columns(raw, SHOP_CUSTOMERS.required)
    return distinct_rows(raw).select(
        "customer_id", "customer_unique_id",
        strip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city", "customer_state", F.lit(COUNTRY).alias("country"))


def clean_merchants(raw: DataFrame) -> DataFrame:
    """Distinct raw seller rows with seller columns renamed to merchant columns."""
    require_columns(raw, SHOP_SELLERS.required)
    renamed = distinct_rows(raw).withColumnsRenamed(SELLER_TO_MERCHANT)
    return renamed.select(
        "merchant_id",
        strip("merchant_zip_code_prefix").alias("merchant_zip_code_prefix"),
        "merchant_city", "merchant_state", F.lit(COUNTRY).alias("country"))


def clean_products(raw: DataFrame) -> DataFrame:
    """Distinct raw product rows (all columns compared), then id and category
    with a NULL category read as 'unknown'."""
    require_columns(raw, SHOP_PRODUCTS.required)
    return distinct_rows(raw).select(
        "product_id",
        fill_missing("product_category_name", "unknown").alias("product_category_name"))


def clean_orders(raw: DataFrame) -> DataFrame:
    """Distinct raw order rows; timestamps stay text."""
    require_columns(raw, SHOP_ORDERS.required)
    return distinct_rows(raw).select(*ORDER_COLUMNS)


def clean_items(raw: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Order lines with exact money: price and freight become decimal(14,2)
    before repeats are removed, so '58.9' equals '58.90'. Columns named as
    `optional` may be missing and are then NULL."""
    require_columns(raw, [c for c in ORDER_ITEMS.required if c not in optional])
    typed = raw.withColumns({
        "price": parse_money("price"),
        "freight_value": parse_money("freight_value"),
    })
    return distinct_rows(typed).select(
        "order_id", F.col("seller_id").alias("merchant_id"), "product_id",
        optional_column(typed, "shipping_limit_date", "string").alias("shipping_limit_date"), "price", "freight_value")


OPTIONAL_ITEM_COLUMNS = ("shipping_limit_date",)


def load_item_versions(extracts: Sequence[DataFrame]) -> DataFrame:
    """The staging item lines of extracts whose columns differ.

    Columns match by normalised name. All required columns that are missing
    anywhere are named in one error before any row is read; further columns
    only tell repeats apart.
    """
    named = [normalize_column_names(df) for df in extracts]
    missing = [f"{c} (extract {number})" for number, df in enumerate(named, 1) for c in ORDER_ITEMS.column_names
               if c not in df.columns and c not in OPTIONAL_ITEM_COLUMNS]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return reduce(DataFrame.unionByName, [
        clean_items(map_null_tokens(conform_declared_types(df, ORDER_ITEMS)), OPTIONAL_ITEM_COLUMNS) for df in named])


def clean_payments(raw: DataFrame) -> DataFrame:
    """Payments with exact money; returned, not stored as a staging table."""
    require_columns(raw, ORDER_PAYMENTS.required)
    typed = raw.withColumn("payment_value", parse_money("payment_value"))
    return distinct_rows(typed).select(
        "order_id", "payment_type", F.col("payment_installments").cast("bigint"),
        "payment_value")


def merge_transactions(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders left-joined to their item lines, then to their payments.

    An order with i lines and p payments yields max(1,i) x max(1,p) rows.
    Both joins are on order_id, so the three inputs are shuffled once each
    and the second join reuses the first one's partitioning.
    """
    lines = items.select("order_id", "merchant_id", "price", "product_id", "shipping_limit_date")
    pays = payments.select("order_id", "payment_type", "payment_value")
    return (orders.join(lines, "order_id", "left")
            .join(pays, "order_id", "left")
            .select(*TRANSACTION_COLUMNS))


def lifecycle_status(order_status: str = "order_status",
                     delivered: str = "order_delivered_customer_date",
                     carrier: str = "order_delivered_carrier_date") -> F.Column:
    """Lifecycle from the raw text, first match wins: exact 'canceled' status,
    then any customer delivery text, then any carrier text, else pending."""
    return (F.when(F.col(order_status) == "canceled", "cancelled")
            .when(F.col(delivered).isNotNull(), "delivered")
            .when(F.col(carrier).isNotNull(), "in_transit")
            .otherwise("pending"))


def classify_orders(rows: DataFrame, timestamps: tuple[str, ...] = ORDER_TIMESTAMPS) -> DataFrame:
    """Classify the lifecycle from the unparsed text, then parse the timestamps."""
    return rows.withColumn("lifecycle_status", lifecycle_status()).withColumns(
        {c: parse_timestamp(c) for c in timestamps})


def resolve_lifecycle(transactions: DataFrame) -> DataFrame:
    """Keep complete rows, fill the payment type, classify and parse them."""
    kept = drop_incomplete(transactions, ["merchant_id", "product_id", "price", "payment_value"])
    return classify_orders(kept.withColumn("payment_type", fill_missing("payment_type", "unknown")),
                           TRANSACTION_TIMESTAMPS)


def order_tables(raw: RawSource) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned orders, item lines and payments, dealt out by order id first, so
    that removing repeats and joining or grouping by order need no other shuffle."""
    return (clean_orders(raw["shop_orders"].repartition("order_id")),
            clean_items(raw["order_items"].repartition("order_id")),
            clean_payments(raw["order_payments"].repartition("order_id")))


def staging_transactions(raw: RawSource) -> DataFrame:
    """The staging transactions of one raw source."""
    return resolve_lifecycle(merge_transactions(*order_tables(raw)))


# Jobs over a raw folder.

def clean_customers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_customers(RawSource(spark, raw_dir)["shop_customers"])


def clean_merchants_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_merchants(RawSource(spark, raw_dir)["shop_sellers"])


def clean_products_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_products(RawSource(spark, raw_dir)["shop_products"])


def clean_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_orders(RawSource(spark, raw_dir)["shop_orders"])


def clean_items_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_items(RawSource(spark, raw_dir)["order_items"])


def clean_payments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_payments(RawSource(spark, raw_dir)["order_payments"])


def merge_transactions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return merge_transactions(*order_tables(RawSource(spark, raw_dir)))


def resolve_lifecycle_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging_transactions(RawSource(spark, raw_dir))


# The same staging rows in DuckDB SQL over the raw tables, as CTEs that the
# checks of later layers build on.

CLEAN_CTES = ",\n".join([
    sql_raw_view("shop_customers"),
    sql_raw_view("shop_sellers"),
    sql_raw_view("shop_products"),
    sql_raw_view("shop_orders"),
    sql_raw_view("order_items"),
    sql_raw_view("order_payments"),
    f"""customers_clean AS (
  SELECT customer_id, customer_unique_id, {sql_strip('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         customer_city, customer_state, 'Brazil' AS country
  FROM (SELECT DISTINCT * FROM raw_shop_customers))""",
    f"""merchants_clean AS (
  SELECT seller_id AS merchant_id, {sql_strip('seller_zip_code_prefix')} AS merchant_zip_code_prefix,
         seller_city AS merchant_city, seller_state AS merchant_state, 'Brazil' AS country
  FROM (SELECT DISTINCT * FROM raw_shop_sellers))""",
    """products_clean AS (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name
  FROM (SELECT DISTINCT * FROM raw_shop_products))""",
    """orders_clean AS (SELECT DISTINCT * FROM raw_shop_orders)""",
    f"""items_clean AS (
  SELECT order_id, seller_id AS merchant_id, product_id, shipping_limit_date, price, freight_value
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
               {sql_parse_money('price')} AS price, {sql_parse_money('freight_value')} AS freight_value
        FROM raw_order_items))""",
    f"""payments_clean AS (
  SELECT order_id, payment_type, payment_installments, payment_value
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments,
               {sql_parse_money('payment_value')} AS payment_value
        FROM raw_order_payments))""",
    """merged AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         i.merchant_id, i.price, i.product_id, i.shipping_limit_date, p.payment_type, p.payment_value
  FROM orders_clean o
  LEFT JOIN items_clean i ON o.order_id = i.order_id
  LEFT JOIN payments_clean p ON o.order_id = p.order_id)""",
    f"""transactions AS (
  SELECT order_id, customer_id, order_status,
         {sql_parse_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
         {sql_parse_timestamp('order_approved_at')} AS order_approved_at,
         {sql_parse_timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {sql_parse_timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
         {sql_parse_timestamp('order_estimated_delivery_date')} AS order_estimated_delivery_date,
         merchant_id, price, product_id,
         {sql_parse_timestamp('shipping_limit_date')} AS shipping_limit_date,
         coalesce(payment_type, 'unknown') AS payment_type, payment_value,
         CASE WHEN order_status = 'canceled' THEN 'cancelled'
              WHEN order_delivered_customer_date IS NOT NULL THEN 'delivered'
              WHEN order_delivered_carrier_date IS NOT NULL THEN 'in_transit'
              ELSE 'pending' END AS lifecycle_status
  FROM merged
  WHERE merchant_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
    AND payment_value IS NOT NULL)""",
])

CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM customers_clean"
CLEAN_MERCHANTS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM merchants_clean"
CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM products_clean"
CLEAN_ORDERS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM orders_clean"
CLEAN_ITEMS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM items_clean"
CLEAN_PAYMENTS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM payments_clean"
MERGE_TRANSACTIONS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM merged"
RESOLVE_LIFECYCLE_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM transactions"
