"""A small hand-made marketplace, loaded end to end, against values worked
out by hand. The rows are invented for the test; they cover a padded city,
an exact repeat, a NULL id, a leading-zero postal prefix, an order with two
lines and two payments, a cancelled order with a delivery date, an order
without lines, one without payments, an unparseable delivery date, an
unknown product and a December day in ISO week 1."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import staging
from tillroll.plans.warehouse import StarSchema
from tillroll.sources.raw import (
    ORDER_ITEMS, ORDER_PAYMENTS, SHOP_CUSTOMERS, SHOP_ORDERS, SHOP_PRODUCTS, SHOP_SELLERS,
    conform_declared_types, map_null_tokens, normalize_column_names,
)

CUSTOMERS = (["Customer ID", "customer-unique-id", "customer_zip_code_prefix", "customer_city",
              "customer_state"],
             [["c1", "u1", "01037", "são paulo", "sp"],
              ["c1", "u1", "01037", "são paulo", "sp"],
              ["c2", "u2", "13450", " santa barbara d'oeste ", "SP"],
              ["c10", "u1", "13840", "mogi-guacu", "sp"],
              ["", "u9", "99999", "nowhere", "xx"]])
SELLERS = (["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
           [["s1", "14195", "campinas", "sp"],
            ["s2", "20031", "RIO DE JANEIRO", "rj"],
            ["s2", "20031", "rio de janeiro", "RJ"]])
PRODUCTS = (["product_id", "product_category_name"], [["p1", "cama_mesa_banho"], ["p2", ""]])
ORDERS = (["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
           "order_delivered_carrier_date", "order_delivered_customer_date",
           "order_estimated_delivery_date"],
          [["o1", "c1", "delivered", "2017-01-01 10:00:00", "2017-01-01 11:00:00", "2017-01-03 09:00:00",
            "2017-01-07 15:00:00", "2017-01-20 00:00:00"],
           ["o2", "c2", "canceled", "2017-01-01 12:00:00", "2017-01-01 13:00:00", "2017-01-03 09:00:00",
            "2017-01-07 16:00:00", "2017-01-20 00:00:00"],
           ["o3", "c10", "shipped", "2017-01-03 08:00:00", "2017-01-03 08:30:00", "2017-01-07 09:00:00",
            "", "2017-01-20 00:00:00"],
           ["o4", "c2", "unavailable", "2017-02-01 08:00:00", "", "", "", "2017-02-20 00:00:00"],
           ["o5", "c1", "delivered", "2017-03-01 08:00:00", "2017-03-01 09:00:00", "2017-03-02 09:00:00",
            "2017-03-05 09:00:00", "2017-03-20 00:00:00"],
           ["o6", "c1", "delivered", "2017-01-03 10:00:00", "2017-01-03 11:00:00", "2017-01-07 10:00:00",
            "not-a-date", "2017-01-20 00:00:00"],
           ["o7", "c2", "processing", "2018-12-31 23:59:59", "", "", "", "2019-01-20 00:00:00"]])
ITEMS = (["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
          "freight_value"],
         [["o1", "1", "p1", "s1", "2017-01-03 00:00:00", "10.00", "1.00"],
          ["o1", "2", "p2", "s2", "2017-01-03 00:00:00", "20.00", "2.00"],
          ["o2", "1", "p1", "s1", "2017-01-03 00:00:00", "10.00", "1.00"],
          ["o3", "1", "p2", "s2", "2017-01-07 00:00:00", "5.00", "0.50"],
          ["o3", "2", "p2", "s2", "2017-01-07 00:00:00", "5.00", "0.50"],
          ["o3", "2", "p2", "s2", "2017-01-07 00:00:00", "5.00", "0.50"],
          ["o5", "1", "p1", "s1", "2017-03-02 00:00:00", "10.00", "1.00"],
          ["o6", "1", "p9", "s1", "2017-01-07 00:00:00", "7.50", "0.00"],
          ["o7", "1", "p1", "s1", "2019-01-20 00:00:00", "10.00", "1.00"]])
PAYMENTS = (["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
            [["o1", "1", "credit_card", "2", "25.00"],
             ["o1", "2", "voucher", "1", "8.00"],
             ["o2", "1", "", "1", "11.00"],
             ["o3", "1", "boleto", "1", "11.00"],
             ["o4", "1", "debit_card", "1", "40.00"],
             ["o6", "1", "credit_card", "1", "7.50"],
             ["o7", "1", "boleto", "1", "11.00"]])


def raw_frame(spark, table, spec):
    header, rows = table
    df = spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in header))
    return map_null_tokens(conform_declared_types(normalize_column_names(df), spec))


@pytest.fixture(scope="module")
def star(spark):
    customers = staging.clean_customers(raw_frame(spark, CUSTOMERS, SHOP_CUSTOMERS))
    merchants = staging.clean_merchants(raw_frame(spark, SELLERS, SHOP_SELLERS))
    products = staging.clean_products(raw_frame(spark, PRODUCTS, SHOP_PRODUCTS))
    orders = staging.clean_orders(raw_frame(spark, ORDERS, SHOP_ORDERS))
    items = staging.clean_items(raw_frame(spark, ITEMS, ORDER_ITEMS))
    payments = staging.clean_payments(raw_frame(spark, PAYMENTS, ORDER_PAYMENTS))
    tx = staging.resolve_lifecycle(staging.merge_transactions(orders, items, payments))
    return StarSchema(customers, merchants, products, tx, orders=orders, items=items, payments=payments,
                      load_time=dt.datetime(2024, 1, 1, 12, 0, 0))


def rows(df, *cols, order=None):
    return [tuple(r) for r in df.select(*cols).orderBy(*(order or cols)).collect()]


def test_transactions_keep_complete_rows(star):
    assert star.transactions.count() == 9


def test_dim_customer(star):
    assert rows(star.dim_customer, "customer_key", "customer_id", "customer_unique_id",
                "customer_zip_code_prefix", "customer_city", "customer_state", "country") == [
        (1, "c1", "u1", "01037", "São Paulo", "SP", "Brazil"),
        (2, "c10", "u1", "13840", "Mogi-Guacu", "SP", "Brazil"),
        (3, "c2", "u2", "13450", "Santa Barbara D'Oeste", "SP", "Brazil"),
    ]


def test_dim_merchant_and_product(star):
    assert rows(star.dim_merchant, "merchant_key", "merchant_id", "merchant_city", "merchant_state") == [
        (1, "s1", "Campinas", "SP"), (2, "s2", "Rio De Janeiro", "RJ")]
    assert rows(star.dim_product, "product_key", "product_id", "product_category_name") == [
        (1, "p1", "Cama_Mesa_Banho"), (2, "p2", "Unknown")]


def test_dim_payment_type(star):
    assert rows(star.dim_payment_type, "payment_type_key", "payment_type") == [
        (1, "Boleto"), (2, "Credit_Card"), (3, "Unknown"), (4, "Voucher")]


def test_dim_date(star):
    got = rows(star.dim_date, "date_key", "week_of_year", "day_of_week_number", "day_of_week_name",
               "month_name", "is_weekend")
    assert got == [
        (20170101, 52, 7, "Sunday", "January", True),
        (20170103, 1, 2, "Tuesday", "January", False),
        (20170107, 1, 6, "Saturday", "January", True),
        (20170120, 3, 5, "Friday", "January", False),
        (20181231, 1, 1, "Monday", "December", False),
        (20190120, 3, 7, "Sunday", "January", True),
    ]


def test_fact_orders(star):
    got = rows(star.fact_orders, "fact_order_key", "order_id", "customer_key", "purchase_date_key",
               "delivered_customer_date_key", "lifecycle_status", "item_count",
               "distinct_product_count", "total_item_value", "total_payment_value")
    assert got == [
        (1, "o1", 1, 20170101, 20170107, "delivered", 4, 2, Decimal("60.00"), Decimal("66.00")),
        (2, "o2", 3, 20170101, 20170107, "cancelled", 1, 1, Decimal("10.00"), Decimal("11.00")),
        (3, "o3", 2, 20170103, None, "in_transit", 2, 1, Decimal("10.00"), Decimal("22.00")),
        (4, "o6", 1, 20170103, None, "delivered", 1, 1, Decimal("7.50"), Decimal("7.50")),
        (5, "o7", 3, 20181231, None, "pending", 1, 1, Decimal("10.00"), Decimal("11.00")),
    ]
    assert star.fact_orders.select("created_at").distinct().count() == 1


def test_joined_measures_need_no_join(spark, sf_medium):
    loaded = StarSchema.from_raw(spark, sf_medium)
    joined = StarSchema(loaded._customers, loaded._merchants, loaded._products, loaded.transactions,
                        load_time=dt.datetime(2024, 1, 1))
    for name in ("dim_payment_type", "dim_date", "fact_orders"):
        one, two = (getattr(s, name).drop("created_at") for s in (loaded, joined))
        assert one.count() == two.count() > 0
        assert one.exceptAll(two).isEmpty()


def test_detail_facts(star):
    items = star.fact_order_items
    got = sorted((r[0], r[1], r[2] if r[2] is not None else 0, r[3], r[4]) for r in items.select(
        "fact_order_key", "merchant_key", "product_key", "shipping_limit_date_key",
        "line_total_value").collect())
    assert got == sorted([
        (1, 1, 1, 20170103, Decimal("10.00")), (1, 1, 1, 20170103, Decimal("10.00")),
        (1, 2, 2, 20170103, Decimal("20.00")), (1, 2, 2, 20170103, Decimal("20.00")),
        (2, 1, 1, 20170103, Decimal("10.00")), (3, 2, 2, 20170107, Decimal("5.00")),
        (3, 2, 2, 20170107, Decimal("5.00")), (4, 1, 0, 20170107, Decimal("7.50")),
        (5, 1, 1, 20190120, Decimal("10.00"))])
    assert sorted(r[0] for r in items.select("fact_order_item_key").collect()) == list(range(1, 10))
    pays = sorted(tuple(r) for r in star.fact_payments.select(
        "fact_order_key", "payment_type_key", "payment_sequential", "payment_value").collect())
    assert pays == sorted([
        (1, 2, 1, Decimal("25.00")), (1, 2, 1, Decimal("25.00")), (1, 4, 1, Decimal("8.00")),
        (1, 4, 1, Decimal("8.00")), (2, 3, 1, Decimal("11.00")), (3, 1, 1, Decimal("11.00")),
        (3, 1, 1, Decimal("11.00")), (4, 2, 1, Decimal("7.50")), (5, 1, 1, Decimal("11.00"))])


def test_source_grain(star):
    got = {r.order_id: (r.item_count, r.total_item_value, r.total_payment_value)
           for r in star.fact_orders_source_grain.collect()}
    assert got["o1"] == (2, Decimal("30.00"), Decimal("33.00"))
    assert got["o3"] == (2, Decimal("10.00"), Decimal("11.00"))
    assert star.fact_order_items_source_grain.count() == 7
    assert star.fact_payments_source_grain.count() == 6


def test_eight_tables_hold_forty_rows(star):
    assert sum(df.count() for df in star.tables().values()) == 40


def test_missing_column_fails_before_output(spark):
    df = spark.createDataFrame([("c1", "u1")], "customer_id string, customer_unique_id string")
    with pytest.raises(ValueError, match="customer_zip_code_prefix, customer_city, customer_state"):
        staging.clean_customers(df)


def test_timestamps_parse_to_ntz(star):
    schema = dict(star.transactions.dtypes)
    assert schema["order_purchase_timestamp"] == "timestamp_ntz"
    o6 = star.transactions.where(F.col("order_id") == "o6").first()
    assert o6.order_delivered_customer_date is None and o6.lifecycle_status == "delivered"
