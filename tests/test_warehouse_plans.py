"""How often the warehouse builders deal rows out, and by what."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.quality import Constraint, constraint_violations
from tillroll.plans.warehouse import StarSchema, build_fact_payments, order_rollup, tidy_customers
from tillroll.sources.raw import ORDER_TIMESTAMPS

DAY = dt.datetime(2021, 1, 5, 12)
SCHEMA = ("order_id string, customer_id string, order_status string, " + "".join(f"{c} timestamp_ntz, " for c in ORDER_TIMESTAMPS)
          + "merchant_id string, price decimal(14,2), product_id string, shipping_limit_date timestamp_ntz, "
            "payment_type string, payment_value decimal(14,2), lifecycle_status string")


def transactions(spark):
    """Rows made up for the test: order a has two raw rows, one without a buyer."""
    row = lambda order, buyer, status, product, kind: (
        order, buyer, status, DAY, None, None, None, DAY, "m1", Decimal("2.50"), product, DAY, kind, Decimal("4.00"), "pending")
    return spark.createDataFrame([
        row("a", None, "created", "p1", "card"), row("a", None, "created", "p2", "card"),
        row("a", "c2", "shipped", "p1", "card"), row("a", "c2", "shipped", "p2", "card"), row("b", "c1", "created", "p1", " Card")], SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_are_dealt_out_once(spark):
    rolled = order_rollup(transactions(spark))
    assert plan(rolled).count("Exchange hashpartitioning") + plan(rolled).count("Exchange SinglePartition") == 1
    found = {r.order_id: r for r in rolled.collect()}
    assert (found["a"].customer_id, found["a"].order_status, found["a"].item_count, found["a"].distinct_product_count,
            found["a"].total_item_value, found["a"].total_payment_value) == ("c2", "shipped", 4, 2, Decimal("10.00"), Decimal("16.00"))
    assert found["b"].customer_id == "c1" and len(found) == 2


def test_payments_are_not_dealt_out_by_type(spark):
    """Even where Spark wouldn't broadcast by itself."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        check_payment_joins(spark)
    finally:
        spark.conf.set(threshold, before)


def check_payment_joins(spark):
    types = spark.createDataFrame([(1, "Card")], "payment_type_key long, payment_type string")
    buyers = spark.createDataFrame([(1, "c1"), (2, "c2")], "customer_key long, customer_id string")
    orders = spark.createDataFrame([(1, "a"), (2, "b")], "fact_order_key long, order_id string")
    rows = transactions(spark)
    keyed = build_fact_payments(rows, buyers, types, orders, F.lit(DAY))
    joins = [line for line in plan(keyed).splitlines() if "Join" in line and "payment_type" in line and "_tidy" not in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    assert sorted((r.order_id, r.payment_type_key) for r in keyed.collect()) == [("a", 1)] * 4 + [("b", 1)]


def test_detail_facts_share_their_lookups(spark, sf_small):
    star = StarSchema.from_raw(spark, sf_small)
    items, payments = star.fact_order_items, star.fact_payments
    assert set(items.inputFiles()) & set(payments.inputFiles())
    keys = sorted(r[0] for r in items.select("fact_order_item_key").collect())
    assert keys == list(range(1, len(keys) + 1)) == sorted(r[0] for r in payments.select("fact_payment_key").collect())


def test_days_and_payment_types_come_with_the_orders(spark, sf_small):
    alone, after = (StarSchema.from_raw(spark, sf_small) for _ in range(2))
    stored = set(after.keyed_orders.inputFiles())
    for name in ("dim_date", "dim_payment_type"):
        expected, found = getattr(alone, name), getattr(after, name)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert set(after.dim_date.inputFiles()) <= stored


def test_constraints_are_judged_after_one_shuffle_of_the_values(spark):
    """Made-up tables: a number refers to a number and to a text."""
    tables = {"p": spark.sql("SELECT * FROM VALUES (1L, '1'), (2L, '2'), (2L, NULL) AS t(k, name)"),
              "c": spark.sql("SELECT * FROM VALUES (1, 1), (3, 3), (3, 2), (NULL, 2) AS t(k, n)")}
    checked = constraint_violations(tables, [
        Constraint("p", "k", "primary_key"), Constraint("p", "name", "primary_key"), Constraint("c", "k", "not_null"),
        Constraint("c", "k", "foreign_key", "p", "k"), Constraint("c", "n", "foreign_key", "p", "name"), Constraint("c", "k", "unique")])
    assert plan(checked).count("Exchange hashpartitioning(") <= 2
    assert [r.violations for r in sorted(checked.collect(), key=lambda r: (r.table_name, r.column_name, r.kind))] == [2, 1, 2, 1, 2, 1]


def test_buyers_and_orders_are_numbered_after_one_shuffle(spark):
    buyers = spark.createDataFrame([], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                       "customer_city string, customer_state string, country string")
    for rows, natural in ((tidy_customers(buyers, in_order=True), "customer_id"), (order_rollup(transactions(spark), in_order=True), "order_id")):
        assert plan(rows.orderBy(F.col(natural).asc_nulls_last())).count("Exchange") == 1
