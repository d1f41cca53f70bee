"""The sales cube over a small shop made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.plans.reports import sales_cube


def test_cube_counts_orders_and_buyers_once_without_copying_lines_first(spark):
    jan, feb = dt.datetime(2021, 1, 5), dt.datetime(2021, 2, 5)

    class Shop:
        """Buyer ann has two accounts, order d has an unknown account and order a two categories."""
        item_lines = spark.createDataFrame(
            [("a", 1, 1, jan), ("a", 1, 1, jan), ("a", 1, 2, jan), ("b", 2, 1, feb), ("c", 3, None, jan), ("d", None, 2, None),
             ("e", 4, 1, jan), ("f", 4, 1, jan)],
            "order_id string, customer_key long, product_key long, order_purchase_timestamp timestamp_ntz").selectExpr(
            "*", "CAST(1.5 AS decimal(14,2)) AS price")
        dim_customer = spark.createDataFrame([(1, "ann", "SP"), (2, "ann", "SP"), (3, "bob", "RJ"), (4, None, "SP")],
                                             "customer_key long, customer_unique_id string, customer_state string")
        dim_product = spark.createDataFrame([(1, "Toys"), (2, "Art")], "product_key long, product_category_name string")

    cube = sales_cube(Shop)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    value = lambda lines: Decimal("1.50") * lines
    assert found[False, False, False, None, None, None] == (8, 6, 2, value(8))
    assert found[False, True, False, None, "SP", None] == (6, 4, 1, value(6))
    assert found[False, False, True, None, None, "Toys"] == (5, 4, 1, value(5))
    assert found[False, False, True, None, None, "Art"] == (2, 2, 1, value(2))
    assert found[True, False, False, None, None, None] == (1, 1, 0, value(1))
    assert found[True, True, True, "2021-01", "SP", "Toys"] == (4, 3, 1, value(4))
    assert len({key[:3] for key in found}) == 8
