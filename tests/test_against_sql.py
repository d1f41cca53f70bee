"""Staging and warehouse tables against the same rules written in DuckDB SQL,
over the shipped raw tables, including the copy with NULLs and repeats."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from tillroll.plans import staging, warehouse

STAGING = ["clean_customers", "clean_merchants", "clean_products", "clean_orders", "clean_items",
           "clean_payments", "merge_transactions", "resolve_lifecycle"]
WAREHOUSE = ["dim_customer", "dim_merchant", "dim_product", "dim_payment_type", "dim_date",
             "fact_orders", "fact_order_items", "fact_payments", "fact_orders_source_grain",
             "fact_order_items_source_grain", "fact_payments_source_grain"]
UNFIXED = ["created_at", "fact_order_item_key", "fact_payment_key"]


@pytest.mark.parametrize("name", STAGING)
def test_staging_matches_sql(spark, sf_small, name):
    df = getattr(staging, f"{name}_job")(spark, sf_small)
    assert_same_rows(df, sf_small, getattr(staging, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", WAREHOUSE)
def test_warehouse_matches_sql(spark, sf_small, name):
    df = getattr(warehouse, f"{name}_job")(spark, sf_small)
    assert_same_rows(df, sf_small, getattr(warehouse, f"{name.upper()}_SQL"), ignore=UNFIXED)


@pytest.mark.parametrize("name", ["resolve_lifecycle", "dim_customer", "fact_orders",
                                  "fact_payments_source_grain"])
def test_odd_rows_match_sql(spark, odd_dir, name):
    module = staging if hasattr(staging, f"{name}_job") else warehouse
    df = getattr(module, f"{name}_job")(spark, odd_dir)
    assert_same_rows(df, odd_dir, getattr(module, f"{name.upper()}_SQL"), ignore=UNFIXED)
