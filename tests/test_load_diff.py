"""Two loads of the warehouse are compared by what their rows mean."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans.load_diff import NATURAL_IDS, last_load_diff, warehouse_load_diff
from tillroll.plans.warehouse import WAREHOUSE_SCHEMAS, StarSchema
from tillroll.sources.sinks import TableStore, declared_columns


def warehouse(spark, **rows):
    """Made-up tables; each row names the columns that aren't null."""
    return {name: spark.createDataFrame([], schema).unionByName(
                spark.createDataFrame([[str(row[c]) if c in row else None for c, _ in declared_columns(schema)]
                                       for row in rows.get(name, [])], ", ".join(f"{c} string" for c, _ in declared_columns(schema)))
                .select(*[F.col(c).cast(t).alias(c) for c, t in declared_columns(schema)]))
            for name, schema in WAREHOUSE_SCHEMAS.items()}


def found(diff):
    rows = diff.collect()
    assert len({(r.table_name, r.id) for r in rows}) == len(rows)
    return {(r.table_name, r.id): (r.change, r.changed_columns) for r in rows}


def test_every_kind_of_change(spark):
    line = lambda order, price, product=1, key=1: {"fact_order_item_key": key, "fact_order_key": key, "order_id": order,
                                                   "product_key": product, "price": price, "created_at": f"2024-01-0{key} 00:00:00"}
    before = warehouse(
        spark,
        dim_customer=[{"customer_key": 1, "customer_id": "a", "customer_city": "X", "customer_state": "SP"},
                      {"customer_key": 2, "customer_id": "b"}, {"customer_key": 3, "customer_id": "c"}],
        dim_product=[{"product_key": 1, "product_id": "p"}, {"product_key": 2, "product_id": "q"}],
        dim_payment_type=[{"payment_type_key": 1, "payment_type": "Boleto"}],
        dim_date=[{"date_key": 20240101, "is_weekend": "false"}],
        fact_orders=[{"fact_order_key": 1, "order_id": "o1", "customer_key": 2, "item_count": 1},
                     {"fact_order_key": 2, "order_id": "o2", "customer_key": 2, "item_count": 1},
                     {"fact_order_key": 3, "order_id": "o3", "customer_key": 9}],
        fact_order_items=[line("o1", 5), line("o1", 5), line("o1", 7), line("o2", 5), line("o2", 5), line("o3", 1), line("o4", 1)])
    after = warehouse(
        spark,
        dim_customer=[{"customer_key": 1, "customer_id": "b"}, {"customer_key": 2, "customer_id": "c"},
                      {"customer_key": 3, "customer_id": "a", "customer_state": "RJ"}],
        dim_product=[{"product_key": 2, "product_id": "p"}, {"product_key": 1, "product_id": "q"}],
        dim_payment_type=[{"payment_type_key": 1, "payment_type": "Voucher"}],
        dim_date=[{"date_key": 20240101, "is_weekend": "true"}],
        fact_orders=[{"fact_order_key": 7, "order_id": "o1", "customer_key": 1, "item_count": 1, "created_at": "2024-01-01 00:00:00"},
                     {"fact_order_key": 8, "order_id": "o2", "customer_key": 2, "item_count": 2},
                     {"fact_order_key": 9, "order_id": "o3"}],
        fact_order_items=[line("o1", 7, 2, 3), line("o1", 5, 2, 4), line("o1", 5, 2, 5), line("o2", 5, 2), line("o3", 1, 1), line("o5", 1)])
    assert found(warehouse_load_diff(before, after)) == {
        ("dim_customer", "a"): ("changed", ["customer_city", "customer_state"]),
        ("dim_payment_type", "Boleto"): ("removed", None),
        ("dim_payment_type", "Voucher"): ("added", None),
        ("dim_date", "20240101"): ("changed", ["is_weekend"]),
        ("fact_orders", "o2"): ("changed", ["customer_key", "item_count"]),
        ("fact_order_items", "o2"): ("changed", None),   # one repeat fewer
        ("fact_order_items", "o3"): ("changed", None),   # the same key now means another product
        ("fact_order_items", "o4"): ("removed", None),
        ("fact_order_items", "o5"): ("added", None),
    }


def test_last_two_stored_loads(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(ValueError):
        last_load_diff(store)
    tables = StarSchema.from_raw(spark, sf_small).tables("source")
    for run in ("1", "2"):
        again = StarSchema.from_raw(spark, sf_small).tables("source") if run == "2" else tables
        for name in NATURAL_IDS:
            store.write("warehouse", name, again[name], run)
    assert last_load_diff(store).isEmpty()
    for name in NATURAL_IDS:
        store.write("warehouse", name, tables[name].where("payment_value > 100") if name == "fact_payments" else tables[name], "3")
    changed = last_load_diff(store)
    cheap = tables["fact_payments"].where("payment_value <= 100").select("order_id").distinct()
    assert changed.where("table_name = 'fact_payments'").count() == changed.count() == cheap.count() > 0
