"""Deliveries bring the stored star schema to what a full load of all their rows gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans import staging, warehouse
from tillroll.plans.incremental import DIMENSIONS, ORDER_TABLES, IncrementalWarehouse, sold_lines
from tillroll.plans.warehouse import StarSchema
from tillroll.sources.raw import RawSource

RAW = [*ORDER_TABLES, *(raw for raw, *_ in DIMENSIONS.values())]


def full_load(tables) -> StarSchema:
    orders, items, payments = (clean(tables[name]) for name, clean in zip(
        ORDER_TABLES, (staging.clean_orders, staging.clean_items, staging.clean_payments)))
    return StarSchema(*(clean(tables[raw]) for raw, clean, *_ in DIMENSIONS.values()), None,
                      orders=orders, items=items, payments=payments)


def facts(tables, name):
    """A fact without surrogate keys, but with the ids that they stand for."""
    df = tables[name]
    for dimension, natural in (("dim_customer", "customer_id"), ("dim_merchant", "merchant_id"),
                               ("dim_product", "product_id"), ("dim_payment_type", "payment_type")):
        key = tables[dimension].columns[0]
        if key in df.columns:
            df = df.join(tables[dimension].select(key, natural), key, "left")
    return df.drop("created_at", *[c for c in df.columns if c.endswith("_key") and "date_key" not in c])


def assert_same(one, two):
    assert one.count() == two.count() and one.exceptAll(two.select(*one.columns)).isEmpty()


@pytest.fixture(scope="module")
def raw(spark, sf_small):
    source = RawSource(spark, sf_small)
    return {name: source[name].limit(400).cache() if name.startswith("shop_c") else source[name].cache() for name in RAW}


def stop(*_):
    raise RuntimeError("stopped for this test")


def test_stored_tables_equal_a_full_load(spark, raw, tmp_path, monkeypatch):
    stored, ids = IncrementalWarehouse(spark, str(tmp_path)), {}
    part = lambda df, name: F.pmod(F.xxhash64(F.lit(name), *df.columns), F.lit(3))
    deliveries = [{name: df.where(part(df, name) == i) for name, df in raw.items()} for i in range(3)]
    deliveries[2]["shop_customers"] = raw["shop_customers"]  # repeats of earlier rows
    for number, delivery in enumerate(deliveries, 1):
        if number == 3:  # stopped midway: the last tables are missing, and readers still see the second delivery
            before = stored.table("fact_orders").count()
            with monkeypatch.context() as patched, pytest.raises(RuntimeError):
                patched.setattr(stored.stored["fact_order_items"], "write", stop)
                stored.apply(delivery, number)
            assert stored.table("fact_orders").count() == before
        stored.apply(delivery, number)
        for name in (*DIMENSIONS, "dim_payment_type"):
            key, natural = stored.table(name).columns[:2]
            now = {r[1]: r[0] for r in stored.table(name).select(key, natural).collect()}
            old = ids.get(name, {})
            assert old.items() <= now.items() and len(set(now.values())) == len(now)
            ids[name] = now
    seen = {name: df.unionByName(df) for name, df in raw.items()}
    loaded = full_load(seen).tables("source")
    tables = {name: stored.table(name) for name in loaded}
    for name, df in tables.items():
        if name.startswith("dim_"):
            assert_same(df.drop(*[c for c in df.columns[:1] if name != "dim_date"]), loaded[name])
        else:
            assert_same(facts(tables, name), facts(loaded, name))
            assert df.select(df.columns[0]).distinct().count() == df.count() > 0
    lines = sold_lines(stored)
    before = lines.collect()
    stored.apply(deliveries[0], 3)
    stored.apply(deliveries[1], 1)
    assert sorted(map(str, sold_lines(stored).collect())) == sorted(map(str, before))


def test_late_rows_complete_an_order(spark, tmp_path):
    """A made-up order whose payment, buyer and merchant come after its lines."""
    empty = {name: spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in spec.columns)) for name, spec in {
        **ORDER_TABLES, "shop_customers": warehouse.staging.SHOP_CUSTOMERS, "shop_sellers": warehouse.staging.SHOP_SELLERS,
        "shop_products": warehouse.staging.SHOP_PRODUCTS}.items()}
    row = lambda name, *values: {name: spark.createDataFrame([values + (None,) * (len(empty[name].columns) - len(values))], empty[name].schema)}
    stored = IncrementalWarehouse(spark, str(tmp_path))
    assert stored.table("fact_orders").count() == 0
    stored.apply(empty | row("shop_orders", "o", "c", "created", "2021-01-02") | row("order_items", "o", 1, "p", "s", None, "5", "1"), 1)
    assert sold_lines(stored).count() == 0
    stored.apply(empty | row("order_payments", "o", 1, "boleto", 1, "6") | row("shop_products", "q", "toys"), 2)
    assert [tuple(r)[:5] for r in sold_lines(stored).collect()] == [("o", None, None, None, None)]
    stored.apply(empty | row("shop_customers", "c", "u") | row("shop_sellers", " s ", "1") | row("shop_products", "p", "toys")
                 | row("shop_orders", "o", "c", "canceled", "2021-01-02"), 3)
    assert [tuple(r)[:5] for r in sold_lines(stored).collect()] == [("o", "c", "s", "p", "Toys")]
    assert [r.lifecycle_status for r in stored.table("fact_orders").collect()] == ["cancelled"]
