"""Erased persons leave every stored table, and their orders still count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans import erasure
from tillroll.plans.erasure import (
    current_raw, erase_persons, erasure_report, require_erased, superseded_folders, without_persons,
)
from tillroll.plans.pipeline import raw_to_warehouse
from tillroll.sources.raw import RawSource
from tillroll.sources.sinks import TableStore


def test_rows_of_made_up_persons(spark):
    """Buyer id b2 is shared by a requested person and another one, who is not requested."""
    raw = {
        "shop_customers": spark.createDataFrame(
            [("b1", " u7 ", "X"), ("b2", "u7", "X"), ("b2", "u8", "X"), ("b3", "u8", "X"), (None, "u7", "X"), (" b1", None, "X"),
             (None, None, "X"), (" ", "u9", "X"), ("b3", "u8", "X")], "customer_id string, customer_unique_id string, customer_city string"),
        "shop_orders": spark.createDataFrame(
            [("o1", "b1 "), ("o1", "b1 "), ("o2", "b2"), ("o3", "b3"), ("o4", None), (None, "b1"), ("o3", " ")], "order_id string, customer_id string"),
        "order_reviews": spark.createDataFrame(
            [("r1", "o1", 1, "t", None), ("r2", " o2", 2, None, "m"), ("r3", "o1", 3, None, None), ("r4", "o3", 4, "t", "m"), ("r5", None, 5, "t", "m")],
            "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string"),
    }
    persons = spark.createDataFrame([("u7",)], "id string")
    erased = without_persons(raw, persons)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(erased["shop_customers"]) == sorted([("b3", "u8", "X"), (None, None, "X"), (" ", "u9", "X"), ("b3", "u8", "X")], key=str)
    assert rows(erased["shop_orders"]) == sorted(
        [("o1", None), ("o1", None), ("o2", None), ("o3", "b3"), ("o4", None), (None, None), ("o3", " ")], key=str)
    assert rows(erased["order_reviews"]) == sorted(
        [("r1", "o1", 1, None, None), ("r2", " o2", 2, None, None), ("r3", "o1", 3, None, None), ("r4", "o3", 4, "t", "m"),
         ("r5", None, 5, "t", "m")], key=str)
    assert {tuple(r) for r in erasure_report(raw, erased).collect()} == {
        ("shop_customers", 5, 0, 4), ("shop_orders", 0, 4, 7), ("order_reviews", 0, 2, 5)}
    buyers = spark.createDataFrame([("b1",), ("b2",)], "id string")
    require_erased(erased, persons, buyers)
    with pytest.raises(ValueError, match=r"shop_customers.customer_unique_id \(3 rows\).*shop_orders.customer_id \(4 rows\)"):
        require_erased(raw, persons, buyers)


def stop(*_):
    raise RuntimeError("stopped for this test")


def test_erasure_after_a_stop(spark, sf_small, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    raw_to_warehouse(spark, sf_small, store)
    value = lambda: store.read("warehouse", "fact_orders").agg(F.count("order_id"), F.sum("total_item_value")).first()
    before, people = value(), store.read("warehouse", "dim_customer").select("customer_unique_id").distinct()
    requests = people.where(F.col("customer_unique_id").endswith("7"))
    requested = {r[0] for r in requests.collect()}
    requests = spark.createDataFrame([(i,) for i in requested], "customer_unique_id string")
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(erasure, "build_warehouse", stop)
        erase_persons(spark, sf_small, store, requests)
    assert current_raw(spark, sf_small, store) == sf_small
    report = {r.table_name: r for r in erase_persons(spark, sf_small, store, requests).collect()}
    assert report["shop_customers"].removed_rows >= len(requested) > 0 and report["shop_orders"].blanked_rows > 0
    for name, r in report.items():
        assert r.kept_rows + r.removed_rows == RawSource(spark, sf_small)[name].count()
    assert not requested & {r[0] for r in store.read("warehouse", "dim_customer").select("customer_unique_id").collect()}
    assert value() == before

    folder = current_raw(spark, sf_small, store)
    assert folder != sf_small and all(folder != old for old in superseded_folders(store))
    assert len(superseded_folders(store)) == 6  # one raw, two staging with exports, one warehouse
    again = {r.table_name: r for r in erase_persons(spark, sf_small, store, requests).collect()}
    assert all(r.removed_rows == r.blanked_rows == 0 and r.kept_rows == report[name].kept_rows for name, r in again.items())
