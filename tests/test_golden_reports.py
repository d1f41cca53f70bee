"""Reports, audits and exports of the hand-made marketplace, against values worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.plans import audits, baskets, geography, models, reports, reviews, staging
from tillroll.plans.warehouse import StarSchema
from tillroll.session import scratch_path
from tillroll.sources.raw import RAW_DATASETS, RawSource, dataset_path, read_dataset
from tillroll.sources.sinks import conform_schema, write_csv
from test_golden import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS, raw_frame, star  # the star fixture is used below

REVIEWS = [("r1", "o1", 1, None, "bad", "2017-01-08", "2017-01-08 12:00:00"), ("r1", "o1", 1, None, "bad", "2017-01-08", "2017-01-08 12:00:00"),
           ("r2", "o1", 4, None, None, "2017-01-09", "2017-01-11"), ("r3", "o2", 2, None, "x", "2017-01-20", "2017-01-19"),
           ("r4", "o6", None, None, None, None, "soon"), ("r5", "o3", 5, None, None, "2017-02-01", "2017-02-01 06:00:00"),
           ("r6", "o4", 5, None, None, "2017-02-01", "2017-02-01")]


@pytest.fixture(scope="module")
def raw(spark):
    tables = {"shop_customers": CUSTOMERS, "shop_sellers": SELLERS, "shop_products": PRODUCTS, "shop_orders": ORDERS,
              "order_items": ITEMS, "order_payments": PAYMENTS}
    frames = {name: raw_frame(spark, table, RAW_DATASETS[name]) for name, table in tables.items()}
    frames["order_reviews"] = spark.createDataFrame(REVIEWS, ", ".join(f"{c} {t}" for c, t in RAW_DATASETS["order_reviews"].columns))
    frames["category_names"] = spark.createDataFrame([("moveis", "furniture")], "product_category_name string, product_category_name_english string")
    return frames


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def near(found, wanted):
    assert len(found) == len(wanted)
    for one, two in zip(found, wanted):
        assert one == tuple(pytest.approx(v) if isinstance(v, float) else v for v in two)


def test_sales_reports(star):
    assert rows(reports.top_merchants_by_state(star)) == [("RJ", 1, "s2", D(30), 3), ("SP", 1, "s1", D("37.50"), 4)]
    assert rows(reports.installment_profile(star)) == [(1, 1, D("7.50"), 7.5), (2, 1, D(25), 25.0)]
    assert rows(reports.order_value_bands(star)) == [("0-50", 5, D("73.50"), 1.0)]
    near(rows(reports.freight_share_by_category(star)), [
        ("Cama_Mesa_Banho", 3, D(30), D(3), 1 / 11), ("Unknown", 3, D(30), D(3), 1 / 11), (None, 1, D("7.50"), D(0), 0.0)])
    assert rows(reports.merchant_dispatch_delays(star)) == [(1, "s1", 3, 3, 1.0, 10.0), (2, "s2", 3, 3, 1.0, 9.0)]


def test_customer_reports(star):
    assert rows(reports.customer_cohort_retention(star)) == [("2017-01", 0, 2, 2), ("2017-01", 23, 1, 2)]
    assert rows(reports.rfm_scores(star)) == [("u1", 727, 3, D("51.50"), 1, 3, 3), ("u2", 0, 2, D(22), 3, 1, 1)]
    segments = rows(models.customer_segments(star, k=2))
    assert [r[0] for r in segments] == ["u1", "u2"] and segments[0][1] != segments[1][1]
    assert rows(baskets.products_bought_together(star)) == []
    assert rows(baskets.products_bought_together(star, 1)) == [("p1", "p2", 1)]
    assert rows(baskets.co_purchase_components(star)) == [("p1", "p1", 2), ("p2", "p1", 2), ("p9", "p9", 1)]


def test_payments_that_do_not_add_up(spark, raw):
    orders, items, payments = (clean(raw[name]) for clean, name in (
        (staging.clean_orders, "shop_orders"), (staging.clean_items, "order_items"), (staging.clean_payments, "order_payments")))
    more = F.when(F.col("order_id") == "o7", F.lit(2)).when(F.col("order_id") == "o6", F.lit("0.01").cast("decimal(3,2)")).otherwise(0)
    shop = StarSchema(*(clean(raw[name]) for clean, name in (
        (staging.clean_customers, "shop_customers"), (staging.clean_merchants, "shop_sellers"), (staging.clean_products, "shop_products"))),
        None, orders=orders, items=items, payments=payments.withColumn("payment_value", (F.col("payment_value") + more).cast("decimal(14,2)")))
    assert rows(reports.payment_mismatch_orders(shop)) == [("o7", D(10), D(1), D(13), D(2))]


def test_review_reports(raw, star):
    scores = raw["order_reviews"]
    near(rows(reviews.review_score_by_category(scores, star)), [("Cama_Mesa_Banho", 3, 7 / 3, 2 / 3), ("Unknown", 3, 10 / 3, 1 / 3)])
    assert rows(reviews.review_score_vs_delay(scores, star)) == [("on_time", 2, 2.5, 0.5)]
    near(rows(reviews.merchant_ratings(scores, star)), [(1, "s1", 3, 2, 7 / 3, 2 / 3), (2, "s2", 3, 2, 10 / 3, 1 / 3)])
    assert rows(reviews.review_response_times(scores)) == [("2017-01", 3, 12.0, 12.0, 48.0), ("2017-02", 2, 3.0, 3.0, 6.0)]


def test_distance_of_merchants(spark, star):
    point = lambda prefix, lat, lng: (prefix, 1, lat, lng)
    centres = spark.createDataFrame([point("14195", 0.0, 0.0), point("01037", 0.0, 90.0), point("13450", 0.0, 0.0)],
                                    "zip_code_prefix string, points long, lat double, lng double")
    quarter = 6371 * 3.14159265358979 / 2
    near(rows(geography.seller_customer_distance(star, centres)), [(1, 4, quarter / 2, quarter)])


def test_audits(raw, star):
    parsed = {r.column_name: (r.present, r.failed) for r in audits.timestamp_parse_failures(raw).collect()}
    assert len(parsed) == 8 and parsed["shop_orders.order_delivered_customer_date"] == (4, 1)
    assert parsed["order_reviews.review_answer_timestamp"] == (7, 1) and parsed["shop_orders.order_approved_at"] == (5, 0)
    assert rows(audits.category_translation_gaps(raw)) == [("cama_mesa_banho", 1, 1)]
    assert [r for r in rows(audits.unresolved_lookups(star)) if r[3]] == [("fact_order_items", "product_key", 9, 1)]
    assert rows(audits.fanout_audit(star)) == [("item_rows", D(9), D(7)), ("payment_rows", D(9), D(6)),
                                               ("total_item_value", D("97.50"), D("67.50")), ("total_payment_value", D("117.50"), D("73.50"))]


def test_values_beyond_their_bounds(raw):
    wide = dict(raw)
    wide["shop_customers"] = raw["shop_customers"].withColumn("customer_state", F.concat(F.lit("  "), F.repeat(F.lit("é"), 101)))
    wide["order_items"] = raw["order_items"].withColumn("price", F.when(F.col("order_id") == "o1", "-1000000000000").otherwise("1e15"))
    found = {r[0]: r[1:] for r in rows(audits.check_type_bounds(wide)) if r[3]}
    assert found == {"shop_customers.customer_state": ("100", 5, 5), "order_items.price": ("decimal(14,2)", 9, 2)}


def test_broken_constraints_are_counted(spark):
    table = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "b"), (7, "b")], "k int, v string")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    checks = [quality.Constraint("t", "k", "primary_key"), quality.Constraint("t", "v", "unique"),
              quality.Constraint("t", "k", "not_null"), quality.Constraint("t", "v", "not_null"),
              quality.Constraint("t", "k", "foreign_key", "p", "id"), quality.Constraint("p", "id", "primary_key")]
    found = lambda tables, some: {(r.table_name, r.column_name, r.kind): r.violations
                                  for r in quality.constraint_violations(tables, some).collect()}
    assert found({"t": table, "p": parent}, checks) == {
        ("t", "k", "primary_key"): 3, ("t", "v", "unique"): 3, ("t", "k", "not_null"): 1, ("t", "v", "not_null"): 1,
        ("t", "k", "foreign_key"): 1, ("p", "id", "primary_key"): 0}
    assert found({"t": table.limit(0)}, checks[:4]) == {("t", c, k): 0 for _, c, k, *_ in checks[:4]}
    assert rows(quality.row_audit({"t": table, "p": parent}, "all")) == [("all", 7), ("p", 2), ("t", 5)]


def test_csv_exports_read_back(spark, raw):
    folder = scratch_path(spark, "exports")
    text = raw["order_reviews"].withColumn("review_comment_message", F.lit(' two\nlines, "quoted" '))
    write_csv(text, dataset_path(folder, "order_reviews", "csv"))
    back = read_dataset(spark, folder, "order_reviews", "csv")
    assert back.dtypes == text.dtypes and rows(back) == rows(text)


def test_tables_are_stored_as_declared(spark):
    given = spark.createDataFrame([("7", 1.005, "x")], "b string, a double, extra string")
    found = conform_schema(given, "a decimal(14,2), b int")
    assert found.dtypes == [("a", "decimal(14,2)"), ("b", "int")] and rows(found) == [(D("1.01"), 7)]
