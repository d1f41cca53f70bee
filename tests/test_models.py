"""The order models cover every kept order and find what the orders tell."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillroll.functions.temporal import iso_weekday, parse_timestamp
from tillroll.plans import models, staging
from tillroll.plans.geography import zip_centroids
from tillroll.plans.warehouse import StarSchema
from tillroll.sources.raw import RawSource


@pytest.fixture(scope="module")
def raw(spark, sf_medium):
    return RawSource(spark, sf_medium)


@pytest.fixture(scope="module")
def star(raw):
    """Orders with delivery dates made up for the test: three days per weekday number."""
    bought = parse_timestamp("order_purchase_timestamp")
    arrived = F.timestamp_add("DAY", 3 * iso_weekday(bought), bought).cast("string")
    orders = raw["shop_orders"].withColumn(
        "order_delivered_customer_date", F.when(F.col("order_delivered_customer_date").isNotNull(), arrived))
    items, payments = staging.clean_items(raw["order_items"]), staging.clean_payments(raw["order_payments"])
    return StarSchema(
        staging.clean_customers(raw["shop_customers"]), staging.clean_merchants(raw["shop_sellers"]),
        staging.clean_products(raw["shop_products"]),
        staging.resolve_lifecycle(staging.merge_transactions(staging.clean_orders(orders), items, payments)),
        orders=staging.clean_orders(orders), items=items, payments=payments, stage_transactions=True)


def test_delivery_times_beat_the_mean(raw, star):
    found = models.delivery_time_model(star, raw["shop_products"], zip_centroids(raw["geolocation"]))
    assert found.select("order_id").distinct().count() == found.count() == star.fact_orders.count()
    row = found.first()
    assert row.holdout_rmse < row.baseline_rmse / 2


def test_low_scores_are_ranked_better_than_by_chance(spark, sf_medium):
    counted = Observation()  # a listener, as any earlier query may have left one in the session
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("n")).collect()
    assert counted.get["n"] == 3
    found = models.review_low_score_model_job(spark, sf_medium)
    assert found.select("order_id").distinct().count() == found.count() > 0
    assert found.first().holdout_auc > 0.55


def test_forecast_starts_after_the_last_full_week(star):
    bought = F.col("order_purchase_timestamp")

    class Shop:
        """Lines of one category: one a week from Monday 2021-01-04 on, five in the week begun last."""
        item_lines = star.dim_product.sparkSession.sql("""
            SELECT 'o' AS order_id, 1L AS product_key, explode(sequence(
                TIMESTAMP_NTZ '2021-01-04 10:00:00', TIMESTAMP_NTZ '2021-03-01 10:00:00', INTERVAL 7 DAYS))
                AS order_purchase_timestamp
            UNION ALL SELECT 'o', 1L, TIMESTAMP_NTZ '2021-03-02 09:00:00' FROM range(4)""")
        dim_product = item_lines.sparkSession.sql("SELECT 1L AS product_key, 'Toys' AS product_category_name")

    found = models.category_demand_forecast(Shop, horizon=2).orderBy("week_start").collect()
    assert [str(r.week_start) for r in found] == ["2021-03-08", "2021-03-15"]
    assert all(abs(r.forecast_lines - 1) < 1e-6 and r.weeks_fitted == 8 for r in found)
    Shop.item_lines = Shop.item_lines.where(bought.isNull())
    assert models.category_demand_forecast(Shop).count() == 0


def stored_only(df) -> bool:
    """Whether a result is read from stored rows, without building these again."""
    return "Join" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_segments_read_stored_people(star):
    found = models.customer_segments(star, k=3)
    assert stored_only(found)
    bought = star.fact_orders_source_grain.where("order_purchase_timestamp IS NOT NULL").join(
        star.dim_customer.where("customer_unique_id IS NOT NULL"), "customer_key")
    people = bought.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("frequency"), F.sum("total_payment_value").cast("double").alias("monetary"))
    assert found.select(people.columns).exceptAll(people).count() == 0 and found.count() == people.count()
    assert found.select("segment").distinct().count() == 3 and found.agg(F.min("recency_days")).first()[0] == 0


def test_scores_read_stored_features(star, raw):
    assert stored_only(models.review_low_score_model(
        star, raw["order_reviews"], raw["shop_products"], zip_centroids(raw["geolocation"])))


def test_training_rows_come_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    sizes = models.spread(spark.range(1000).coalesce(1)).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 110
