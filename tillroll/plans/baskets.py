"""Co-purchase analysis: product pairs bought together and product components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.graph import connected_components
from tillroll.plans.warehouse import StarSchema

MIN_PAIR_ORDERS = 2  # a pair is reported once two orders hold both products


def order_products(s: StarSchema) -> DataFrame:
    """Distinct (order, product) of the source item lines."""
    return s.item_lines.select("order_id", "product_id").distinct()


def products_bought_together(s: StarSchema, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Orders holding both products, per unordered pair seen in `min_orders`+ orders.

    Products in fewer than `min_orders` orders cannot be in a reported pair,
    so they are pruned before pairs are formed. Pairs come from a self-join on
    order_id with product_a < product_b; adaptive execution splits a very
    large order across tasks on both sides of that join, and the pair counts
    are reduced map-side.
    """
    op = order_products(s)
    frequent = op.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_orders).select("product_id")
    op = op.join(frequent, "product_id", "left_semi")
    a = op.select("order_id", F.col("product_id").alias("product_a"))
    b = op.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, (a["order_id"] == b["order_id"]) & (a["product_a"] < b["product_b"]))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders)


def co_purchase_components(s: StarSchema) -> DataFrame:
    """Connected components of products linked by shared orders.

    Each order links its products to its smallest product (a star), which
    connects the same products as all pairs would with one edge per line.
    """
    op = order_products(s)
    hubs = op.groupBy("order_id").agg(F.min("product_id").alias("hub"))
    hub = op.join(hubs, "order_id")
    edges = hub.where(F.col("product_id") != F.col("hub")).select(
        F.col("hub").alias("src"), F.col("product_id").alias("dst"))
    linked = connected_components(edges)
    nodes = op.select(F.col("product_id").alias("node")).distinct()
    labelled = nodes.join(linked, "node", "left").select(
        F.col("node").alias("product_id"),
        F.coalesce("component", "node").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("product_id", "component_id", "component_size")


def products_bought_together_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return products_bought_together(StarSchema.from_raw(spark, raw_dir))


def co_purchase_components_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return co_purchase_components(StarSchema.from_raw(spark, raw_dir))
