"""Split payments over the item lines that they pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE
from tillroll.functions.text import sql_title_case
from tillroll.plans.warehouse import WAREHOUSE_CTES, StarSchema, tidy_payment_type

CENTS = "decimal(16,0)"


def payment_line_allocation(s: StarSchema) -> DataFrame:
    """Each payment of a kept order in whole cents per item line.

    Lines share a payment in proportion to price plus freight. Cents that
    rounding down leaves over go to the lines that lost most by it, so shares
    add up to the payment exactly. Equal payments of an order are split once.
    """
    weight = F.greatest(F.col("price") + F.coalesce("freight_value", F.lit(0)), F.lit(0))
    lines = s.item_lines.select("order_id", "merchant_id", "product_id", (weight * 100).cast(CENTS).alias("weight"))
    totals = lines.groupBy("order_id").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).cast(CENTS).alias("lines"))
    paid = s.payment_lines.groupBy("order_id", tidy_payment_type("payment_type").alias("payment_type"), "payment_value").agg(
        F.count(F.lit(1)).cast("int").alias("times"))
    shared = (paid.join(totals, "order_id").join(lines, "order_id")
              .withColumn("cents", F.abs(F.col("payment_value") * 100).cast(CENTS))
              .withColumn("part", F.when(F.col("total") > 0, F.col("weight")).otherwise(1).cast(CENTS))
              .withColumn("whole", F.when(F.col("total") > 0, F.col("total")).otherwise(F.col("lines")).cast("decimal(20,0)"))
              .withColumn("share", F.expr("(cents * part) div whole"))
              .withColumn("lost", F.expr("cents * part - CAST(share AS decimal(16,0)) * whole")))
    payment = Window.partitionBy("order_id", "payment_type", "payment_value")
    place = F.row_number().over(payment.orderBy(F.desc("lost"), "merchant_id", "product_id", "weight"))
    left = F.col("cents") - F.sum("share").over(payment)
    amount = F.signum("payment_value").cast("int") * (F.col("share") + (place <= left).cast("int"))
    split = shared.select("order_id", "merchant_id", "product_id", "payment_type", "times",
                          (amount.cast(CENTS) / 100).cast(MONEY_TYPE).alias("amount"))
    return split.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).drop("times")


def payment_line_allocation_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payment_line_allocation(StarSchema.from_raw(spark, raw_dir))


PAYMENT_LINE_ALLOCATION_SQL = f"""WITH {WAREHOUSE_CTES},
lines AS (SELECT order_id, merchant_id, product_id, CAST(100 * greatest(price + coalesce(freight_value, 0), 0) AS HUGEINT) AS weight
          FROM source_lines WHERE order_id IN (SELECT order_id FROM fact_orders)),
parts AS (SELECT *, CASE WHEN sum(weight) OVER o > 0 THEN weight ELSE 1 END AS part,
                 CASE WHEN sum(weight) OVER o > 0 THEN sum(weight) OVER o ELSE count(*) OVER o END AS whole
          FROM lines WINDOW o AS (PARTITION BY order_id)),
paid AS (SELECT row_number() OVER () AS id, order_id, coalesce({sql_title_case('payment_type')}, 'Unknown') AS payment_type,
                sign(payment_value) AS turn, CAST(abs(100 * payment_value) AS HUGEINT) AS cents
         FROM source_payments WHERE order_id IN (SELECT order_id FROM fact_orders)),
shares AS (SELECT *, cents * part // whole AS share, cents * part % whole AS lost FROM paid JOIN parts USING (order_id))
SELECT order_id, merchant_id, product_id, payment_type, CAST(turn * (share + CAST(
         row_number() OVER (PARTITION BY id ORDER BY lost DESC, merchant_id, product_id, weight)
         <= cents - sum(share) OVER (PARTITION BY id) AS INTEGER)) / 100 AS DECIMAL(14,2)) AS amount
FROM shares"""
