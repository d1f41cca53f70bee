"""Sales, delivery and customer reports over the star schema.

Each report is one declarative plan over the warehouse tables of a
`StarSchema`; grouped measures use partial (map-side) aggregation, so a hot
merchant or product is reduced before any shuffle. Reports that need the
source grain read `fact_orders_source_grain`, `item_lines` and `payment_lines`,
which are free of the item x payment double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import SUM_TYPE
from tillroll.functions.temporal import full_day_name, iso_weekday, month_label, parse_timestamp, seconds_between, sql_parse_timestamp
from tillroll.functions.text import lower_case
from tillroll.operators.keys import sequence_keys
from tillroll.operators.quantiles import exact_median
from tillroll.session import materialize
from tillroll.plans.warehouse import StarSchema
from tillroll.sources.raw import RawSource

SECONDS_PER_DAY = 86400.0


def _schema(spark: SparkSession, raw_dir: str) -> StarSchema:
    return StarSchema.from_raw(spark, raw_dir)


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(SUM_TYPE)


def _share(part: F.Column, whole: F.Column) -> F.Column:
    return (part.cast("double") / whole.cast("double"))


def kept_item_lines(s: StarSchema) -> DataFrame:
    """Source item lines of kept orders, with their ids and freight."""
    return s.item_lines


def freight_per_order(s: StarSchema) -> DataFrame:
    return kept_item_lines(s).groupBy("order_id").agg(
        F.sum("freight_value").alias("freight_value"))


def lifecycle_status_counts(s: StarSchema) -> DataFrame:
    """Warehouse orders per lifecycle status."""
    return s.fact_orders.groupBy("lifecycle_status").agg(F.count(F.lit(1)).alias("orders"))


def monthly_sales(s: StarSchema) -> DataFrame:
    """Orders, lines, item value, freight and payments per purchase month."""
    orders = s.fact_orders_source_grain.join(freight_per_order(s), "order_id", "left")
    return orders.groupBy(month_label("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_count").cast("bigint").alias("item_lines"),
        _sum("total_item_value").alias("item_value"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast(SUM_TYPE).alias("freight_value"),
        _sum("total_payment_value").alias("payment_value"),
    )


def sales_by_weekday(s: StarSchema) -> DataFrame:
    """Orders and item value per purchase weekday (Monday 1 to Sunday 7)."""
    orders = s.fact_orders_source_grain.where(F.col("purchase_date_key").isNotNull())
    day = F.col("order_purchase_timestamp")
    grouped = orders.groupBy(
        iso_weekday(day).alias("day_of_week_number"),
        full_day_name(day).alias("day_of_week_name"),
    ).agg(F.count(F.lit(1)).alias("orders"), _sum("total_item_value").alias("item_value"))
    return grouped.select(
        "day_of_week_number", "day_of_week_name",
        F.col("day_of_week_number").isin(6, 7).alias("is_weekend"),
        "orders", "item_value", _share(F.col("item_value"), F.col("orders")).alias("avg_order_value"))


def sales_by_iso_week(s: StarSchema) -> DataFrame:
    """Orders and value per (calendar year, ISO week) as the date dimension labels days."""
    orders = s.fact_orders_source_grain.where(F.col("purchase_date_key").isNotNull())
    d = F.col("order_purchase_timestamp").cast("date")
    return orders.groupBy(
        F.year(d).cast("int").alias("year_number"), F.weekofyear(d).cast("int").alias("week_of_year"),
    ).agg(F.count(F.lit(1)).alias("orders"), _sum("total_item_value").alias("item_value"),
          _sum("total_payment_value").alias("payment_value"))


def category_sales(s: StarSchema) -> DataFrame:
    """Lines, orders and value per product category of the source lines."""
    lines = s.item_lines.join(
        s.dim_product.select("product_key", "product_category_name"), "product_key", "left")
    grouped = lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("item_lines"), F.count_distinct("order_id").alias("orders"),
        _sum("price").alias("item_value"))
    return grouped.withColumn("avg_price", _share(F.col("item_value"), F.col("item_lines")))


def merchant_sales(s: StarSchema) -> DataFrame:
    """Lines, orders, products and value per merchant; NULL keys form one row."""
    grouped = s.item_lines.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("item_lines"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_key").alias("distinct_products"), _sum("price").alias("item_value"))
    named = grouped.join(s.dim_merchant.select("merchant_key", "merchant_id", "merchant_state"),
                         "merchant_key", "left")
    return named.select("merchant_key", "merchant_id", "merchant_state", "item_lines", "orders",
                        "distinct_products", "item_value")


TOP_MERCHANTS = 10  # merchants listed per state


def top_merchants_by_state(s: StarSchema, top: int = TOP_MERCHANTS) -> DataFrame:
    """The `top` merchants by item value in each merchant state.

    `row_number() <= top` plans a window group limit that also runs before
    the shuffle, so each state sends at most `top` rows per input partition.
    """
    sales = merchant_sales(s).where(F.col("merchant_key").isNotNull())
    rank = F.row_number().over(Window.partitionBy("merchant_state").orderBy(
        F.col("item_value").desc(), F.col("merchant_id").asc()))
    ranked = sales.withColumn("rank_in_state", rank.cast("int")).where(F.col("rank_in_state") <= top)
    return ranked.select("merchant_state", "rank_in_state", "merchant_id", "item_value", "item_lines")


def customer_state_sales(s: StarSchema) -> DataFrame:
    """Orders, distinct people and value per buyer state."""
    orders = s.fact_orders_source_grain.join(
        s.dim_customer.select("customer_key", "customer_state", "customer_unique_id"),
        "customer_key", "left")
    return orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_unique_id").alias("buyers"),
        _sum("total_item_value").alias("item_value"), _sum("total_payment_value").alias("payment_value"))


def payment_type_mix(s: StarSchema) -> DataFrame:
    """Count, value and value share per payment type at the source grain."""
    pays = s.payment_lines.drop("payment_type").join(
        s.dim_payment_type.select("payment_type_key", "payment_type"), "payment_type_key", "left")
    grouped = pays.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        _sum("payment_value").alias("payment_value"))
    # The grouped rows are one per payment type, so the total is a tiny window.
    total = F.sum("payment_value").over(Window.partitionBy())
    return grouped.withColumn("value_share", _share(F.col("payment_value"), total))


def installment_profile(s: StarSchema) -> DataFrame:
    """Credit-card payments of kept orders per number of instalments."""
    pays = s.payment_lines.where(lower_case("payment_type") == "credit_card")
    grouped = pays.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), _sum("payment_value").alias("payment_value"))
    return grouped.withColumn("avg_value", _share(F.col("payment_value"), F.col("payments")))


# Bands of order payment value: (label, lower bound inclusive); the first band
# also takes negative values.
VALUE_BANDS = (("0-50", None), ("50-100", 50), ("100-200", 100), ("200-500", 200), ("500+", 500))


def _band(c: F.Column) -> F.Column:
    expr = F.lit(VALUE_BANDS[0][0])
    for label, low in VALUE_BANDS[1:]:
        expr = F.when(c >= low, label).otherwise(expr)
    return expr


def order_value_bands(s: StarSchema) -> DataFrame:
    """Orders and value per band of total payment value."""
    orders = s.fact_orders_source_grain
    grouped = orders.groupBy(_band(F.col("total_payment_value")).alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), _sum("total_payment_value").alias("payment_value"))
    total = F.sum("orders").over(Window.partitionBy())
    return grouped.withColumn("share_of_orders", _share(F.col("orders"), total))


def order_basket_sizes(s: StarSchema) -> DataFrame:
    """Orders and item value per (lines, distinct products) of an order."""
    return s.fact_orders_source_grain.groupBy("item_count", "distinct_product_count").agg(
        F.count(F.lit(1)).alias("orders"), _sum("total_item_value").alias("item_value"))


def freight_share_by_category(s: StarSchema) -> DataFrame:
    """Freight as a share of price plus freight per product category."""
    lines = kept_item_lines(s).join(
        s.dim_product.select("product_key", "product_category_name"), "product_key", "left")
    grouped = lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"), _sum("price").alias("price_value"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast(SUM_TYPE).alias("freight_value"))
    whole = F.col("price_value") + F.col("freight_value")
    return grouped.withColumn(
        "freight_share", F.when(whole != 0, _share(F.col("freight_value"), whole)))


def state_to_state_flows(s: StarSchema) -> DataFrame:
    """Lines, value and freight from each merchant state to each buyer state."""
    lines = kept_item_lines(s).join(s.dim_merchant.select("merchant_id", "merchant_state"), "merchant_id", "left")
    lines = lines.join(s.dim_customer.select("customer_key", "customer_state"), "customer_key", "left")
    grouped = lines.groupBy("merchant_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"), _sum("price").alias("item_value"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast(SUM_TYPE).alias("freight_value"))
    same = F.coalesce(F.col("merchant_state") == F.col("customer_state"), F.lit(False))
    return grouped.withColumn("same_state", same)


MISMATCH_TOLERANCE = 0.01  # cents of rounding allowed between payments and lines


def payment_mismatch_orders(s: StarSchema) -> DataFrame:
    """Kept orders whose payments differ from item value plus freight."""
    orders = s.fact_orders_source_grain.join(freight_per_order(s), "order_id", "left")
    shaped = orders.select(
        "order_id",
        F.col("total_item_value").cast(SUM_TYPE).alias("item_value"),
        F.coalesce(F.col("freight_value"), F.lit(0)).cast(SUM_TYPE).alias("freight_value"),
        F.col("total_payment_value").cast(SUM_TYPE).alias("payment_value"),
    ).withColumn("difference", (F.col("payment_value") - F.col("item_value")
                                - F.col("freight_value")).cast(SUM_TYPE))
    return shaped.where(F.abs("difference") > MISMATCH_TOLERANCE)


def _delivered_orders(s: StarSchema) -> DataFrame:
    return s.fact_orders.where(
        (F.col("lifecycle_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull())


def _days_late() -> F.Column:
    return F.datediff(F.col("order_delivered_customer_date").cast("date"),
                      F.col("order_estimated_delivery_date").cast("date"))


def _is_late() -> F.Column:
    return F.col("order_estimated_delivery_date").isNotNull() & (_days_late() > 0)


def delivered_with_state(s: StarSchema) -> DataFrame:
    """Delivered orders with delivery days and the buyer's state."""
    orders = _delivered_orders(s).join(
        s.dim_customer.select("customer_key", "customer_state"), "customer_key", "left")
    return orders.withColumns({
        "delivery_days": seconds_between("order_delivered_customer_date",
                                         "order_purchase_timestamp") / SECONDS_PER_DAY,
        "is_late": _is_late(),
    })


def delivery_performance_by_state(s: StarSchema) -> DataFrame:
    """Delivery time and late share of delivered orders per buyer state."""
    grouped = delivered_with_state(s).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if(F.col("is_late")).alias("late_orders"))
    return grouped.withColumn("late_share", _share(F.col("late_orders"), F.col("delivered_orders")))


def late_delivery_by_month(s: StarSchema) -> DataFrame:
    """Delivered orders, late orders, late share and mean days late per purchase month."""
    orders = _delivered_orders(s).withColumn("is_late", _is_late())
    grouped = orders.groupBy(month_label("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(F.col("is_late")).alias("late_orders"),
        F.avg(F.when(F.col("is_late"), _days_late())).cast("double").alias("avg_days_late"))
    return grouped.select("month", "delivered_orders", "late_orders",
                          _share(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
                          "avg_days_late")


def merchant_dispatch_delays(s: StarSchema) -> DataFrame:
    """How often each merchant hands lines to the carrier after the shipping limit."""
    lines = s.item_lines.where(
        F.col("merchant_key").isNotNull() & F.col("shipping_limit_date").isNotNull())
    handoff = s.fact_orders_source_grain.select("order_id", "order_delivered_carrier_date").where(
        F.col("order_delivered_carrier_date").isNotNull())
    lines = lines.join(handoff, "order_id")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    hours = seconds_between("order_delivered_carrier_date", "shipping_limit_date") / 3600.0
    grouped = lines.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.max(F.when(late, hours)).alias("max_hours_late"))
    named = grouped.join(s.dim_merchant.select("merchant_key", "merchant_id"), "merchant_key", "left")
    return named.select("merchant_key", "merchant_id", "lines", "late_lines",
                        _share(F.col("late_lines"), F.col("lines")).alias("late_share"),
                        "max_hours_late")


def _orders_with_person(orders: DataFrame, s: StarSchema) -> DataFrame:
    people = s.dim_customer.select("customer_key", "customer_unique_id").where(
        F.col("customer_unique_id").isNotNull())
    return orders.join(people, "customer_key", "inner")


def customer_order_frequency(s: StarSchema) -> DataFrame:
    """People counted by how many distinct orders they placed across buyer ids."""
    per_person = _orders_with_person(s.fact_orders, s).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders_per_person"))
    return per_person.groupBy("orders_per_person").agg(F.count(F.lit(1)).alias("people"))


def _months_between(later: F.Column, earlier: F.Column) -> F.Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def customer_cohort_retention(s: StarSchema) -> DataFrame:
    """Returning people per first-purchase month and months since it."""
    orders = _orders_with_person(
        s.fact_orders.where(F.col("order_purchase_timestamp").isNotNull()), s)
    months = orders.select("customer_unique_id", F.trunc(
        F.col("order_purchase_timestamp").cast("date"), "month").alias("m")).distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    active = months.join(first, "customer_unique_id")
    grouped = active.groupBy("cohort", _months_between(F.col("m"), F.col("cohort")).alias(
        "month_offset")).agg(F.count(F.lit(1)).alias("people"))
    sizes = grouped.where(F.col("month_offset") == 0).select(
        "cohort", F.col("people").alias("cohort_size"))
    return grouped.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_offset", "people",
        "cohort_size")


QUINTILES = 5


def rfm_scores(s: StarSchema) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every person.

    Each score needs a person's position in one global order. Positions come
    from `sequence_keys` (range partitioning, no single-partition window), so
    the ranking scales with the number of people.
    """
    dated = s.fact_orders_source_grain.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "day", F.col("order_purchase_timestamp").cast("date"))
    latest_day = dated.agg(F.max("day")).first()[0]  # of all orders, also those without a person
    orders = _orders_with_person(dated, s)
    people = orders.groupBy("customer_unique_id").agg(
        F.datediff(F.lit(latest_day), F.max("day")).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        _sum("total_payment_value").alias("monetary"))
    people = materialize(people, "people")
    n = F.lit(people.count())

    def score(order_by: F.Column, name: str) -> DataFrame:
        keyed = sequence_keys(people.select("customer_unique_id", order_by.alias("_o")), "_p",
                              ["_o", "customer_unique_id"])
        quintile = F.floor(QUINTILES * (F.col("_p") - 1) / n) + 1
        return keyed.select("customer_unique_id", quintile.cast("int").alias(name))

    # Best last: recent (few days), frequent, valuable.
    r = score(-F.col("recency_days"), "r_score")
    f = score(F.col("frequency"), "f_score")
    m = score(F.col("monetary"), "m_score")
    return (people.join(r, "customer_unique_id").join(f, "customer_unique_id")
            .join(m, "customer_unique_id")
            .select("customer_unique_id", "recency_days", "frequency", "monetary", "r_score",
                    "f_score", "m_score"))


# Jobs over a raw folder.

def lifecycle_status_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lifecycle_status_counts(_schema(spark, raw_dir))


def monthly_sales_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return monthly_sales(_schema(spark, raw_dir))


def sales_by_weekday_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_by_weekday(_schema(spark, raw_dir))


def sales_by_iso_week_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_by_iso_week(_schema(spark, raw_dir))


def category_sales_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_sales(_schema(spark, raw_dir))


def merchant_sales_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return merchant_sales(_schema(spark, raw_dir))


def top_merchants_by_state_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_merchants_by_state(_schema(spark, raw_dir))


def customer_state_sales_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customer_state_sales(_schema(spark, raw_dir))


def payment_type_mix_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payment_type_mix(_schema(spark, raw_dir))


def installment_profile_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return installment_profile(_schema(spark, raw_dir))


def order_value_bands_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_value_bands(_schema(spark, raw_dir))


def order_basket_sizes_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_basket_sizes(_schema(spark, raw_dir))


def freight_share_by_category_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return freight_share_by_category(_schema(spark, raw_dir))


def state_to_state_flows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return state_to_state_flows(_schema(spark, raw_dir))


def payment_mismatch_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payment_mismatch_orders(_schema(spark, raw_dir))


def delivery_performance_by_state_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery_performance_by_state(_schema(spark, raw_dir))


def late_delivery_by_month_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return late_delivery_by_month(_schema(spark, raw_dir))


def merchant_dispatch_delays_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return merchant_dispatch_delays(_schema(spark, raw_dir))


def customer_order_frequency_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customer_order_frequency(_schema(spark, raw_dir))


def customer_cohort_retention_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customer_cohort_retention(_schema(spark, raw_dir))


def rfm_scores_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rfm_scores(_schema(spark, raw_dir))


# DuckDB SQL over the raw tables for the reports it states exactly.
def _warehouse_ctes() -> str:
    from tillroll.plans.warehouse import WAREHOUSE_CTES

    return WAREHOUSE_CTES


LIFECYCLE_STATUS_COUNTS_SQL = (
    f"WITH {_warehouse_ctes()}\n"
    "SELECT lifecycle_status, count(*) AS orders FROM fact_orders GROUP BY lifecycle_status")
ORDER_BASKET_SIZES_SQL = (
    f"WITH {_warehouse_ctes()}\n"
    "SELECT item_count, distinct_product_count, count(*) AS orders, "
    "CAST(sum(total_item_value) AS DECIMAL(24,2)) AS item_value "
    "FROM fact_orders_source_grain GROUP BY item_count, distinct_product_count")


def product_price_history(s: StarSchema) -> DataFrame:
    """Periods in which a merchant charged the same price for a product.

    An offer's lines are first reduced to its instants of purchase, of which
    there is one a second at most, each with its lowest price.
    """
    offer = ["merchant_id", "product_id"]
    instants = s.item_lines.where(F.col("order_purchase_timestamp").isNotNull()).groupBy(
        *offer, "order_purchase_timestamp").agg(F.min("price").alias("price"), F.count(F.lit(1)).alias("lines"))
    in_time = Window.partitionBy(*offer).orderBy("order_purchase_timestamp")
    starts = (~F.col("price").eqNullSafe(F.lag("price").over(in_time))).cast("int")
    numbered = instants.withColumn("starts", starts).withColumn("period_no", F.sum("starts").over(in_time).cast("int"))
    periods = numbered.groupBy(*offer, "period_no").agg(
        F.first("price").alias("price"), F.min("order_purchase_timestamp").alias("valid_from"), F.sum("lines").alias("lines"))
    following = Window.partitionBy(*offer).orderBy("period_no")
    return periods.select(*offer, "period_no", "price", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "lines")


TRAITS = {"purchase_month": "by_month", "customer_state": "by_state", "product_category_name": "by_category"}


def sales_cube(s: StarSchema) -> DataFrame:
    """Sales by every mix of purchase month, buyer state and product category.

    A flag for each trait tells subtotals from lines without that trait. Lines
    are dealt out by buyer once, those without one by order. There each buyer is
    counted once per row of the cube, so that the eight mixes aren't shuffled.
    """
    lines = (s.item_lines.select("order_id", "customer_key", "product_key", "price",
                                 month_label("order_purchase_timestamp").alias("purchase_month"))
             .join(s.dim_customer.select("customer_key", "customer_unique_id", "customer_state"), "customer_key", "left")
             .join(s.dim_product.select("product_key", "product_category_name"), "product_key", "left"))
    buyer = ["customer_unique_id", "_no_buyer"]
    orders = (lines.withColumn("_no_buyer", F.when(F.col("customer_unique_id").isNull(), F.col("order_id")))
              .repartition(*buyer).groupBy(*buyer, "order_id", *TRAITS)
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("value")))
    # An order has one month and one state: only its categories give it several rows.
    first = F.row_number().over(Window.partitionBy(*buyer, "order_id").orderBy("product_category_name")) == 1
    mixes = F.explode(F.array(*[F.struct(*[F.lit(bool(mix >> i & 1)).alias(flag) for i, flag in enumerate(TRAITS.values())])
                                for mix in range(2 ** len(TRAITS))]))
    rows = orders.withColumn("_first", first).withColumn("_mix", mixes).select(
        *buyer, "lines", "value", "_first", "_mix.*", *TRAITS).withColumns(
        {trait: F.when(F.col(flag), F.col(trait)) for trait, flag in TRAITS.items()})
    per_buyer = rows.groupBy(*buyer, *TRAITS.values(), *TRAITS).agg(
        F.sum("lines").alias("lines"), F.count_if(F.col("by_category") | F.col("_first")).alias("orders"),
        F.sum("value").alias("value"))
    return per_buyer.groupBy(*TRAITS.values(), *TRAITS).agg(
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"), F.count("customer_unique_id").alias("buyers"),
        _sum("value").alias("item_value"))


def seller_state_lead_times(s: StarSchema) -> DataFrame:
    """Hours from approval to carrier handoff per merchant state."""
    timed = s.fact_orders.where(F.col("order_approved_at").isNotNull() & F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", (seconds_between("order_delivered_carrier_date", "order_approved_at") / 3600).alias("hours"))
    states = s.item_lines.select("order_id", "merchant_key").join(
        s.dim_merchant.select("merchant_key", "merchant_state"), "merchant_key", "left").select("order_id", "merchant_state").distinct()
    rows = states.join(timed, "order_id")
    medians = exact_median(rows, ["merchant_state"], "hours", "median_hours").withColumnRenamed("merchant_state", "state")
    grouped = rows.groupBy("merchant_state").agg(F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("avg_hours"))
    return grouped.join(medians, F.col("merchant_state").eqNullSafe(F.col("state")), "left").drop("state")


def daily_order_funnel(orders: DataFrame) -> DataFrame:
    """Orders per day of their first purchase time, and how many passed each step."""
    steps = {"approved": "order_approved_at", "handed_to_carrier": "order_delivered_carrier_date",
             "delivered": "order_delivered_customer_date"}
    per_order = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(parse_timestamp("order_purchase_timestamp")).cast("date").alias("purchase_day"),
        *[F.count(column).alias(step) for step, column in steps.items()])
    return per_order.groupBy("purchase_day").agg(
        F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col(step) > 0).alias(step) for step in steps])


def product_price_history_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return product_price_history(_schema(spark, raw_dir))


def sales_cube_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_cube(_schema(spark, raw_dir))


def seller_state_lead_times_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return seller_state_lead_times(_schema(spark, raw_dir))


def daily_order_funnel_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return daily_order_funnel(RawSource(spark, raw_dir)["shop_orders"])


def _report_sql(body: str) -> str:
    return f"WITH {_warehouse_ctes()}\n{body}"


_FREIGHT = "(SELECT order_id, sum(freight_value) AS freight FROM source_lines GROUP BY order_id)"
_LATE = "datediff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))"
_DELIVERED = ("lifecycle_status = 'delivered' AND order_purchase_timestamp IS NOT NULL "
              "AND order_delivered_customer_date IS NOT NULL")

MONTHLY_SALES_SQL = _report_sql(
    "SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS orders, sum(item_count) AS item_lines, "
    "sum(total_item_value) AS item_value, coalesce(sum(freight), 0) AS freight_value, "
    f"sum(total_payment_value) AS payment_value FROM fact_orders_source_grain LEFT JOIN {_FREIGHT} USING (order_id) "
    "GROUP BY 1")
SALES_BY_WEEKDAY_SQL = _report_sql(
    "SELECT isodow(order_purchase_timestamp) AS day_of_week_number, dayname(order_purchase_timestamp) AS "
    "day_of_week_name, isodow(order_purchase_timestamp) > 5 AS is_weekend, count(*) AS orders, "
    "sum(total_item_value) AS item_value, CAST(sum(total_item_value) AS DOUBLE) / count(*) AS avg_order_value "
    "FROM fact_orders_source_grain WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3")
SALES_BY_ISO_WEEK_SQL = _report_sql(
    "SELECT year(order_purchase_timestamp) AS year_number, weekofyear(order_purchase_timestamp) AS week_of_year, "
    "count(*) AS orders, sum(total_item_value) AS item_value, sum(total_payment_value) AS payment_value "
    "FROM fact_orders_source_grain WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2")
CATEGORY_SALES_SQL = _report_sql(
    "SELECT product_category_name, count(*) AS item_lines, count(DISTINCT order_id) AS orders, "
    "sum(price) AS item_value, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price "
    "FROM fact_order_items_source_grain LEFT JOIN dim_product USING (product_key) GROUP BY 1")
MERCHANT_SALES_SQL = _report_sql(
    "SELECT merchant_key, merchant_id, merchant_state, count(*) AS item_lines, count(DISTINCT order_id) AS orders, "
    "count(DISTINCT product_key) AS distinct_products, sum(price) AS item_value "
    "FROM fact_order_items_source_grain LEFT JOIN dim_merchant USING (merchant_key) GROUP BY 1, 2, 3")
CUSTOMER_STATE_SALES_SQL = _report_sql(
    "SELECT customer_state, count(*) AS orders, count(DISTINCT customer_unique_id) AS buyers, "
    "sum(total_item_value) AS item_value, sum(total_payment_value) AS payment_value "
    "FROM fact_orders_source_grain LEFT JOIN dim_customer USING (customer_key) GROUP BY 1")
PAYMENT_TYPE_MIX_SQL = _report_sql(
    "SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_value) AS payment_value, "
    "CAST(sum(payment_value) AS DOUBLE) / CAST(sum(sum(payment_value)) OVER () AS DOUBLE) AS value_share "
    "FROM fact_payments_source_grain LEFT JOIN dim_payment_type USING (payment_type_key) GROUP BY 1")
STATE_TO_STATE_FLOWS_SQL = _report_sql(
    "SELECT merchant_state, customer_state, count(*) AS lines, sum(price) AS item_value, "
    "coalesce(sum(freight_value), 0) AS freight_value, coalesce(merchant_state = customer_state, false) AS same_state "
    "FROM source_lines JOIN fact_orders USING (order_id) LEFT JOIN dim_merchant USING (merchant_id) "
    "LEFT JOIN dim_customer USING (customer_key) GROUP BY 1, 2")
DELIVERY_PERFORMANCE_BY_STATE_SQL = _report_sql(
    "SELECT customer_state, count(*) AS delivered_orders, "
    "avg(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS avg_delivery_days, "
    f"count(*) FILTER ({_LATE} > 0) AS late_orders, count(*) FILTER ({_LATE} > 0) / count(*) AS late_share "
    f"FROM fact_orders LEFT JOIN dim_customer USING (customer_key) WHERE {_DELIVERED} GROUP BY 1")
LATE_DELIVERY_BY_MONTH_SQL = _report_sql(
    "SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS delivered_orders, "
    f"count(*) FILTER ({_LATE} > 0) AS late_orders, count(*) FILTER ({_LATE} > 0) / count(*) AS late_share, "
    f"avg({_LATE}) FILTER ({_LATE} > 0) AS avg_days_late FROM fact_orders WHERE {_DELIVERED} GROUP BY 1")
CUSTOMER_ORDER_FREQUENCY_SQL = _report_sql(
    "SELECT orders_per_person, count(*) AS people FROM (SELECT count(DISTINCT order_id) AS orders_per_person "
    "FROM fact_orders JOIN dim_customer USING (customer_key) WHERE customer_unique_id IS NOT NULL "
    "GROUP BY customer_unique_id) GROUP BY 1")
_KEPT_LINES = ("(SELECT l.*, o.order_purchase_timestamp AS bought, o.order_approved_at, o.order_delivered_carrier_date, "
               "o.customer_key FROM source_lines l JOIN fact_orders o USING (order_id))")
PRODUCT_PRICE_HISTORY_SQL = _report_sql(f"""
SELECT merchant_id, product_id, period_no, min(price) AS price, min(bought) AS valid_from,
       lead(min(bought)) OVER (PARTITION BY merchant_id, product_id ORDER BY period_no) AS valid_to, sum(lines) AS lines
FROM (SELECT *, sum(starts) OVER (PARTITION BY merchant_id, product_id ORDER BY bought) AS period_no
      FROM (SELECT *, CAST(price IS DISTINCT FROM lag(price) OVER (PARTITION BY merchant_id, product_id ORDER BY bought) AS INTEGER) AS starts
            FROM (SELECT merchant_id, product_id, bought, min(price) AS price, count(*) AS lines
                  FROM {_KEPT_LINES} WHERE bought IS NOT NULL GROUP BY 1, 2, 3)))
GROUP BY merchant_id, product_id, period_no""")
SALES_CUBE_SQL = _report_sql(f"""
SELECT grouping(purchase_month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(product_category_name) = 0 AS by_category, purchase_month, customer_state, product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers, sum(price) AS item_value
FROM (SELECT *, strftime(bought, '%Y-%m') AS purchase_month FROM {_KEPT_LINES}
      LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_product USING (product_id))
GROUP BY CUBE (purchase_month, customer_state, product_category_name) HAVING count(*) > 0""")
SELLER_STATE_LEAD_TIMES_SQL = _report_sql(f"""
SELECT merchant_state, count(*) AS orders, avg(hours) AS avg_hours, median(hours) AS median_hours
FROM (SELECT DISTINCT order_id, merchant_state, epoch(order_delivered_carrier_date - order_approved_at) / 3600 AS hours
      FROM {_KEPT_LINES} LEFT JOIN dim_merchant USING (merchant_id)
      WHERE order_delivered_carrier_date IS NOT NULL AND order_approved_at IS NOT NULL)
GROUP BY merchant_state""")
DAILY_ORDER_FUNNEL_SQL = _report_sql(f"""
SELECT purchase_day, count(*) AS orders, count(*) FILTER (a > 0) AS approved, count(*) FILTER (h > 0) AS handed_to_carrier,
       count(*) FILTER (d > 0) AS delivered
FROM (SELECT order_id, CAST(min({sql_parse_timestamp('order_purchase_timestamp')}) AS DATE) AS purchase_day,
             count(order_approved_at) AS a, count(order_delivered_carrier_date) AS h, count(order_delivered_customer_date) AS d
      FROM orders_clean WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY purchase_day""")
