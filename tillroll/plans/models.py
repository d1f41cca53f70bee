"""Models over the warehouse: low-score reviews, delivery time, customer
segments and weekly category demand.

Training uses Spark ML estimators, which fit with distributed passes over
the feature rows; features are built with DataFrame joins and aggregates.
Every model scores the whole population it was built for.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.temporal import iso_weekday, seconds_between
from tillroll.functions.text import strip
from tillroll.operators.cleaning import distinct_rows
from tillroll.plans.geography import haversine_km, zip_centroids
from tillroll.plans.warehouse import StarSchema
from tillroll.session import materialize, scratch_path
from tillroll.sources.raw import RawSource

SEED = 42
ROWS_PER_TASK = 50_000  # training rows in one part at most
HOLDOUT = 0.2  # share of labelled rows kept out of training for evaluation
LINE_LISTS = ["categories", "merchant_states"]  # one value per line of an order


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and hold-out rows, told apart by a hash of the order id."""
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(100)) < 100 * HOLDOUT
    return rows.where(~held_out), rows.where(held_out)


def spread(rows: DataFrame) -> DataFrame:
    """`rows` in parts of about ROWS_PER_TASK at most.

    Estimators keep their rows in memory as encoded vectors, in the parts they
    come in. One part of a stored table takes far more room then than on disk.
    """
    parts = math.ceil(rows.count() / ROWS_PER_TASK)
    return rows.repartition(parts) if parts > 1 else rows


def fit(stages: list, rows: DataFrame) -> PipelineModel:
    """The stages fitted on `rows`, read back from the shared folder.

    A model just fitted keeps its training summary and with it the session,
    which Spark can't send to executors once the session has listeners.
    """
    path = scratch_path(rows.sparkSession, "model")
    *encoders, estimator = stages
    encoder = Pipeline(stages=encoders).fit(rows)
    inputs = [estimator.getOrDefault(c) for c in ("featuresCol", "labelCol") if estimator.hasParam(c)]
    learned = estimator.fit(spread(encoder.transform(rows).select(*inputs)))
    PipelineModel([*encoder.stages, learned]).write().save(path)
    return PipelineModel.load(path)


def product_sizes(products: DataFrame) -> DataFrame:
    """Weight in kg and volume in litres per stripped product id."""
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    return products.where(F.col("product_id").isNotNull()).groupBy(strip("product_id").alias("product_id")).agg(
        (F.max("product_weight_g") / 1000).alias("weight"), (F.max(volume) / 1000).alias("volume"))


def _line_features(s: StarSchema, sizes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per order, over all its lines: categories and merchant states, freight,
    weight, volume, and the longest way from a merchant to the buyer."""
    def points(side: str) -> DataFrame:
        return centroids.select(*[F.col(c).alias(f"{side}_{n}") for c, n in
                                  (("zip_code_prefix", "zip"), ("lat", "lat"), ("lng", "lng"))])

    # Sizes and points are looked up per product, merchant and buyer, not per line.
    goods = (s.dim_product.select("product_key", "product_id", "product_category_name")
             .join(sizes, "product_id", "left").drop("product_id"))
    merchants = s.dim_merchant.select(
        "merchant_key", "merchant_state", F.col("merchant_zip_code_prefix").alias("m_zip")).join(points("m"), "m_zip", "left")
    buyers = s.dim_customer.select(
        "customer_key", F.col("customer_zip_code_prefix").alias("c_zip")).join(points("c"), "c_zip", "left")
    lines = (s.item_lines.select("order_id", "product_key", "merchant_key", "customer_key", "freight_value")
             .join(goods, "product_key", "left").join(merchants.drop("m_zip"), "merchant_key", "left")
             .join(buyers.drop("c_zip"), "customer_key", "left"))
    km = haversine_km(F.col("m_lat"), F.col("m_lng"), F.col("c_lat"), F.col("c_lng"))
    return lines.groupBy("order_id").agg(
        F.collect_list(F.coalesce("product_category_name", F.lit("(none)"))).alias("categories"),
        F.collect_list(F.coalesce("merchant_state", F.lit("(none)"))).alias("merchant_states"),
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(n) for c, n in
          (("freight_value", "freight"), ("weight", "weight"), ("volume", "volume"))],
        F.coalesce(F.max(km), F.lit(0.0)).alias("distance_km"),
        F.max(km.isNotNull()).cast("double").alias("distance_known"))


def _label(c: str) -> F.Column:
    """Categorical value for encoding; missing or blank becomes '(none)'."""
    return F.when(F.length(F.coalesce(c, F.lit(""))) > 0, F.col(c)).otherwise("(none)").alias(c)


def order_features(s: StarSchema, products: DataFrame, centroids: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """One feature row per kept order, with its label if `labels` (order_id, label)
    are given; stored once as every fit reads it again."""
    orders = s.fact_orders_source_grain.join(
        s.dim_customer.select("customer_key", "customer_state"), "customer_key", "left")
    rows = orders.join(_line_features(s, product_sizes(products), centroids), "order_id")
    if labels is not None:
        rows = rows.join(labels, "order_id", "left")
    ts = F.col("order_purchase_timestamp")
    rows = rows.select(
        *(["label"] if labels is not None else []),
        "order_id", "lifecycle_status", "order_purchase_timestamp", "order_delivered_customer_date",
        _label("customer_state"), *LINE_LISTS, "freight", "weight", "volume", "distance_km", "distance_known",
        F.col("item_count").cast("double").alias("item_count"),
        F.col("distinct_product_count").cast("double").alias("distinct_products"),
        F.col("total_item_value").cast("double").alias("item_value"),
        F.col("total_payment_value").cast("double").alias("payment_value"),
        F.coalesce(F.hour(ts), F.lit(0)).cast("double").alias("purchase_hour"),
        F.coalesce(iso_weekday(ts), F.lit(0)).cast("double").alias("purchase_weekday"),
        F.coalesce(F.month(ts), F.lit(0)).cast("double").alias("purchase_month"),
        (seconds_between("order_estimated_delivery_date", "order_purchase_timestamp") / 86400.0)
        .alias("promised_days"),
        (F.datediff(F.col("order_delivered_customer_date").cast("date"),
                    F.col("order_estimated_delivery_date").cast("date"))).cast("double").alias("days_late"),
        (seconds_between("order_delivered_customer_date", "order_purchase_timestamp") / 86400.0)
        .alias("delivery_days"),
    )
    return materialize(rows, "order-features")


def _encoder(categorical: list[str], numeric: list[str]) -> list:
    """Indicators of the categories, counts of the listed values, and the numbers."""
    return [
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                      handleInvalid="keep"),
        *[CountVectorizer(inputCol=c, outputCol=f"{c}_n") for c in LINE_LISTS],
        VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in categorical] + [f"{c}_n" for c in LINE_LISTS],
                        outputCol="features", handleInvalid="keep"),
    ]


def review_low_score_model(s: StarSchema, reviews: DataFrame, products: DataFrame, centroids: DataFrame) -> DataFrame:
    """Probability that an order gets a low (1 or 2) review, for every kept order.

    Labels come from the order's distinct scored reviews (low when any is
    low); a logistic regression is fitted on 80% of the labelled orders and
    its area under the ROC curve on the other 20% rides on every row.
    """
    labels = (distinct_rows(reviews).where(F.col("review_score").isNotNull())
              .groupBy("order_id").agg(F.max(F.col("review_score").isin(1, 2).cast("double")).alias("label")))
    feats = order_features(s, products, centroids, labels).withColumns({
        "days_late_f": F.coalesce("days_late", F.lit(0.0)),
        "is_late": F.coalesce((F.col("days_late") > 0).cast("double"), F.lit(0.0)),
        "promised_f": F.coalesce("promised_days", F.lit(0.0)),
        "delivery_f": F.coalesce("delivery_days", F.lit(0.0)),
        "delivered": F.col("order_delivered_customer_date").isNotNull().cast("double"),
    })
    numeric = ["item_count", "distinct_products", "item_value", "freight", "days_late_f", "is_late",
               "promised_f", "delivery_f", "delivered", "purchase_month", "purchase_weekday",
               "weight", "volume", "distance_km", "distance_known"]
    categorical = ["lifecycle_status", "customer_state"]
    labelled = feats.where(F.col("label").isNotNull())
    train, test = _split(labelled)
    model = fit(_encoder(categorical, numeric) + [
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)], train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    scored = model.transform(feats)
    return scored.select(
        "order_id", vector_to_array("probability")[1].alias("low_score_probability"),
        (F.col("prediction") == 1.0).alias("predicted_low"),
        (F.col("label") == 1.0).alias("actual_low"),
        F.lit(auc).alias("holdout_auc"))


def delivery_time_model(s: StarSchema, products: DataFrame, centroids: DataFrame) -> DataFrame:
    """Predicted delivery days for every kept order, from purchase time,
    places, distance, merchant and product features; gradient-boosted trees
    fitted on 80% of the delivered orders, with the hold-out RMSE and the
    RMSE of always predicting the training mean on every row."""
    feats = order_features(s, products, centroids).withColumn(
        "promised_f", F.coalesce("promised_days", F.lit(0.0)))
    numeric = ["item_count", "distinct_products", "item_value", "freight", "purchase_hour",
               "purchase_weekday", "purchase_month", "promised_f", "distance_km", "distance_known",
               "weight", "volume"]
    categorical = ["customer_state"]
    delivered = feats.where((F.col("lifecycle_status") == "delivered") & F.col("delivery_days").isNotNull())
    train, test = _split(delivered)
    model = fit(_encoder(categorical, numeric) + [
        GBTRegressor(labelCol="delivery_days", featuresCol="features", maxIter=40, maxDepth=3, stepSize=0.1,
                     minInstancesPerNode=50, seed=SEED)], train)
    evaluator = RegressionEvaluator(labelCol="delivery_days", metricName="rmse")
    rmse = evaluator.evaluate(model.transform(test))
    mean = train.agg(F.avg("delivery_days")).first()[0]
    baseline = evaluator.evaluate(test.withColumn("prediction", F.lit(mean)))
    return model.transform(feats).select(
        "order_id", F.col("prediction").alias("predicted_days"),
        F.when(F.col("lifecycle_status") == "delivered", F.col("delivery_days")).alias("actual_days"),
        F.lit(rmse).alias("holdout_rmse"), F.lit(baseline).alias("baseline_rmse"))


SEGMENTS = 5


def customer_segments(s: StarSchema, k: int = SEGMENTS) -> DataFrame:
    """K-means segments of people by recency, frequency, spend and category mix.

    Features are standardised; k-means iterates until no centre moves more
    than its tolerance.
    """
    bought = F.col("order_purchase_timestamp")
    buyers = s.dim_customer.select("customer_key", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    people = s.fact_orders_source_grain.where(bought.isNotNull()).join(buyers, "customer_key").groupBy("customer_unique_id").agg(
        F.max(bought.cast("date")).alias("last_day"), F.count("order_id").cast("double").alias("frequency"),
        F.sum("total_payment_value").cast("double").alias("monetary"))
    lines = s.item_lines.where(bought.isNotNull()).join(buyers, "customer_key").join(
        s.dim_product.select("product_key", "product_category_name"), "product_key", "left")
    mix = (lines.groupBy("customer_unique_id", F.coalesce("product_category_name", F.lit("(none)")).alias("category"))
           .agg(F.count(F.lit(1)).alias("n")).groupBy("customer_unique_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("mix"), F.sum("n").alias("lines")))
    # Stored once, as every step of the fit reads the people again.
    people = materialize(people.join(mix, "customer_unique_id", "left"), "people")
    latest = people.agg(F.max("last_day")).first()[0]
    # The product catalogue has a fixed, small set of categories.
    categories = sorted(r[0] for r in people.select(F.explode(F.map_keys("mix"))).distinct().collect())
    feats = people.select(
        "customer_unique_id", F.datediff(F.lit(latest), "last_day").cast("double").alias("recency_days"), "frequency", "monetary",
        *[(F.try_element_at("mix", F.lit(c)) / F.col("lines")).alias(f"share_{i}") for i, c in enumerate(categories)],
    ).na.fill(0.0).withColumn("log_monetary", F.log1p(F.greatest("monetary", F.lit(0.0))))
    inputs = ["recency_days", "frequency", "log_monetary"] + [f"share_{i}" for i in range(len(categories))]
    model = fit([
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, maxIter=100, tol=1e-4, featuresCol="features", predictionCol="segment"),
    ], feats)
    return model.transform(feats).select(
        "customer_unique_id", F.col("segment").cast("int"), F.col("recency_days").cast("int"),
        F.col("frequency").cast("bigint"), F.col("monetary"))


HORIZON_WEEKS = 8   # weeks forecast after the last week of data


def category_demand_forecast(s: StarSchema, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Weekly item lines per category for the `horizon` weeks after the data ends.

    Each category's weekly series is zero-filled from its first week to the
    last full week of the data; a least-squares line over these weeks
    (`regr_slope` / `regr_intercept`, distributed aggregates) is extended
    forward and floored at zero. A week in which the data ends midway is
    neither fitted nor forecast.
    """
    lines = s.item_lines.select("order_id", "product_key", "order_purchase_timestamp").join(
        s.dim_product.select("product_key", "product_category_name"), "product_key", "left").where(
        F.col("order_purchase_timestamp").isNotNull())
    weekly = lines.groupBy(
        F.coalesce("product_category_name", F.lit("Unknown")).alias("product_category_name"),
        F.date_trunc("week", F.col("order_purchase_timestamp").cast("timestamp")).cast("date").alias("week"),
    ).agg(F.count(F.lit(1)).alias("lines"))
    newest = lines.agg(F.max(F.col("order_purchase_timestamp").cast("date"))).first()[0]
    # A Sunday completes its week; after any other day the forecast skips the rest of the week.
    skipped = int(newest is not None and newest.weekday() < 6)
    last_week = newest and newest - dt.timedelta(days=newest.weekday() + 7 * skipped)
    last = F.lit(last_week).cast("date")
    weekly = weekly.where(F.col("week") <= last)
    spans = weekly.groupBy("product_category_name").agg(F.min("week").alias("first"))
    grid = spans.select("product_category_name", F.explode(F.sequence(
        "first", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    filled = grid.join(weekly, ["product_category_name", "week"], "left").na.fill(0, ["lines"])
    t = (F.datediff("week", last) / 7).cast("double")
    fit = filled.withColumn("t", t).groupBy("product_category_name").agg(
        F.regr_slope("lines", "t").alias("slope"), F.regr_intercept("lines", "t").alias("intercept"),
        F.avg("lines").alias("mean"), F.count(F.lit(1)).alias("weeks_fitted"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1 + skipped), F.lit(horizon + skipped))).alias("h"))
    line = F.coalesce(F.col("intercept") + F.col("slope") * F.col("h"), F.col("mean"))
    return ahead.select(
        "product_category_name", F.date_add(last, F.col("h") * 7).alias("week_start"),
        F.greatest(line, F.lit(0.0)).alias("forecast_lines"), F.col("weeks_fitted").cast("int"))


def review_low_score_model_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawSource(spark, raw_dir)
    return review_low_score_model(StarSchema.from_raw(spark, raw_dir), raw["order_reviews"],
                                  raw["shop_products"], zip_centroids(raw["geolocation"]))


def delivery_time_model_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawSource(spark, raw_dir)
    return delivery_time_model(StarSchema.from_raw(spark, raw_dir), raw["shop_products"],
                               zip_centroids(raw["geolocation"]))


def customer_segments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customer_segments(StarSchema.from_raw(spark, raw_dir))


def category_demand_forecast_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_demand_forecast(StarSchema.from_raw(spark, raw_dir))
