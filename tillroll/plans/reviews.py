"""Review reports: scores by category, delay and merchant, answer times, words
and lengths of comments, and review ids reused across orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.temporal import month_label, parse_timestamp, seconds_between
from tillroll.functions.text import sql_strip, strip
from tillroll.operators.cleaning import distinct_rows
from tillroll.operators.quantiles import exact_median
from tillroll.plans.warehouse import StarSchema
from tillroll.sources.raw import RawSource, sql_raw_view

LOW_SCORES = (1, 2)


def _score_measures() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        F.avg(F.col("review_score").isin(*LOW_SCORES).cast("double")).alias("low_share"),
    ]


def scored_reviews(reviews: DataFrame, s: StarSchema) -> DataFrame:
    """Distinct review rows with a score, of orders in the order fact."""
    return (distinct_rows(reviews).where(F.col("review_score").isNotNull())
            .join(s.fact_orders.select("order_id"), "order_id", "left_semi"))


def review_score_by_category(reviews: DataFrame, s: StarSchema) -> DataFrame:
    """Review count, mean score and low share per product category of the
    reviewed order's lines; a review counts once per distinct category."""
    categories = (s.item_lines.select("order_id", "product_key")
                  .join(s.dim_product.select("product_key", "product_category_name"),
                        "product_key", "left")
                  .select("order_id", "product_category_name").distinct())
    joined = scored_reviews(reviews, s).join(categories, "order_id")
    return joined.groupBy("product_category_name").agg(*_score_measures())


#: A word: a letter or decimal digit, then also combining marks.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def review_complaint_terms(reviews: DataFrame) -> DataFrame:
    """How often each word of the review messages comes with a low score, also
    relative to the share of low scores among all scored messages (lift)."""
    low = F.col("review_score").isin(*LOW_SCORES).cast("int")
    messages = distinct_rows(reviews).where(
        F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull()).select(
        F.lower("review_comment_message").alias("message"), low.alias("low"))
    share = messages.agg(F.avg("low")).first()[0]
    terms = messages.select("low", F.explode(F.array_distinct(F.regexp_extract_all("message", F.lit(TERM), F.lit(0)))).alias("term"))
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
    low_share = F.col("low_reviews") / F.col("reviews")
    return counted.select("*", low_share.alias("low_share"), (low_share / F.lit(share or None).cast("double")).alias("lift"))


def review_text_length_by_score(reviews: DataFrame) -> DataFrame:
    """Reviews, reviews with a comment and the comments' lengths per score."""
    text = strip("review_comment_message")
    rows = distinct_rows(reviews).select("review_score", F.when(text != "", F.length(text)).alias("length"))
    grouped = rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("length").alias("commented_reviews"),
        F.avg("length").alias("avg_length"), F.max("length").cast("bigint").alias("max_length"))
    medians = exact_median(rows, ["review_score"], "length", "median_length").withColumnRenamed("review_score", "score")
    return grouped.join(medians, F.col("review_score").eqNullSafe(F.col("score")), "left").select(
        "review_score", "reviews", "commented_reviews", (F.col("commented_reviews") / F.col("reviews")).alias("commented_share"),
        "avg_length", F.col("median_length").cast("double"), "max_length")


# Buckets of days late: (label, upper bound inclusive); the last is open.
DELAY_BUCKETS = (("on_time", 0), ("1-3", 3), ("4-7", 7), ("8-14", 14), ("15+", None))


def _delay_bucket(days: F.Column) -> F.Column:
    expr = None
    for label, high in DELAY_BUCKETS:
        if high is None:
            expr = expr.otherwise(label)
        elif expr is None:
            expr = F.when(days <= high, label)
        else:
            expr = expr.when(days <= high, label)
    return expr


def review_score_vs_delay(reviews: DataFrame, s: StarSchema) -> DataFrame:
    """Review scores per bucket of days between estimated and actual delivery."""
    delivered = s.fact_orders.where(
        (F.col("lifecycle_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", F.datediff(F.col("order_delivered_customer_date").cast("date"),
                                    F.col("order_estimated_delivery_date").cast("date")).alias("days_late"))
    joined = (distinct_rows(reviews).where(F.col("review_score").isNotNull())
              .join(delivered, "order_id"))
    return joined.groupBy(_delay_bucket(F.col("days_late")).alias("bucket")).agg(*_score_measures())


def merchant_ratings(reviews: DataFrame, s: StarSchema) -> DataFrame:
    """Reviews of orders holding a merchant's lines, once per distinct merchant."""
    merchants = (s.item_lines.where(F.col("merchant_key").isNotNull())
                 .select("order_id", "merchant_key").distinct())
    joined = scored_reviews(reviews, s).join(merchants, "order_id")
    grouped = joined.groupBy("merchant_key").agg(
        *_score_measures(), F.count_distinct("order_id").alias("orders"))
    named = grouped.join(s.dim_merchant.select("merchant_key", "merchant_id"), "merchant_key", "left")
    return named.select("merchant_key", "merchant_id", "reviews", "orders", "avg_score", "low_share")


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Hours from review creation to answer, per creation month: count,
    exact median, mean and maximum."""
    timed = distinct_rows(reviews).select(
        parse_timestamp("review_creation_date").alias("created"),
        parse_timestamp("review_answer_timestamp").alias("answered"),
    ).where(F.col("created").isNotNull() & F.col("answered").isNotNull())
    timed = timed.select(month_label("created").alias("month"),
                         (seconds_between("answered", "created") / 3600.0).alias("hours"))
    stats = timed.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"))
    medians = exact_median(timed, ["month"], "hours", "median_hours")
    return stats.join(medians, "month").select("month", "reviews", "median_hours", "avg_hours",
                                               "max_hours")


def duplicate_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders."""
    grouped = reviews.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("review_rows"),
        F.count_distinct("review_score").alias("distinct_scores"))
    return grouped.where(F.col("orders") >= 2)


def _reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RawSource(spark, raw_dir)["order_reviews"]


def review_score_by_category_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_score_by_category(_reviews(spark, raw_dir), StarSchema.from_raw(spark, raw_dir))


def review_score_vs_delay_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_score_vs_delay(_reviews(spark, raw_dir), StarSchema.from_raw(spark, raw_dir))


def merchant_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return merchant_ratings(_reviews(spark, raw_dir), StarSchema.from_raw(spark, raw_dir))


def review_response_times_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_response_times(_reviews(spark, raw_dir))


def duplicate_review_ids_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return duplicate_review_ids(_reviews(spark, raw_dir))


def _raw_reviews_cte() -> str:
    return sql_raw_view("order_reviews")


DUPLICATE_REVIEW_IDS_SQL = (
    f"WITH {_raw_reviews_cte()}\n"
    "SELECT review_id, count(DISTINCT order_id) AS orders, count(*) AS review_rows, "
    "count(DISTINCT review_score) AS distinct_scores FROM raw_order_reviews "
    "WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(DISTINCT order_id) >= 2")


def review_complaint_terms_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_complaint_terms(RawSource(spark, raw_dir)["order_reviews"])


def review_text_length_by_score_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_text_length_by_score(RawSource(spark, raw_dir)["order_reviews"])


_SCORED = ("(SELECT lower(review_comment_message) AS message, CAST(review_score IN (1, 2) AS INTEGER) AS low FROM "
           "(SELECT DISTINCT * FROM raw_order_reviews) WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL)")
REVIEW_COMPLAINT_TERMS_SQL = (
    f"WITH {sql_raw_view('order_reviews')} SELECT term, count(*) AS reviews, sum(low) AS low_reviews, avg(low) AS low_share, "
    f"avg(low) / nullif((SELECT avg(low) FROM {_SCORED}), 0) AS lift FROM "
    f"(SELECT low, unnest(list_distinct(regexp_extract_all(message, '{TERM}'))) AS term FROM {_SCORED}) GROUP BY term")
REVIEW_TEXT_LENGTH_BY_SCORE_SQL = (
    f"WITH {sql_raw_view('order_reviews')} SELECT review_score, count(*) AS reviews, count(n) AS commented_reviews, "
    "count(n) / count(*) AS commented_share, avg(n) AS avg_length, median(n) AS median_length, max(n) AS max_length FROM "
    f"(SELECT review_score, nullif(length({sql_strip('review_comment_message')}), 0) AS n "
    "FROM (SELECT DISTINCT * FROM raw_order_reviews)) GROUP BY review_score")
