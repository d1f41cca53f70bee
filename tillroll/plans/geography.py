"""Postal-prefix centroids, merchant-to-buyer distances and common city names."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip, title_case, upper_case
from tillroll.operators.cleaning import distinct_rows
from tillroll.plans.warehouse import StarSchema
from tillroll.sources.raw import RawSource

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One centre per stripped postal prefix: mean latitude and longitude of
    its distinct points. Off-map points are kept."""
    points = (geolocation
              .where(F.col("geolocation_zip_code_prefix").isNotNull()
                     & F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
              .select(strip("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                      F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
              .distinct())
    return points.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def seller_customer_distance(s: StarSchema, centroids: DataFrame) -> DataFrame:
    """Mean and maximum distance from each merchant to the buyers of its lines.

    Lines are first counted per (merchant, merchant prefix, buyer prefix), so
    a merchant with a tenth of all lines reaches the distance step as one row
    per prefix pair, not one per line.
    """
    lines = (s.item_lines
             .where(F.col("merchant_key").isNotNull() & F.col("customer_key").isNotNull())
             .select("merchant_key", "customer_key"))
    lines = lines.join(s.dim_merchant.select(
        "merchant_key", F.col("merchant_zip_code_prefix").alias("m_zip")), "merchant_key")
    lines = lines.join(s.dim_customer.select(
        "customer_key", F.col("customer_zip_code_prefix").alias("c_zip")), "customer_key")
    pairs = lines.groupBy("merchant_key", "m_zip", "c_zip").agg(F.count(F.lit(1)).alias("n"))
    m = centroids.select(F.col("zip_code_prefix").alias("m_zip"), F.col("lat").alias("m_lat"),
                         F.col("lng").alias("m_lng"))
    c = centroids.select(F.col("zip_code_prefix").alias("c_zip"), F.col("lat").alias("c_lat"),
                         F.col("lng").alias("c_lng"))
    measured = pairs.join(m, "m_zip").join(c, "c_zip").withColumn(
        "km", haversine_km(F.col("m_lat"), F.col("m_lng"), F.col("c_lat"), F.col("c_lng")))
    grouped = measured.groupBy("merchant_key").agg(
        F.sum("n").alias("lines"), F.sum(F.col("km") * F.col("n")).alias("_total"),
        F.max("km").alias("max_distance_km"))
    return grouped.select("merchant_key", "lines",
                          (F.col("_total") / F.col("lines")).alias("avg_distance_km"),
                          "max_distance_km")


#: Columns that name a place, by raw table.
PLACES = {"shop_customers": ("customer_city", "customer_state"), "shop_sellers": ("seller_city", "seller_state"),
          "geolocation": ("geolocation_city", "geolocation_state")}


def without_accents(text: Column) -> Column:
    """Text without combining marks, once its letters are decomposed."""
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: "".join(
            c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M")), na_action="ignore")

    return plain(text)


def harmonize_city_names(raw: RawSource) -> DataFrame:
    """Every spelling of a city with its state's most frequent spelling of it.

    Spellings that differ in accents, case or separators name the same city.
    Rows are counted per spelling first, so only distinct names are compared.
    """
    names = [distinct_rows(raw[table]).groupBy(F.col(city).alias("city"), F.col(state).alias("state")).agg(
        F.count(F.lit(1)).alias("n")) for table, (city, state) in PLACES.items()]
    spellings = (reduce(DataFrame.unionByName, names).select(upper_case("state").alias("state"), title_case("city").alias("city"), "n")
                 .where(F.col("city") != "").groupBy("state", "city").agg(F.sum("n").alias("row_count")))
    key = F.trim(F.regexp_replace(F.lower(without_accents(F.col("city"))), r"[^\p{L}\p{Nd}]+", " "))
    same = Window.partitionBy("state", "key").orderBy(F.desc("row_count"), "city")
    return spellings.withColumn("key", key).select(
        "state", "city", F.first("city").over(same).alias("canonical_city"), "row_count")


def harmonize_city_names_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return harmonize_city_names(RawSource(spark, raw_dir))


def zip_centroids_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return zip_centroids(RawSource(spark, raw_dir)["geolocation"])


def seller_customer_distance_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    centroids = zip_centroids(RawSource(spark, raw_dir)["geolocation"])
    return seller_customer_distance(StarSchema.from_raw(spark, raw_dir), centroids)


def _zip_centroids_sql() -> str:
    from tillroll.functions.text import sql_strip
    from tillroll.sources.raw import sql_raw_view

    return (
        f"WITH {sql_raw_view('geolocation')}\n"
        "SELECT zip_code_prefix, count(*) AS points, avg(lat) AS lat, avg(lng) AS lng FROM ("
        f"SELECT DISTINCT {sql_strip('geolocation_zip_code_prefix')} AS zip_code_prefix, "
        "geolocation_lat AS lat, geolocation_lng AS lng FROM (SELECT DISTINCT * FROM raw_geolocation) "
        "WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL "
        "AND geolocation_lng IS NOT NULL) GROUP BY zip_code_prefix")


ZIP_CENTROIDS_SQL = _zip_centroids_sql()
