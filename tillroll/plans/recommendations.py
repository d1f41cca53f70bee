"""Recommend products that a person hasn't bought, from what all persons bought.

Two products are similar if many of their buyers bought both: the buyers they
share, divided by the geometric mean of their buyers. A person is recommended
the products most similar to all that they bought, summed. Persons without
enough of these get the best-selling products that they don't have yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.warehouse import StarSchema
from tillroll.session import materialize

PER_PERSON = 10   # products recommended to each person
NEIGHBOURS = 50   # most similar products that speak for a product
#: Best sellers to fill up with. They exceed what one person is recommended, as
#: some of them may be bought already.
BEST_SELLERS = 4 * PER_PERSON


def numbered_people(s: StarSchema) -> DataFrame:
    """(customer_key, customer_unique_id, person): a person's number is their smallest buyer key."""
    return s.dim_customer.where("customer_unique_id IS NOT NULL").select(
        "customer_key", "customer_unique_id",
        F.min("customer_key").over(Window.partitionBy("customer_unique_id")).alias("person"))


def bought_keys(s: StarSchema, people: DataFrame) -> DataFrame:
    """Distinct (person, product) over the lines of kept orders, catalogue products only.

    Both are numbers, as a recommendation is searched among many times as many
    rows as there are purchases. Product keys sort as product ids do.
    """
    lines = s.item_lines.where("product_key IS NOT NULL").select("customer_key", F.col("product_key").alias("product"))
    return lines.join(people.select("customer_key", "person"), "customer_key").select("person", "product").distinct()


def with_ids(s: StarSchema, people: DataFrame, keyed: DataFrame) -> DataFrame:
    """Adds the person's id and the product's id and category to rows of `person` and `product` keys."""
    names = people.where("customer_key = person").select("person", "customer_unique_id")
    products = s.dim_product.select(F.col("product_key").alias("product"), "product_id", "product_category_name")
    return keyed.join(names, "person").join(products, "product")


def bought_products(s: StarSchema) -> DataFrame:
    """The ids of `bought_keys`: distinct (person, product)."""
    people = numbered_people(s)
    return with_ids(s, people, bought_keys(s, people)).select(
        F.col("customer_unique_id").alias("person"), F.col("product_id").alias("product"))


def first_rows(df: DataFrame, group: str, n: int, order: list) -> DataFrame:
    """The first `n` rows of each group. Spark drops later ones before the shuffle too."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def similar_products(bought: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(product, other, similarity) for the products most similar to each product.

    Only persons with two or more products say anything about pairs. Pairs are
    counted once and mirrored afterwards.
    """
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    several = bought.groupBy("person").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    baskets = bought.join(several, "person", "left_semi")
    others = baskets.withColumnRenamed("product", "other")
    shared = (baskets.join(others, "person").where(F.col("product") < F.col("other"))
              .groupBy("product", "other").agg(F.count(F.lit(1)).alias("shared")))
    pairs = (shared.join(buyers, "product")
             .join(buyers.select(F.col("product").alias("other"), F.col("buyers").alias("other_buyers")), "other")
             .withColumn("similarity", F.col("shared") / F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers")))
             .select(F.explode(F.array(F.struct("product", "other", "similarity"),
                                       F.struct(F.col("other").alias("product"), F.col("product").alias("other"),
                                                "similarity"))).alias("pair")).select("pair.*"))
    return first_rows(pairs, "product", neighbours, [F.desc("similarity"), F.asc("other")])


def score_products(bought: DataFrame, similar: DataFrame, per_person: int) -> DataFrame:
    """(person, product, score) for products that a person doesn't have.

    All that speaks for a person's products is dealt out by person once, along
    with what they have. For a person with one product, only its `per_person`
    most similar ones can be recommended.
    """
    place = F.row_number().over(Window.partitionBy("product").orderBy(F.desc(F.round("similarity", 9)), "other"))
    single = bought.groupBy("person").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("person", F.lit(True).alias("single"))
    spoken = (bought.join(single, "person", "left").join(similar.withColumn("place", place), "product")
              .where(F.col("single").isNull() | (F.col("place") <= per_person))
              .select("person", F.col("other").alias("product"), "similarity"))
    owned = bought.select("person", "product", F.lit(None).cast("double").alias("similarity"))
    return (spoken.unionByName(owned).repartition("person").groupBy("person", "product")
            .agg(F.round(F.sum("similarity"), 9).alias("score"), F.count_if(F.col("similarity").isNull()).alias("owned"))
            .where("owned = 0").drop("owned"))


def recommend(bought: DataFrame, per_person: int = PER_PERSON, neighbours: int = NEIGHBOURS,
              best_sellers: int = BEST_SELLERS) -> DataFrame:
    """`bought` holds distinct (person, product). Returns (person, rank, product,
    score) with up to `per_person` rows per person, best first.

    The score is the summed similarity, rounded to nine places; best sellers
    have 0. Ties go to the smaller product id. Nobody gets a product that they have.
    """
    kind = bought.schema["product"].dataType.simpleString()
    scored = score_products(bought, similar_products(bought, neighbours), per_person)
    best = first_rows(scored, "person", per_person, [F.desc("score"), F.asc("product")]).groupBy("person").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "product"))).alias("similar"))
    top = (bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
           .orderBy(F.desc("buyers"), "product").limit(best_sellers).collect())
    sellers = F.array(*[F.lit(row["product"]) for row in top]).cast(f"array<{kind}>")
    people = bought.groupBy("person").agg(
        F.collect_set(F.when(F.array_contains(sellers, F.col("product")), F.col("product"))).alias("has"))
    similar = F.coalesce("similar", F.array().cast(f"array<struct<below:double,product:{kind}>>"))
    rest = F.array_except(F.array_except(sellers, F.col("has")), F.col("similar.product"))
    filled = F.concat("similar", F.transform(rest, lambda p: F.struct(F.lit(0.0).alias("below"), p.alias("product"))))
    return (people.join(best, "person", "left").withColumn("similar", similar)
            .select("person", F.posexplode(F.slice(filled, 1, per_person)).alias("place", "found"))
            .select("person", (F.col("place") + 1).alias("rank"), "found.product",
                    F.abs("found.below").alias("score")))


def product_recommendations(s: StarSchema) -> DataFrame:
    """Up to ten products per person with their categories."""
    people = materialize(numbered_people(s), "people")
    found = recommend(materialize(bought_keys(s, people), "bought"))
    return with_ids(s, people, found).select("customer_unique_id", "rank", "product_id", "product_category_name", "score")


def product_recommendations_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return product_recommendations(StarSchema.from_raw(spark, raw_dir))
