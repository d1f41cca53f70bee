"""Recommendations follow what persons bought together."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from math import sqrt
from random import Random

from tillroll.plans.recommendations import bought_products, product_recommendations, recommend, score_products
from tillroll.plans.warehouse import StarSchema


def plainly_recommended(bought, per_person, neighbours, best_sellers):
    """The same rule over Python dictionaries."""
    has, buyers = defaultdict(set), Counter()
    for person, product in bought:
        has[person].add(product)
        buyers[product] += 1
    shared = Counter(pair for products in has.values() for pair in combinations(sorted(products), 2))
    similar = defaultdict(list)
    for (a, b), n in shared.items():
        for one, other in ((a, b), (b, a)):
            similar[one].append((-n / sqrt(buyers[a] * buyers[b]), other))
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))[:best_sellers]
    result = {}
    for person, products in has.items():
        scores = defaultdict(float)
        for product in products:
            for below, other in sorted(similar[product])[:neighbours]:
                if other not in products:
                    scores[other] -= below
        ranked = sorted((-round(score, 9), p) for p, score in scores.items())[:per_person]
        known = products | {p for _, p in ranked}
        ranked += [(0.0, p) for p in popular if p not in known]
        result[person] = [(p, abs(below)) for below, p in ranked[:per_person]]
    return result


def listed(df):
    found = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.person, r["rank"])):
        found[r.person].append((r.product, r.score))
        assert r["rank"] == len(found[r.person])
    return found


def test_equals_the_plain_rule(spark):
    draw = Random(5)
    rows = sorted({(f"u{draw.randrange(40)}", f"p{min(draw.randrange(25), draw.randrange(25)):02}") for _ in range(150)})
    for per_person, neighbours, best_sellers in ((4, 3, 6), (10, 50, 40)):
        found = listed(recommend(spark.createDataFrame(rows, "person string, product string"), per_person, neighbours, best_sellers))
        expected = plainly_recommended(rows, per_person, neighbours, best_sellers)
        assert found.keys() == {person for person, products in expected.items() if products}
        for person, products in found.items():
            assert [p for p, _ in products] == [p for p, _ in expected[person]]
            assert all(abs(a - b) < 1e-8 for (_, a), (_, b) in zip(products, expected[person]))


def test_finds_purchases_held_back(spark):
    """Made-up persons with one of four tastes, who each bought one more product of it."""
    draw, rows, held = Random(1), [], {}
    for person in range(200):
        taste = [f"t{person % 4}-{i}" for i in range(8)]
        *seen, held[f"u{person}"] = draw.sample(taste, 5)
        rows += [(f"u{person}", product) for product in seen]
    found = listed(recommend(spark.createDataFrame(rows, "person string, product string"), per_person=4))
    assert all(held[person] in [p for p, _ in products] for person, products in found.items()) and len(found) == 200


def test_no_purchases(spark):
    assert recommend(spark.createDataFrame([], "person string, product string")).count() == 0


def test_every_person_gets_new_products(spark, sf_small):
    star = StarSchema.from_raw(spark, sf_small)
    bought = {tuple(r) for r in bought_products(star).collect()}
    found = product_recommendations(star).collect()
    assert not bought & {(r.customer_unique_id, r.product_id) for r in found}
    assert len(found) == 10 * len({person for person, _ in bought})


def test_one_product_brings_only_what_can_be_recommended(spark):
    """A person with one product gets as many scored products as are recommended,
    not all neighbours; similarities that round to the same score go by product."""
    bought = spark.createDataFrame([(1, 7), (2, 7), (2, 8)], "person long, product long")
    similar = spark.createDataFrame(
        [(7, 30, 0.5000000000004), (7, 20, 0.5000000000001), (7, 8, 0.9), (7, 40, 0.1), (8, 20, 0.25)],
        "product long, other long, similarity double")
    found = sorted(tuple(r) for r in score_products(bought, similar, per_person=2).collect())
    assert found == [(1, 8, 0.9), (1, 20, 0.5), (2, 20, 0.75), (2, 30, 0.5), (2, 40, 0.1)]
