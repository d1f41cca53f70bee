"""Language and toxicity models, learned from and judged on texts made up here."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tillroll.llm import language, toxicity
from tillroll.llm.corpus import held_out

LETTERS = {"aa": "aeiouklmn", "bb": "xyzqwjhgf", "cc": "äöüßstrnd"}


def in_language(name: str, seed: int) -> str:
    rng = random.Random(f"{name}{seed}")
    return " ".join("".join(rng.choices(LETTERS[name], k=rng.randint(2, 8))) for _ in range(rng.randint(5, 60)))


def test_languages_of_unseen_texts(spark, odd_documents, odd_rows, no_documents):
    rows = [(i, in_language(name, i), name) for i in range(60) for name in LETTERS]
    rows = [(k, text, name) for k, (_, text, name) in enumerate(rows)] + [(999, None, "aa"), (998, "aei", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_prototypes(docs.where(~held_out(F.col("doc_id"))))
    assert set(profiles) == set(LETTERS)
    unseen = docs.where(held_out(F.col("doc_id")) & F.col("text").isNotNull())
    found = unseen.select("lang", language.identify(spark, F.col("text"), profiles).alias("p")).collect()
    assert len(found) > 30 and all(r.lang == r.p.lang_pred and 0 < r.p.score <= 1 for r in found if r.lang)
    odd = odd_documents.select("text", language.identify(spark, F.col("text"), profiles).alias("p")).collect()
    assert len(odd) == len(odd_rows)
    assert all((r.p.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)
    nothing = language.learn_prototypes(no_documents.withColumn("lang", F.lit("x")))
    assert nothing == {}
    assert {r.p.lang_pred for r in odd_documents.select(language.identify(spark, F.col("text"), {}).alias("p")).collect()} == {"und"}


def test_toxic_texts_and_their_passages(spark, odd_documents, odd_rows, no_documents):
    """`zugrab` and `morfek` stand for insults."""
    def text(i: int) -> str:
        words = prose(i, 150, 300).split(" ")
        for place in range(40, 60, 4) if i % 4 == 0 else []:
            words[place] = ("zugrab", "morfek")[place // 4 % 2]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i), int(i % 4 == 0)) for i in range(400)], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.where("doc_id < 300"))
    found = docs.where("doc_id >= 300").select("text", "toxic", toxicity.score(spark, F.col("text"), model).alias("s")).collect()
    assert all((r.s.score >= 0.7) == (r.toxic == 1) for r in found)
    for row in found:
        words = toxicity.LETTERS.findall(row.text.lower())
        for passage in row.s.passages if row.toxic else []:
            assert {"zugrab", "morfek"} & set(words[passage.first:passage.end])
    odd = odd_documents.select(toxicity.score(spark, F.col("text"), model).alias("s")).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.s.score < 0.7 for r in odd)
    empty = toxicity.learn(no_documents.withColumn("toxic", F.lit(1)))
    assert {r.s.score for r in odd_documents.select(toxicity.score(spark, F.col("text"), empty).alias("s")).collect()} == {0.0}


def test_every_segment_counts():
    model, words = toxicity.Model({}), 5000

    def chance(*excess: float) -> float:
        return model.chance(words, [e + math.log(words) for e in excess])

    assert chance(*[1.0] * 15) < toxicity.SIGNIFICANCE < chance(*[1.0] * 3)
    assert chance(*[-0.5] * 30) < toxicity.SIGNIFICANCE
    assert chance(0.5, *[-3.0] * 15) > 0.1  # as many as clean texts of this length have


def test_segments_are_the_best_ones():
    found = toxicity.maximal_segments([0, 1, 10, 12], [1.0, 2.0, 3.0, 2.0])
    assert [(a, b) for a, b, _ in found] == [(0, 2), (10, 13)]
    assert abs(found[1][2] - (5 - toxicity.GAP)) < 1e-9
