"""Find toxic passages and score texts by how unlikely clean text is to hold them.

A word's weight is the log-odds of meeting it in toxic documents. It comes
from counts of the word and of its beginnings: each longer beginning takes
the estimate for the shorter one as its Dirichlet prior, so unseen inflected
forms inherit what is known of their stem. A word counts once for each
different word before it, so copies of a document add no evidence. A linear scan over the weights,
in which unknown words cost a little, finds all maximal-scoring segments.

Scores of chance segments follow an extreme-value law in the length of the
text (Karlin and Altschul, 1990), fitted to clean training documents. By that
law all segments of a text, through their sum and their number, give one chance probability;
a text scores 0.7 where the probability equals `SIGNIFICANCE`, more below it.

Null texts, texts without words and texts scored by a model that had no toxic
or no clean documents to learn from score 0. Repeated rows are scored one by
one; columns other than the text are never read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import documents, held_out, table
from tillroll.session import materialize

#: Labelled documents to learn from, about; of more, that many are drawn by a
#: hash of their ids.
SAMPLE = 20_000
#: Letters of the beginnings counted besides whole words.
STEMS = (4, 5, 6)
#: Weight of a prior, in contexts, and contexts that must back a weight.
PRIOR, SUPPORT = 3.0, 4
#: Standard deviations taken off a log-odds estimate, so that rare words need
#: more than a chance meeting with a toxic document.
CAUTION = 2.0
#: What a word without evidence takes from a segment, and the log-odds that
#: count as evidence.
GAP, EVIDENCE = 0.7, 1.0
SIGNIFICANCE, THRESHOLD = 0.002, 0.7
REMEMBERED = 500_000
LETTERS = re.compile(r"[^\W\d_]+")


def beginnings(word: str) -> list[str]:
    """The stems of a word, shortest first, then the word with an end mark."""
    return [*(word[:n] for n in STEMS if len(word) >= n), word + "$"]


@dataclass
class Model:
    """Weights of stems and words, and the law of chance scores."""

    weights: dict[str, float]
    rate: float = 1.0  # lambda: how fast chance scores thin out
    scale: float = 1.0  # K: chance segments per word
    words: dict[str, float] = field(default_factory=dict, repr=False)

    def weight(self, word: str) -> float:
        """The estimate for the longest known beginning, or the cost of a gap."""
        if (found := self.words.get(word)) is None:
            found = next((w for b in reversed(beginnings(word)) if (w := self.weights.get(b)) is not None), 0.0)
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = found = found if found > EVIDENCE else -GAP
        return found

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words and all maximal segments (first word, end, score)."""
        words = LETTERS.findall(text.lower())
        weights = np.array([-GAP if word == before else self.weight(word) for word, before in zip(words, ["", *words])])
        hits = np.flatnonzero(weights > 0)
        return len(weights), maximal_segments(hits.tolist(), weights[hits].tolist())

    def chance(self, words: int, scores: list[float]) -> float:
        """Probability that clean text of this length has segments with these scores."""
        total, least = 0.0, 1.0
        for r, s in enumerate(sorted(scores, reverse=True), 1):
            excess = self.rate * s - math.log(self.scale * max(words, 1))
            if excess > 0:  # each segment more halves what its number is worth
                total += excess
                far = max(total, r - 1)  # the law of sums only holds from there on
                logs = r * math.log(2) - far + (r - 1) * math.log(far) - math.lgamma(r + 1) - math.lgamma(r)
                least = min(least, logs)
            if (expected := math.exp(-excess)) < r:  # Chernoff's bound for r segments as good as this one
                least = min(least, math.log(r * (r + 1)) + r - expected - r * (excess + math.log(r)))
        return -math.expm1(-math.exp(least)) if scores else 1.0


def maximal_segments(places: list[int], weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (Ruzzo and Tompa, 1999) where every word
    outside `places` costs `GAP`; linear in the number of places."""
    stack: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum after
    total, last = 0.0, -1
    for place, weight in zip(places, weights):
        total -= GAP * (place - last - 1)
        first, before, total, last = place, total, total + weight, place
        while stack:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= before:
                k -= 1
            if k < 0 or stack[k][3] >= total:
                break
            first, before = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, place + 1, before, total))
    return [(first, end, after - before) for first, end, before, after in stack]


def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word with the word before it, once per document."""
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = LETTERS.findall(text.lower())
            pairs = list({*zip(words, ["", *words])})
            yield pd.DataFrame({"word": [w for w, _ in pairs], "before": [b for _, b in pairs], "toxic": toxic})


def count_beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean contexts of each word and stem, per batch."""
    for batch in batches:
        parts = batch.assign(part=batch["word"].map(beginnings)).explode("part")
        yield parts.groupby("part", as_index=False)[["bad", "clean"]].sum()


def learn(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from rows of doc_id, text and toxic (0 or 1)."""
    labelled = labelled.where("text IS NOT NULL AND toxic IN (0, 1)")
    share = sample / max(labelled.count(), 1)
    rows = materialize(
        labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
        .select("text", F.col("toxic").cast("int").alias("toxic")).repartition(16), "toxicity-sample")
    words = materialize(
        rows.mapInPandas(contexts, "word string, before string, toxic int").distinct()
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean")), "toxicity-words")
    total = words.agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean")).first()
    if not total.bad or not total.clean:
        return Model({})
    base = total.bad / (total.bad + total.clean)
    counts = materialize(
        words.mapInPandas(count_beginnings, "part string, bad long, clean long")
        .groupBy("part").agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean"))
        .withColumn("stem", F.substring(F.regexp_replace("part", r"\$$", ""), 1, STEMS[0])), "toxicity-counts")
    suspect = (F.col("bad") >= SUPPORT) & (F.col("bad") > 2 * base * (F.col("bad") + F.col("clean")))
    found = counts.join(counts.where(suspect).select("stem").distinct(), "stem", "left_semi")
    weights = posterior({r["part"]: (r["bad"], r["clean"]) for r in found.collect()}, base)
    return calibrated(Model(weights), rows.where("toxic = 0"))


def posterior(counts: dict[str, tuple[int, int]], base: float) -> dict[str, float]:
    """Cautious log-odds of each part against the share of toxic documents, `base`.

    The prior of a part is the estimate for its next shorter part."""
    share, weights, even = {}, {}, base / (1 - base)
    for part in sorted(counts, key=lambda p: (len(p.rstrip("$")), p.endswith("$"))):
        (bad, clean), backed = counts[part], sum(counts[part]) >= SUPPORT
        shorter = [b for b in beginnings(part.rstrip("$"))[:-1] if b != part]
        prior = next((share[b] for b in reversed(shorter) if b in share), base)
        bad, clean = bad + PRIOR * prior, clean + PRIOR * (1 - prior)
        weight = math.log(bad / clean / even) - CAUTION * math.sqrt(1 / (bad + 1) + 1 / (clean + 1))
        odds = even * math.exp(weight) if weight > 0 else bad / clean
        share[part] = odds / (1 + odds)
        if backed:  # else the shorter part's weight holds
            weights[part] = weight
    return weights


def calibrated(model: Model, clean: DataFrame) -> Model:
    """Fit the law of chance scores to clean documents."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.segments(t) for t in batch["text"]]
            yield pd.DataFrame({"words": [n for n, _ in found],
                                "best": [max((s for *_, s in segments), default=0.0) for _, segments in found]})

    seen = clean.select("text").mapInPandas(scan, "words long, best double").toPandas()
    # Log-odds scores thin out at a rate of 1 by construction; the scale is
    # the one under which the best segments are as frequent as the law says.
    expected = float((seen["words"] * np.exp(-model.rate * seen["best"])).sum())
    return Model(model.weights, model.rate, len(seen) / max(expected, 1.0))


def score(spark: SparkSession, text: Column, model: Model) -> Column:
    """A struct of `score` and `passages`, each with its first word, end and score."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<first: int, end: int, score: double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                words, segments = known.segments(text) if text else (0, [])
                p = known.chance(words, [s for *_, s in segments])
                rows.append((0.0 if not segments else 1 / (1 + p / SIGNIFICANCE * (1 / THRESHOLD - 1)), [
                    {"first": a, "end": b, "score": s} for a, b, s in segments
                    if known.chance(words, [s]) <= SIGNIFICANCE]))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return scan(text)


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents outside the held-out third."""
    labels = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    return learn(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    docs = documents(spark, folder)
    model = learn_from_labels(docs, table(spark, folder, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(spark, F.col("text"), model).alias("found"),
    ).select("doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
             "found.passages")
