"""Blocks of web pages and the labeller that finds the article among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tillroll.llm import main_text
from tillroll.llm.html_blocks import page_blocks

# All pages here are made up for these tests.
UNMARKED = """<html><head><title>Gazette</title></head><body><div class="topMenu"><a href=x>Home</a> <a href=y>News</a></div>
<div class="cookie-banner">We use cookies. Accept?</div><div class="post-content"><h1>The quarry reopens</h1>
<p>After ten years the quarry reopened, said the mayor &amp; her&#32;staff.<p>It will <b>employ</b> forty<br>people.
<ul><li>Stone from granite<li>Sand of two kinds</ul><p>Trucks may pass only by day.</div>
<div id="comments"><p>Great news, my uncle worked there for years.</p><p>Too loud for me.</p></div>
<form><p>Subscribe to our letter</p></form><div class="footer">&copy; 2020 Gazette</div>"""


def texts(page: str | None) -> list[str]:
    return [b.text for b in page_blocks(page)]


def test_blocks():
    assert texts(None) == texts("") == texts(" \n<p> <br>&#32;") == []
    assert texts("plain\n text < 3 & more") == ["plain text < 3 & more"]
    assert texts("a<script>var x = '<p>b</p>';</script> c<!-- d<p>e --><style>p{}</style>f") == ["a cf"]
    assert texts("<p>one<p>two<div>three</p>four</div>five") == ["one", "two", "three", "four", "five"]
    assert texts("""<div title="a > b" class='x'>in</div><br/>out<script>never closed""") == ["in", "out"]
    assert texts("&lt;p&gt; &amp;amp; caf&eacute; &#x1F642;") == ["<p> &amp; café 🙂"]
    (menu, row, last) = page_blocks("<ul class='mainMenu top-bar'><li><a>Home</a> x<li role=note>b</ul>c")
    assert menu.around == {"ul", "li", "main", "menu", "top", "bar"} and menu.tag == "li" and 0.6 < menu.linked < 0.7
    assert row.around == {"ul", "li", "main", "menu", "top", "bar", "note"} and last.around == frozenset()
    assert len(texts("<div>" * 50_000 + "deep" + "<p>x" * 50_000)) == 50_001


def test_slopes_are_those_of_the_error():
    rng = np.random.default_rng(1)
    pages = [(rng.normal(size=(n, main_text.INPUTS)).astype(np.float32), rng.integers(0, 2, n)) for n in (3, 5, 1)]
    labeller = main_text.Labeller()
    labeller.weights["inputs"] += rng.normal(0, 0.05, labeller.weights["inputs"].shape).astype(np.float32)
    labeller.weights = {name: w.astype(np.float64) for name, w in labeller.weights.items()}

    def error() -> float:
        total = 0
        for rows, labels in pages:
            states = labeller.states((rows @ labeller.weights["inputs"])[:, None], np.ones((len(labels), 1)))
            chance = main_text.sigmoid(states @ labeller.weights["out"])[:, 0, 0]
            total -= np.log(np.where(labels, chance, 1 - chance)).sum()
        return total / 9

    slopes = labeller.slopes(pages)
    for name, weights in labeller.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[place] += 1e-2
        above = error()
        weights[place] -= 2e-2
        assert (above - error()) / 2e-2 == pytest.approx(slopes[name][place], rel=0.03)
        weights[place] += 1e-2


def page(i: int) -> tuple[int, str, str]:
    paragraphs = [" ".join(prose(i * 20 + k, 5 + k * 7).split()) for k in range(3 + i % 5)]
    body = "<p>".join(paragraphs)
    return i, "\n\n".join([f"Title {i}", *paragraphs]), (
        f"<nav><ul><li><a href=a>{prose(i, 1)}</a><li><a href=b>{prose(i + 1, 1)}</a></ul></nav><div class=ad>{prose(i + 2, 9)}</div>"
        f"<article><h1>Title {i}</h1><p>{body}</article><footer>&copy; {prose(i, 4)}</footer>")


def test_articles_of_unseen_pages(spark):
    pages = spark.createDataFrame([page(i) for i in range(160)], "page_id long, wanted string, html string")
    labeller = main_text.learn_labeller(pages.where("page_id < 80"))
    found = pages.where("page_id >= 80").withColumn("text", main_text.main_text(spark, F.col("html"), labeller))
    assert found.where("text = wanted").count() == 80
    blocks = page_blocks(UNMARKED)
    kept = [b.text for b, chance in zip(blocks, labeller.chances([blocks])[0]) if chance > 0.5]
    assert kept == [b.text for b in blocks[2:8]] and kept[0] == "The quarry reopens"
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "<<<"), (3, "<<<"), (4, page(90)[2] * 40)], "page_id long, html string")
    texts = {r.page_id: r.text for r in odd.select("page_id", main_text.main_text(spark, F.col("html"), labeller).alias("text")).collect()}
    assert texts[1] == texts[2] == "" and texts[4].count("Title 90") == 40


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "<div>a<p>b"), (2, None)], "page_id long, html string")
    assert main_text.learn_labeller(pages) is None and main_text.learn_labeller(pages.limit(0)) is None
    assert [r[0] for r in pages.select(main_text.main_text(spark, F.col("html"), None)).collect()] == ["a\n\nb", ""]
