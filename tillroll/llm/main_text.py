"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks. A bidirectional LSTM reads for each the
hashed names of the elements around it and its hashed words, and tells from
the whole page whether the block belongs to the article. Menus, headers,
footers, sidebars, notices, adverts, forms and reader comments do not.

The labeller learns from a bounded sample of pages that mark their article
themselves (`article` or `main`). Each is also shown in layouts made up of the
same blocks and other common containers, so that it works where nothing is
marked. Without any such page nothing is learnt and all blocks are kept.

Null and empty pages have an empty text; repeated pages are read one by one.
A page's blocks need about half a kilobyte each in memory.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import table
from tillroll.llm.html_blocks import Block, page_blocks
from tillroll.llm.words import split_words

#: Pages to learn from at most, and their length at most.
SAMPLE_PAGES, SAMPLE_CHARS = 240, 100_000
PATH, WORDS, MEASURES = 256, 128, 4
INPUTS, HIDDEN = PATH + WORDS + MEASURES, 16
EPOCHS, GROUP, RATE = 10, 24, 0.02
#: Made-up layouts that each sampled page is also shown in.
LAYOUTS = 3
#: Blocks labelled at once, longer pages aside.
BLOCKS = 20_000

#: Containers of articles, as tag and class words.
ARTICLES = ("article", "main", "div content", "div post body", "div entry content", "section story", "div article text",
            "td main", "div page")
#: Containers of everything else, by where they usually stand.
BEFORE = ("nav", "header", "div header", "div masthead", "ul menu", "div nav", "div navigation", "div breadcrumbs",
          "div cookie notice", "div consent banner", "div alert", "div ad", "div advert", "form search")
AFTER = ("aside", "div sidebar", "div related", "div widget", "div ad", "div ads sponsored", "div promo", "form", "div newsletter",
         "div login", "div subscribe", "section comments", "div comments", "ol comment list", "div replies", "div comment",
         "footer", "div footer", "div copyright", "div share")
UNWANTED = {"nav", "aside", "footer", "form"} | {
    word for names in (*BEFORE, *AFTER) for word in names.split()[1:]} - {"header", "list"}


def labelled(page: str) -> list[tuple[Block, bool]]:
    """The blocks of a page and whether its own markup makes them the article."""
    blocks = page_blocks(page)
    marked = "article" if any("article" in b.around for b in blocks) else "main"
    return [(b, marked in b.around and not b.around & UNWANTED) for b in blocks]


def layout(blocks: list[tuple[Block, bool]], others: list[Block], rng: random.Random) -> list[tuple[Block, bool]]:
    """The blocks of a page in other containers, with texts of `others` around them."""
    def inside(names: str, block: Block, *more: str) -> Block:
        kinds = [block.tag] * 6 if block.tag in ("p", "h1", "h2", "h3") else ["p", "div"]
        own = rng.choice([*kinds, "ul li", "ol li", "blockquote"]).split()
        around = frozenset(["html", "body", *own, *names.split(), *" ".join(more).split()])
        return Block(block.text, around, own[-1], block.linked)

    def aside(names: str, *more: str) -> list[tuple[Block, bool]]:
        short = [b for b, main in blocks if not main] or others
        chosen = rng.choices(short if rng.random() < 0.5 else others, k=rng.randint(1, 5))
        return [(inside(names, b, *more), False) for b in chosen]

    wrapper = rng.choice(["", "div wrapper", "div container", "table tr td"])
    article = rng.choice(ARTICLES)
    found = [part for names in rng.sample(BEFORE, rng.randint(0, 3)) for part in aside(names, wrapper)]
    for block, main in blocks:
        if main:
            found.append((inside(article, block, wrapper), True))
            if rng.random() < 0.1:
                found += aside(rng.choice(AFTER), article, wrapper)
    return found + [part for names in rng.sample(AFTER, rng.randint(0, 4))
                    for part in aside(names, wrapper, article if rng.random() < 0.2 else "")]


@lru_cache(100_000)
def place(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH


def inputs(blocks: list[Block]) -> np.ndarray:
    """One row per block: names around it, its words, and a few measures."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(rows, blocks):
        row[[place(name) for name in block.around]] = 1
        row[place(f"<{block.tag}")] = 1
        row[-MEASURES:] = np.log1p(len(block.text)) / 5, block.linked, block.text[-1] in ".!?", 1
    start = 0
    for words in split_words(pa.array([b.text for b in blocks], pa.string()), lower=True):
        cells = words.text_of_word() * WORDS + (words.hashes % np.uint64(WORDS)).astype(np.int64)
        counts = np.bincount(cells, minlength=len(words) * WORDS).reshape(-1, WORDS)
        length = np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
        rows[start:start + len(words), PATH:PATH + WORDS] = counts / length
        start += len(words)
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction: gates from projected inputs (step, page, 4 x HIDDEN)."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def run(self, gates: np.ndarray, inside: np.ndarray, keep: bool = False) -> np.ndarray:
        """Hidden states; `inside` is 0 where a page has no block."""
        steps, pages, _ = gates.shape
        state, cell = np.zeros((2, pages, HIDDEN), np.float32)
        states, self.tape = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps):
            z = gates[t] + state @ self.weights
            take, hold, show = np.split(sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
            new, old, before = np.tanh(z[:, 3 * HIDDEN:]), cell, state
            cell = (hold * old + take * new) * inside[t][:, None]
            state = states[t] = show * np.tanh(cell)
            if keep:
                self.tape.append((take, hold, show, new, old, cell, before, inside[t][:, None]))
        return states

    def back(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gates and of the weights, from those of the states."""
        gates, weights = np.zeros((*errors.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(self.weights)
        state, cell = np.zeros((2, *errors.shape[1:]), np.float32)
        for t in reversed(range(len(errors))):
            take, hold, show, new, old, now, before, inside = self.tape[t]
            state, squashed = state + errors[t], np.tanh(now)
            cell = (cell + state * show * (1 - squashed ** 2)) * inside
            gates[t] = np.concatenate([cell * new * take * (1 - take), cell * old * hold * (1 - hold),
                                       state * squashed * show * (1 - show), cell * take * (1 - new ** 2)], axis=1)
            weights += before.T @ gates[t]
            state, cell = gates[t] @ self.weights.T, cell * hold
        return gates, weights


class Labeller:
    """The chance of every block of a page to belong to the article."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        rng = np.random.default_rng(5)
        # Names never seen in training keep their zero weights and say nothing.
        self.weights = weights or {
            "inputs": np.zeros((INPUTS, 8 * HIDDEN), np.float32),
            "there": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32),
            "back": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32),
            "out": rng.normal(0, 0.3, (2 * HIDDEN, 1)).astype(np.float32)}

    def states(self, gates: np.ndarray, inside: np.ndarray, keep: bool = False) -> np.ndarray:
        self.ways = Lstm(self.weights["there"]), Lstm(self.weights["back"])
        there = self.ways[0].run(gates[..., :4 * HIDDEN], inside, keep)
        back = self.ways[1].run(gates[::-1, :, 4 * HIDDEN:], inside[::-1], keep)[::-1]
        return np.concatenate([there, back], axis=2)

    def learn(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fit to pages given as inputs and labels of their blocks."""
        order, step = np.random.default_rng(6), 0
        moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in self.weights.items()}
        for _ in range(EPOCHS):
            for chosen in np.array_split(order.permutation(len(pages)), max(len(pages) // GROUP, 1)):
                step += 1
                slopes = self.slopes([pages[i] for i in chosen])
                for name, slope in slopes.items():
                    first, second = moments[name]
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope ** 2 - second)
                    self.weights[name] -= RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)

    def slopes(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
        """Gradients of the mean error over the blocks of some pages."""
        steps = max(len(labels) for _, labels in pages)
        rows, truth, inside = (np.zeros((steps, len(pages), n), np.float32) for n in (INPUTS, 1, 1))
        for i, (given, labels) in enumerate(pages):
            rows[:len(labels), i], truth[:len(labels), i, 0], inside[:len(labels), i] = given, labels, 1
        states = self.states(rows @ self.weights["inputs"], inside[..., 0], keep=True)
        errors = (sigmoid(states @ self.weights["out"]) - truth) * inside / inside.sum()
        wrong = errors @ self.weights["out"].T
        there, weights_there = self.ways[0].back(wrong[..., :HIDDEN])
        back, weights_back = self.ways[1].back(wrong[::-1, :, HIDDEN:])
        gates = np.concatenate([there, back[::-1]], axis=2).reshape(-1, 8 * HIDDEN)
        return {"inputs": rows.reshape(-1, INPUTS).T @ gates, "there": weights_there, "back": weights_back,
                "out": states.reshape(-1, 2 * HIDDEN).T @ errors.reshape(-1, 1)}

    def chances(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page the chances of its blocks; pages of like length are cheapest."""
        lengths = [len(blocks) for blocks in pages]
        every = [b for blocks in pages for b in blocks]
        gates = np.concatenate([np.zeros((0, 8 * HIDDEN), np.float32), *(
            inputs(every[i:i + BLOCKS]) @ self.weights["inputs"] for i in range(0, len(every), BLOCKS))])
        padded = np.zeros((max(lengths), len(pages), 8 * HIDDEN), np.float32)
        inside, first = np.zeros(padded.shape[:2], np.float32), 0
        for i, length in enumerate(lengths):
            padded[:length, i], inside[:length, i] = gates[first:first + length], 1
            first += length
        found = sigmoid(self.states(padded, inside) @ self.weights["out"])[..., 0]
        return [found[:length, i] for i, length in enumerate(lengths)]


def learn_labeller(pages: DataFrame, most: int = SAMPLE_PAGES) -> Labeller | None:
    """A labeller fitted to at most `most` pages that mark their article, which
    a hash of their text picks from all of them; None if there are none."""
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b") & (F.length("html") <= SAMPLE_CHARS))
    picks = [r[0] for r in marked.select(F.xxhash64("html").alias("pick")).distinct().orderBy("pick").limit(most).collect()]
    # One task fits the model: the sample is small, and workers keep numpy to one core.
    chosen = marked.where(F.xxhash64("html").isin(picks)).select("html").distinct().repartition(1)
    found = {r.name: np.frombuffer(r.weights, np.float32) for r in chosen.mapInPandas(fitted, "name string, weights binary").collect()}
    shapes = {name: weights.shape for name, weights in Labeller().weights.items()}
    return Labeller({name: found[name].reshape(shape) for name, shape in shapes.items()}) if found else None


def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The weights learnt from all pages given, if any marks its article."""
    sample = [labelled(page) for page in sorted(page for batch in batches for page in batch["html"])]
    sample = [page for page in sample if any(main for _, main in page)]
    if sample:
        rng = random.Random(8)
        texts = [block for page in sample for block, _ in page]
        shown = sample + [layout(page, texts, rng) for page in sample for _ in range(LAYOUTS)]
        labeller = Labeller()
        labeller.learn([(inputs([b for b, _ in page]), np.array([main for _, main in page])) for page in shown])
        yield pd.DataFrame([(name, w.tobytes()) for name, w in labeller.weights.items()], columns=["name", "weights"])


def groups(pages: list[list[Block]]) -> Iterator[list[int]]:
    """The numbers of pages to label together: of like length, and not too many blocks."""
    group: list[int] = []
    for i in sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i])):
        if group and len(pages[i]) * (len(group) + 1) > BLOCKS:
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def main_text(spark: SparkSession, page: Column, labeller: Labeller | None) -> Column:
    """The blocks of each page's article, joined by empty lines."""
    weights = spark.sparkContext.broadcast(labeller and labeller.weights)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = weights.value and Labeller(weights.value)
        for batch in batches:
            texts: list[str] = []
            for start in range(0, len(batch), 500):
                pages = [page_blocks(page) for page in batch.iloc[start:start + 500]]
                kept = [np.ones(len(blocks), bool) for blocks in pages]
                for group in groups(pages) if model else ():
                    for i, chances in zip(group, model.chances([pages[i] for i in group])):
                        kept[i] = chances > 0.5
                texts += ["\n\n".join(b.text for b, main in zip(*page) if main) for page in zip(pages, kept)]
            yield pd.Series(texts, dtype=object)

    return extract(page)


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text(spark, F.col("html"), learn_labeller(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
