"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tillroll.llm import near_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def plain(rows: list[tuple[int | None, str | None]]) -> Counter:
    """Id, set size and component of every row."""
    sets = {(i, t): shingles(t) for i, t in rows if i is not None}
    component = {i: i for i, _ in sets}
    changed = True
    pairs = [(a, b) for (a, _), s in sets.items() for (b, _), z in sets.items() if s and z and 100 * len(s & z) >= 75 * len(s | z)]
    while changed:
        changed = False
        for a, b in pairs:
            if component[a] > component[b]:
                component[a], changed = component[b], True
    return Counter((i, len(shingles(t)), component.get(i)) for i, t in rows)


def found(docs) -> Counter:
    rows = near_dedup.group_near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows)


def edited(text: str, changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def copies() -> list[tuple[int, str]]:
    """Groups of copies with more and more edits, some behind a shared passage."""
    passage, rows = prose(77, 60), []
    for group in range(12):
        text = prose(1000 + group, (8, 60, 300)[group % 3])
        for copy in range(12):
            body = edited(text, copy * len(text.split()) // 150, group * 100 + copy)
            rows.append((1000 - len(rows), body if group % 4 else f"{passage} {body}"))
    return rows + [(2000 + i, f"{passage} {prose(5000 + i, 90)}") for i in range(60)]


def test_no_link_is_lost_or_made_up(spark):
    rows = copies()
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_MEMBERS", 10)
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 2000)
    rows = copies()
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)


def test_blocks_of_short_texts_have_few_members(spark, monkeypatch):
    compare = near_dedup.similar

    def limited(table):
        assert table.num_rows <= 60
        return compare(table)

    monkeypatch.setattr(near_dedup, "LIST_MEMBERS", 30)
    monkeypatch.setattr(near_dedup, "similar", limited)
    words = prose(5, 60).split()
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(300)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)


def test_near_copies_of_one_text_are_hardly_copied(spark, monkeypatch):
    compare, shown = near_dedup.similar, spark.sparkContext.accumulator(0)

    def counted(table):
        shown.add(table.num_rows)
        return compare(table)

    monkeypatch.setattr(near_dedup, "LIST_MEMBERS", 10)
    monkeypatch.setattr(near_dedup, "similar", counted)
    words = prose(5, 60).split()
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(200)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)
    assert shown.value <= 200 + 40  # each text once, and the first one in each task


def test_short_texts_from_one_template_are_no_candidates(spark):
    # Messages made up for this test.
    rows = [(i, f"your order has been sent today by a{i} b{i} c{i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = docs.select(F.col("doc_id").alias("first"), near_dedup.sketch("text").alias("s")).select("first", "s.*")
    assert near_dedup.candidate_links(classes).count() == 0
    assert found(docs) == plain(rows)


def test_odd_rows(spark, odd_documents, odd_rows, no_documents):
    assert found(odd_documents) == plain(odd_rows)
    assert near_dedup.group_near_duplicates(no_documents).count() == 0
