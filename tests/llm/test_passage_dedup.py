"""Passage dedup against a plain search for every window."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np

from tests.llm.conftest import prose
from tillroll.llm import passage_dedup
from tillroll.llm.fm_index import PassageIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows: list[tuple[int | None, str | None]]) -> Counter:
    """Id, words, removed words and kept words of every row."""
    first, result = {}, Counter()
    for doc_id, text in sorted({r for r in rows if None not in r}):
        words = WORD.findall(text)
        for i in range(len(words) - 19):
            first.setdefault(tuple(words[i:i + 20]), (doc_id, i))
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = {i + k for i in range(len(words) - 19) for k in range(20)
                if doc_id is not None and first[tuple(words[i:i + 20])] < (doc_id, i)}
        result[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    return result


def found(docs) -> Counter:
    rows = passage_dedup.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text").collect()
    return Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in rows)


def shared_passages() -> list[tuple[int, str]]:
    """Documents with passages of 15 to 90 words in common, some twice in one text."""
    rows, parts = [], [prose(900 + i, 15 + 15 * (i % 6)) for i in range(12)]
    for i in range(80):
        inside = [parts[i % 12], prose(i, 50), parts[i * 7 % 12], prose(i + 300, 20), parts[i * 7 % 12] if i % 9 == 0 else ""]
        rows.append((500 - i * 3, "\n".join(inside)))
    return rows + [(5000 + i, rows[i][1]) for i in range(10)] + [(6000, "so so " * 200), (6001, "a b c " * 100)]


def test_repeated_windows_go_from_all_but_the_earliest_place(spark):
    rows = shared_passages()
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)


def test_popular_anchors_and_small_shards(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "PER_ANCHOR", 4)
    monkeypatch.setattr(passage_dedup, "PER_SHARD", 20)
    rows = shared_passages()
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)


def test_passages_are_found_in_one_pass(spark):
    docs = spark.createDataFrame([(1, "a", 0)], "doc_id long, text string, version int")
    passages = docs.mapInArrow(passage_dedup.find_passages, "anchor long, digest long, " + passage_dedup.PLACE)
    plan = passage_dedup.with_common_anchors(passages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_words_are_joined_by_one_space(spark, tmp_path):
    text = " \tone  two\nthree \x0b four\r\n five six\t\t"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = passage_dedup.document_passage_dedup_job(spark, str(tmp_path)).collect()
    assert row.kept_sha256 == hashlib.sha256(b"one two three four five six").hexdigest()


def test_odd_rows(spark, odd_documents, odd_rows, no_documents):
    rows = [r for r in odd_rows if r[0] != 101]  # two texts with one id are ordered by a hash
    result = passage_dedup.drop_repeated_passages(odd_documents)
    assert result.count() == len(odd_rows) and result.columns == [*odd_documents.columns, "n_words", "n_removed"]
    assert found(odd_documents.where("doc_id IS NULL OR doc_id != 101")) == plain(rows)
    assert passage_dedup.drop_repeated_passages(no_documents).count() == 0


def test_kept_text_keeps_its_layout(spark):
    passage = prose(1, 40).replace("\n", " ")
    rows = [(1, f"{passage}\nend"), (2, f"one\n\n two\n{passage}\nthree  four ")]
    kept = passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: rows[0][1], 2: "one\n\n two\nthree  four "}


def test_index_finds_the_first_place_of_every_window():
    rng = np.random.default_rng(4)
    first = np.concatenate([[0], np.cumsum(rng.integers(1, 30, 40))])
    symbols = rng.integers(1, 3, first[-1])
    windows = {}
    for a, b in zip(first, first[1:]):
        for i in range(a, b - 5):
            windows.setdefault(tuple(symbols[i:i + 6]), i)
    expected = [windows[tuple(symbols[i:i + 6])] if i + 6 <= e else -1 for i, e in enumerate(np.repeat(first[1:], np.diff(first)))]
    assert PassageIndex(symbols, first, 6).earliest_matches(symbols, first).tolist() == expected
