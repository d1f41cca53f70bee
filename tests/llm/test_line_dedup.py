"""Line dedup against a plain version, and its perfect hash."""

from __future__ import annotations

import string
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import line_dedup
from tillroll.llm.perfect_hash import PerfectHash

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line: str) -> str:
    return line.strip(BLANKS).translate(LOWER)


def plain(rows: list[tuple[int | None, str | None]]) -> Counter:
    """Each row's id and what is left of its text."""
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    drop = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    return Counter(
        (i, t if t is None or i is None else "\n".join(line for line in t.split("\n") if drop.get(key(line), i) == i))
        for i, t in rows)


def test_lines_of_three_documents_stay_in_the_last(spark, odd_documents, odd_rows, no_documents):
    shared = "This Line is in several documents"
    rows = odd_rows + [
        (200, f"{shared}\nown\n\n{shared}"), (201, f"\t{shared.upper()} \r\nb"), (202, shared), (202, f"second text\n{shared}"),
        (203, "in two documents only, which is too few"), (204, "in two documents only, which is too few"),
        (205, f"x\n{shared} "), (None, shared), (206, "short\nshort"), (207, "short"), (208, "short")]
    docs = spark.createDataFrame([(i, t, 0, "h") for i, t in rows], "doc_id long, text string, shard int, hash string")
    found = line_dedup.drop_repeated_lines(docs)
    assert Counter((r.doc_id, r.text) for r in found.collect()) == plain(rows)
    assert found.columns == [*docs.columns, "dropped_lines"]
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_popular_lines_are_looked_up_in_copies(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PER_TASK", 20)
    rows = [(i, f"a line that every document has\nown line number {i}, long enough\n{i % 5} shared by every fifth one") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(docs).select("doc_id", "text").collect()
    assert Counter(map(tuple, found)) == plain(rows)


def test_job_counts_lines(spark, odd_dir):
    rows = line_dedup.line_dedup_job(spark, odd_dir)
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    kept = plain([(r.doc_id, r.text or "") for r in texts])
    digest = spark.createDataFrame(list(kept.elements()), "doc_id long, text string").select("doc_id", F.sha2("text", 256))
    assert Counter(map(tuple, rows.select("doc_id", "kept_sha256").collect())) == Counter(map(tuple, digest.collect()))


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(3).integers(0, 2**63, 5000, np.uint64)
    table = PerfectHash.build(keys)
    assert sorted(table.slots(keys).tolist()) == list(range(5000))
    assert (PerfectHash.build(keys[:0]).slots(keys[:3]) == -1).all()
