"""Packing: every id once, in order, in full sequences; neighbours stay close."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.conftest import prose
from tillroll.llm import packing
from tillroll.llm.corpus import tokenizer_path
from tillroll.llm.hilbert import hilbert_keys

tokenizers = pytest.importorskip("tokenizers")


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_through_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert set(steps.tolist()) == {1}


def test_pieces_hold_every_id_once_without_padding(odd_documents, odd_rows, no_documents):
    path = tokenizer_path("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in odd_rows:
        expected.update((doc_id, *at) for at in enumerate([*library.encode(text or "", add_special_tokens=False).ids, 0]))
    rows = packing.pack(odd_documents, path).collect()
    sequences, found = defaultdict(list), Counter()
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        sequences[row.sequence_id].append((row.offset, ids))
        found.update((row.doc_id, row.start + k, i) for k, i in enumerate(ids))
    for parts in sequences.values():
        size = 0
        for offset, ids in sorted(parts):
            assert offset == size
            size += len(ids)
        assert size <= 1024 and size & (size - 1) == 0
    assert found == expected
    assert packing.pack(no_documents, path).count() == 0


def test_similar_documents_are_packed_together(spark):
    bags = [prose(s, 30).split() for s in (1, 2, 3)]
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(bags[i % 3], 200))) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(1)
    packed = packing.pack(docs, tokenizer_path("byte_bpe_50k.json")).orderBy("sequence_id", "offset").collect()
    topics = [row.doc_id % 3 for row in packed]
    assert np.mean([a == b for a, b in zip(topics, topics[1:])]) > 0.8
