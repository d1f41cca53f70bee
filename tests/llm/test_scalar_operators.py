"""Token counts, encoding, repetition: each text on its own, against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS, prose
from tillroll.llm import packing, repetition, text_encoding, token_counts
from tillroll.llm.corpus import tokenizer_path
from tillroll.llm.suffixes import SuffixArray
from tillroll.llm.words import split_words

tokenizers = pytest.importorskip("tokenizers")
TEXTS = [*ODD_TEXTS, *(prose(i, 300) for i in range(5)), prose(1, 30000)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_token_counts_equal_the_tokenizer_library(spark, odd_documents, odd_rows, no_documents):
    path = tokenizer_path("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    counter = token_counts.PairCounter(open(path, "rb").read())
    assert [counter.count(t or "") for t in TEXTS] == [count(t) for t in TEXTS]
    found = odd_documents.select("doc_id", token_counts.token_count(spark, F.col("text"), path)).collect()
    assert Counter(map(tuple, found)) == Counter((i, count(t)) for i, t in odd_rows)
    assert no_documents.select(token_counts.token_count(spark, F.col("text"), path)).count() == 0


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, odd_documents, odd_rows):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    codec = text_encoding.encoding(open(path, "rb").read())
    rows = (odd_documents.select("text", text_encoding.encode(spark, F.col("text"), path).alias("ids"))
            .withColumn("raw", text_encoding.decode(spark, F.col("ids"), path)).collect())
    assert len(rows) == len(odd_rows)
    for row in rows:
        assert bytes(row.raw) == (row.text or "").encode()
        assert np.frombuffer(row.ids, "<u4").tolist() == codec.encode_ordinary(row.text or "")


def test_blocks_of_long_texts_change_no_id():
    codec = text_encoding.encoding(open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb").read())
    text = prose(9, 40000) + "\n \n  x" * 9000
    assert len(text) > 3 * text_encoding.BLOCK_CHARS
    assert text_encoding.encode_text(codec, text).tolist() == codec.encode_ordinary(text)


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000", "\t \r\n"])
@pytest.mark.parametrize("around", [("", ""), ("a", ""), ("", "b c"), ("don't", "12 x")])
def test_long_white_space(blank, around):
    codec = text_encoding.encoding(open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb").read())
    memory = packing.TokenMemory(open(tokenizer_path("byte_bpe_50k.json"), "rb").read())
    short, long = (around[0] + blank * n + around[1] for n in (12_000, 2_000_000 // len(blank)))
    for text in (short, short + short):
        assert text_encoding.encode_text(codec, text).tolist() == codec.encode_ordinary(text)
        assert memory.encode(text) == text_encoding.encode_text(codec, text).tobytes()
    ids = text_encoding.encode_text(codec, long)
    assert codec.decode_bytes(ids.tolist()).decode() == long
    assert memory.encode(long) == ids.tobytes()


def test_words_of_a_batch():
    texts = [t for t in TEXTS if t is None or len(t) < 9000]
    found = []
    for words in split_words(pa.array(texts)):
        for i in range(len(words)):
            every = np.ones(words.first[i + 1] - words.first[i], bool)
            found.append((words.joined(i, every).decode(), words.hashes[words.first[i]:words.first[i + 1]].tolist()))
    assert [f for f, _ in found] == [" ".join(WORD.findall(t or "")) for t in texts]
    hashes = {}
    for text, row in found:
        for word, h in zip(text.split(" "), row):
            assert hashes.setdefault(word, h) == h
    assert len(set(hashes.values())) == len(hashes)
    assert list(split_words(pa.array([], pa.string()))) == []


def test_suffix_array_sorts_and_measures_common_prefixes():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 5):
        lengths = [40, 1, 7, 60]
        symbols = np.concatenate([rng.integers(0, letters, n) + 10 * i for i, n in enumerate(lengths)])
        ends = np.repeat(np.cumsum(lengths), lengths)
        suffix = [tuple(symbols[i:e]) for i, e in enumerate(ends)]
        array = SuffixArray(symbols, ends)
        assert [suffix[i] for i in array.order] == sorted(suffix)
        common = [0] + [len(os.path.commonprefix([suffix[a], suffix[b]])) for a, b in zip(array.order, array.order[1:])]
        assert array.common_prefixes().tolist() == common


def plain_repetition(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]

    def covered(size: int) -> int:
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        often = Counter(windows)
        return len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(size)})

    longest = next(size for size in range(len(words) + 1) if not covered(size + 1))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            covered(3), covered(repetition.LONG), longest)


def test_repetition_against_plain_counts(odd_documents, odd_rows, no_documents):
    found = repetition.judge(odd_documents.drop("kept"))
    assert found.count() == len(odd_rows) and repetition.judge(no_documents.drop("kept")).count() == 0
    texts = ["a b c d " * 5, "#a <b> a b\n#a <b> a b\n\n \n", prose(3, 120, 12), prose(3, 60) + " " + prose(3, 60), "Ä ß"]
    for words in split_words(pa.array(texts)):
        rows = list(zip(*(c.tolist() for c in repetition.measure(words))))
        assert rows == [plain_repetition(t) for t in texts]


def test_repetition_rejects_copied_passages_only(spark):
    once, twice = prose(1, 400), prose(2, 200) + " " + prose(2, 200)
    rows = spark.createDataFrame([(1, once), (2, twice), (3, "too short"), (4, "la li lu " * 50)], "doc_id long, text string")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in repetition.judge(rows).collect()}
    assert kept == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False)}


def test_digest_of_an_encoding_is_that_of_its_integers(spark, sf_small):
    rows = text_encoding.encoding_round_trip_job(spark, sf_small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
