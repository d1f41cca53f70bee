"""Documents with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [
    None, "", " ", "\n", "\n\n \t", "a", "Ärger über Ölpreise", "x\x1cy\x85z w v", "don't  stop\r\n\r\nnow",
    "日本語のテキスト 日本語のテキスト", "🙂🙂 🙂", "𞤀𞤣𞤤𞤢𞤥 𐀀𐀁", "<|endoftext|> in text<|endoftext|>", "1234567 89\t\t10", "word " * 3000, "y" * 5000,
]


def prose(seed: int, words: int, vocabulary: int = 2000) -> str:
    """Random words made of syllables, with a few line ends."""
    rng = random.Random(seed)
    parts = ["ka", "lo", "mi", "ter", "an", "sel", "vo", "ri", "du", "pe", "ost", "un"]
    bag = ["".join(random.Random(i).choices(parts, k=1 + i % 4)) + str(i % 7) * (i % 11 == 0) for i in range(vocabulary)]
    return "".join(rng.choice(bag) + (".\n" if rng.random() < 0.05 else " ") for _ in range(words)).strip()


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Ids and texts: odd ones, repeated rows, a repeated id and a missing id."""
    rows = list(enumerate(ODD_TEXTS, 1))
    rows += [(100 + i, prose(i % 7, 200)) for i in range(20)]
    return rows + [rows[-1], rows[6], (101, prose(50, 80)), (None, prose(3, 200)), (None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The odd rows as a table with extra columns whose names operators also use."""
    return spark.createDataFrame(
        [(i, t, "x", 1, True) for i, t in odd_rows], "doc_id long, text string, hash string, start int, kept boolean")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
