"""Vector links against all pairs."""

from __future__ import annotations

import numpy as np

from tillroll.llm import embedding_dedup


def plain(rows: list[tuple[int, list[float]]]) -> dict[int, tuple[int, int]]:
    """Links and component of each vector, by comparing all pairs."""
    unit = np.array([v for _, v in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = unit @ unit.T >= embedding_dedup.SIMILARITY
    label = np.array([i for i, _ in rows])
    while (lower := np.where(found, label, label.max()).min(axis=1)).tolist() != label.tolist():
        label = lower
    return {i: (int(n) - 1, int(c)) for (i, _), n, c in zip(rows, found.sum(axis=1), label)}


def groups(seed: int, count: int) -> list[tuple[int, list[float]]]:
    """Vectors around random centres, at distances about the limit."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((count // 8, 16))
    vectors = centres[rng.integers(0, len(centres), count)] + rng.standard_normal((count, 16)) * rng.uniform(0, 0.3, (count, 1))
    return [(i, np.float32(v).tolist()) for i, v in enumerate(vectors, 10)]


def result(rows) -> dict[int, tuple[int, int]]:
    found = rows.select("vec_id", "n_links", "component_id", "kept").collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)
    return {r.vec_id: (r.n_links, r.component_id) for r in found}


def test_nearly_all_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 40)
    rows = groups(1, 1500)
    expected = plain(rows)
    found = result(embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")))
    assert all(found[i][0] <= n for i, (n, _) in expected.items())
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in expected.values())


def test_dense_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 10)
    rng = np.random.default_rng(2)
    rows = [(i, np.float32(rng.standard_normal(8) * 0.05 + 1).tolist()) for i in range(200)]
    found = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert result(found) == plain(rows)


def test_vectors_of_every_length_are_linked(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 100)
    long = groups(3, 400)
    short = [(i + 1000, v[:8]) for i, v in groups(4, 240)]
    expected = plain(long) | plain(short)
    found = result(embedding_dedup.link_vectors(spark.createDataFrame(long + short, "vec_id long, embedding array<float>")))
    for part in (long, short):
        assert all(found[i][0] <= expected[i][0] for i, _ in part)
        assert sum(found[i][0] for i, _ in part) >= 0.99 * sum(expected[i][0] for i, _ in part) > 0


def test_odd_vectors(spark):
    good = [(5, [1.0, 0.0]), (3, [2.0, 0.0]), (4, [1.0, 0.0]), (4, [1.0, 0.0]), (9, [0.0, 1.0])]
    odd = [(20, None), (21, [0.0, 0.0]), (22, [1.0, None]), (23, [float("nan"), 1.0]), (24, [float("inf"), 1.0]),
           (25, [1.0]), (26, []), (None, [1.0, 0.0])]
    rows = spark.createDataFrame([(i, v, 7, "x") for i, v in good + odd], "vec_id long, embedding array<float>, first int, class string")
    found = embedding_dedup.link_vectors(rows)
    assert found.count() == len(good + odd)
    assert result(found) == {3: (2, 3), 4: (2, 3), 5: (2, 3), 9: (0, 9), None: (0, None), **{i: (0, i) for i in range(20, 27)}}
    assert embedding_dedup.link_vectors(rows.limit(0)).count() == 0
    assert result(embedding_dedup.link_vectors(rows.where("vec_id = 21"))) == {21: (0, 21)}
