"""Vector operators on small made-up vectors, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from mesoframe.llm import embedding_duplicates, nearest
from mesoframe.operators.components import components

ROWS = "vec_id long, embedding array<float>, label int, node string"


def _vectors(count: int = 300) -> list[tuple]:
    """Clusters of near vectors, copies, and vectors that can't be compared."""
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    rows = []
    for i in range(count):
        vector = centres[i % 12] + rng.standard_normal(16) * 0.25 * (i % 3)
        rows.append((i, vector.astype(np.float32).tolist(), i % 2, "x"))
    bad = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    return rows + [(count + i, v, 0, None) for i, v in enumerate(bad)] + [(count + 9, rows[0][1], None, None)]


@pytest.mark.parametrize("block", [20, 3000])
def test_linked_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rows = _vectors()
    good = np.array([r[1] for r in rows[:300]])
    units = good / np.linalg.norm(good, axis=1)[:, None]
    linked = (units @ units.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    group = np.arange(300)
    for _ in range(300):
        least = np.where(linked, group, 1000).min(axis=1)
        if (least == group).all():
            break
        group = least
    found = embedding_duplicates.linked_vectors(spark.createDataFrame(rows, ROWS)).orderBy("vec_id").collect()
    assert [r["n_links"] for r in found] == (linked.sum(axis=1) - 1).tolist() + [0] * 7
    assert [r["component_id"] for r in found] == group.tolist() + [r[0] for r in rows[300:]]


def test_scaled_copies_are_linked(spark):
    rng = np.random.default_rng(3)
    directions = rng.standard_normal((3, 16))
    # Not powers of two, so that the directions differ by rounding as well.
    rows = [(i, (directions[i % 3] * (1 + i / 7)).tolist(), 0, "x") for i in range(60)]
    rows += [(60, [1.0, 0.0], 0, "x"), (61, [2.0, 0.0], 0, "x")]
    found = embedding_duplicates.linked_vectors(spark.createDataFrame(rows, ROWS)).orderBy("vec_id").collect()
    assert [r["n_links"] for r in found] == [19] * 60 + [1] * 2
    assert [r["component_id"] for r in found] == [i % 3 for i in range(60)] + [60] * 2


def test_nearest_vectors_by_recall(spark):
    frame = spark.createDataFrame(_vectors(), ROWS)
    found = nearest.nearest(frame, frame.filter("vec_id % 20 = 0"), k=20).toPandas()
    good = np.array([r[1] for r in _vectors()[:300]] + [_vectors()[-1][1]], float)
    ids = np.array([*range(300), 309])
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = good @ good[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        hits += len({*ids[order]} & {*rows["vec_id"]})
        assert rows.sort_values("rank")["score"].is_monotonic_decreasing and len(rows) == 20
    assert hits / len(found) >= 0.9


def test_empty_tables(spark):
    empty = spark.createDataFrame([], ROWS)
    assert embedding_duplicates.linked_vectors(empty).collect() == []
    assert nearest.nearest(empty, empty).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}
