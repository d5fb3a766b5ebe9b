"""Vector operators against brute force. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import hamming_search, pivot_index
from eventlake.llm.groups import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"
UNUSABLE = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    near = centres[rng.integers(0, 40, 300)] + rng.normal(scale=0.15, size=(300, 16))
    return np.concatenate([near, near[:20]]).astype(np.float32)


def _frame(spark, vectors):
    rows = [(i, v, i % 2) for i, v in enumerate([*vectors.tolist(), *UNUSABLE])] + [(999, vectors[0].tolist(), None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_search_finds_nearest(spark, vectors):
    got = hamming_search.nearest_neighbours(_frame(spark, vectors), F.col("vec_id") % 20 == 0, k=5, block_rows=100)
    exact = np.vstack([vectors, vectors[:1]]).astype(float)
    ids = np.array([*range(len(vectors)), 999])
    hits = 0
    rows = got.collect()
    for query in range(0, len(vectors), 20):
        products = (exact[query] * exact).sum(axis=1)
        products[query] = -np.inf
        best = ids[np.lexsort((ids, -products))[:5]]
        found = [r["vec_id"] for r in sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])]
        hits += len(set(best) & set(found))
        own = sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])
        place = {i: n for n, i in enumerate(ids)}
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in own], [products[place[r["vec_id"]]] for r in own], rtol=1e-12)
        assert own == sorted(own, key=lambda r: (-r["score"], r["vec_id"]))
    assert len(rows) == 5 * len(range(0, len(vectors), 20)) and hits >= 0.9 * len(rows)
    assert hamming_search.nearest_neighbours(_frame(spark, vectors).limit(0), F.lit(True), k=5).count() == 0


def test_search_gives_far_queries_their_neighbours_too(spark, vectors):
    away = -vectors.mean(axis=0) * 50
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*vectors.tolist(), away.tolist()])], SCHEMA)
    got = hamming_search.nearest_neighbours(rows, F.col("vec_id") == len(vectors), k=200, recall=0.1)
    assert got.count() == 200
    few = hamming_search.nearest_neighbours(rows.where("vec_id < 4"), F.lit(True), k=20)
    assert few.count() == 12


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_near_duplicates_match_all_pairs(spark, vectors, block_rows):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(unit), dtype=bool)
    rows = pivot_index.near_duplicates(_frame(spark, vectors), 0.93, pivots=16, block_rows=block_rows).collect()
    got = {r["vec_id"]: r["n_links"] for r in rows}
    assert len(rows) == len(vectors) + len(UNUSABLE) + 1
    assert [got[i] for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    reached = np.linalg.matrix_power(linked + np.eye(len(unit)), 64) > 0
    assert [r["component_id"] for r in sorted(rows, key=lambda r: r["vec_id"])[:len(unit)]] == reached.argmax(axis=1).tolist()
    assert all(r["kept"] and r["component_id"] == r["vec_id"] for r in rows if r["vec_id"] >= len(vectors))


def test_shared_pivots_are_counted_in_tiles(monkeypatch):
    monkeypatch.setattr(pivot_index, "TILE_PIVOTS", 7)
    monkeypatch.setattr(pivot_index, "TILE_PRODUCTS", 100)
    rng = np.random.default_rng(2)
    matrix, axes = rng.normal(size=(40, 6)), rng.normal(size=(30, 6))
    nearest = pivot_index.nearest_pivots(matrix, axes, 5)
    assert nearest.tolist() == np.argsort(-(matrix @ axes.T), axis=1)[:, :5].tolist()
    low = [{pivot for pivot in row if pivot < 20} for row in nearest.tolist()]
    assert pivot_index.shared_pivots(nearest, nearest < 20).tolist() == [[len(a & b) for b in low] for a in low]
    assert not pivot_index.shared_pivots(nearest, nearest < 0).any()


def test_components_of_paths_and_rings(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 7), (7, 6), (6, 5), (3, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {i: 10 for i in range(10, 61)} | {5: 5, 6: 5, 7: 5}
