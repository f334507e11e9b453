"""Vector operators against all pairs, on small made-up vectors with copies and unusable ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstar.llm import embedding_dedup, neighbours


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(120, 16))
    points = np.concatenate([points, points[:30] + rng.normal(scale=0.08, size=(30, 16)), points[:10], 2 * points[:5]])
    unusable = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    return list(enumerate([*points.tolist(), *unusable]))


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def cosines(rows):
    points = np.array([v for _, v in rows[:-5]])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points @ points.T


def test_near_duplicates_equal_all_pairs(vectors, rows):
    linked = cosines(rows) >= 0.95
    label = np.arange(len(linked))
    while (smaller := np.array([label[row].min() for row in linked])).tolist() != label.tolist():
        label = smaller
    want = {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(linked))} | {i: (0, i) for i, _ in rows[-5:]}
    got = embedding_dedup.near_duplicate_vectors(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_codes_stand_for_vectors_as_far_off_as_stored():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(3000, 20))
    coder = embedding_dedup.Quantizer(rows[:7], [part[:16] for part in np.array_split(rows, 8, axis=1)])
    cells, codes, errors = coder.encode(rows)
    for cell in range(7):
        off = rows[cells == cell] - coder.decode(cell, codes[cells == cell])
        assert np.linalg.norm(off, axis=1) == pytest.approx(errors[cells == cell])
    # The cells that a vector visits hold every later one within reach of it.
    apart = np.sqrt(embedding_dedup.squared_distances(rows, rows))
    for row, visits in enumerate(coder.cells_within(rows, cells, 3.0)):
        assert {*cells[(apart[row] <= 3.0) & (cells >= cells[row])]} <= {*visits}


def test_neighbours_equal_all_pairs(vectors, rows):
    near = np.round(cosines(rows), 12)
    got = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 10 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = {i: [int(j) for j in np.lexsort((np.arange(len(near)), -near[i])) if j != i][:5] for i in range(0, len(near), 10)}
    assert got.keys() == want.keys()
    assert np.mean([len({*got[i]} & {*want[i]}) / 5 for i in want]) >= 0.9


def test_neighbours_from_many_shards_and_tasks(spark, vectors, monkeypatch):
    want = neighbours.nearest(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(neighbours, "SHARD", 20)
    monkeypatch.setattr(neighbours, "BLOCK", 5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = neighbours.nearest(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r[:3] for r in got] == [r[:3] for r in want]


def test_neighbours_among_vectors_with_much_in_common_are_all_found(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=64) + rng.normal(scale=0.001, size=(6000, 64))
    got = {}
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    for r in neighbours.nearest(rows, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assert got == {i: [j for j in np.argsort(-(points @ points[i]))[:6].tolist() if j != i] for i in range(0, 6000, 50)}


@pytest.mark.parametrize("size", [20, 80, 200])
def test_neighbours_in_clusters_are_found(size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(6000 // size, 32))
    points = np.repeat(centres, size, axis=0) + rng.normal(scale=0.1, size=(len(centres) * size, 32))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)[rng.permutation(len(points))]
    graph = neighbours.Graph(points)
    found = [len({*graph.search(points[i], 6)} & {*np.argsort(-(points @ points[i]))[:6].tolist()}) for i in range(0, len(points), 10)]
    assert np.mean(found) / 6 >= 0.9 and min(found) > 0


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicate_vectors(empty).count() == 0
    assert neighbours.nearest(empty, F.lit(True)).count() == 0
