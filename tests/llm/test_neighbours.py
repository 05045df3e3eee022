"""Nearest neighbours against brute force. All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from kontor.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, node string, score string, rank int"


def brute_force(rows, nearest):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = [float(sum(x * y for x, y in zip(vectors[i], v, strict=True))) for v in vectors]
        best = sorted((-s, int(j)) for s, j, k in zip(scores, ids, range(len(ids)), strict=True) if k != i)
        out[int(ids[i])] = [(j, -s) for s, j in best[:nearest]]
    return out


def found(spark, rows):
    table = spark.createDataFrame([(*r, 1, "x", "x", 1) for r in rows], SCHEMA)
    out = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_small_tables_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(120, 6)).round(1)
    vectors[30:90] = vectors[0]
    vectors[100] *= 50
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (520, [0.0] * 6), (540, [float("nan")] * 6), (560, [None] * 6), (580, []), (None, rows[0][1]), (600, [float("inf")] * 6)]
    got, want = found(spark, rows + odd), brute_force(rows, 20)
    assert {q: [j for j, _ in near] for q, near in got.items()} == {q: [j for j, _ in near] for q, near in want.items()}
    assert all(np.allclose([s for _, s in got[q]], [s for _, s in near], rtol=1e-12) for q, near in want.items())


def test_few_vectors_and_shorter_ones(spark):
    assert found(spark, [(0, [1.0, 2.0]), (1, [3.0]), (2, [0.0, 1.0])]) == {0: [(1, 3.0), (2, 2.0)]}
    assert found(spark, [(0, [1.0, 2.0])]) == {} and found(spark, []) == {}


def test_the_graph_leads_to_nearly_all_neighbours(spark, monkeypatch):
    # smaller first groups make the descent do the work
    monkeypatch.setattr(neighbours, "START_NODES", 300)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 24))[rng.integers(0, 40, 5_000)] + rng.normal(size=(5_000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    got = found(spark, list(enumerate(vectors.tolist())))
    scores = vectors[::20] @ vectors.T
    scores[np.arange(250), np.arange(0, 5_000, 20)] = -1
    want = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len({j for j, _ in got[20 * i]} & set(near.tolist())) / 20 for i, near in enumerate(want)]) > 0.95
