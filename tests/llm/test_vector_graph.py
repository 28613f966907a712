"""Neighbours found in the graphs against all distances."""

from __future__ import annotations

import numpy as np

from moodflow.llm.vector_graph import build_graphs, search


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)] * 3 + rng.normal(size=(3000, 24))).astype(np.float32)
    points[100:400] = points[100]  # many rows with one vector
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in search(build_graphs(vectors, shard_rows=800), vectors.where("vec_id % 50 = 0"), query_rows=25).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 50):
        far = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        hits += len({i for i, _ in got[q]} & set(best.tolist()))
        assert all(abs(far[i] - s) < 1e-9 for i, s in got[q]) and got[q] == sorted(got[q], key=lambda x: (x[1], x[0]))
    assert hits >= 0.95 * 600


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (2, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search(build_graphs(vectors), vectors).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    assert search(build_graphs(vectors.limit(0)), vectors).collect() == []
