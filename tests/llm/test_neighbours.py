"""Neighbours found by the forest against a full comparison."""

from __future__ import annotations

import numpy as np

from feedmill.llm.neighbours import nearest_neighbours


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16)) * 3
    data = (centres[rng.integers(0, 30, 1500)] + rng.standard_normal((1500, 16))).astype(np.float32)
    data[10:40] = data[0]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, []]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000 + 50 * i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(3)
    got = {}
    for r in nearest_neighbours(vectors, "vec_id % 50 = 0").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 50))
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(((data.astype(float) - data[q].astype(float)) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert all(abs(distance[v] - s) < 1e-12 for _, v, s in found)
        assert found == sorted(found, key=lambda x: (x[2], x[1]))
        hits += len(set(best) & {v for _, v, _ in found})
    assert hits / (10 * len(got)) >= 0.9
    assert [v for _, v, _ in sorted(got[0])] == list(range(10, 20))


def test_repeated_rows_take_no_places(spark):
    data = np.random.default_rng(2).standard_normal((60, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    schema = "vec_id bigint, embedding array<double>"
    once = spark.createDataFrame(rows, schema).coalesce(1)
    want = sorted(map(tuple, nearest_neighbours(once, "vec_id = 7").collect()))
    assert len(want) == 10
    for parts in (1, 3):
        repeated = spark.createDataFrame(rows * 3, schema).coalesce(1).repartition(parts)
        assert sorted(map(tuple, nearest_neighbours(repeated, "vec_id = 7").collect())) == want


def test_few_rows_and_none(spark):
    schema = "vec_id bigint, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0]), (2, None), (3, [1.0, 2.0])], schema)
    got = [tuple(r) for r in nearest_neighbours(few, "vec_id = 0").orderBy("rank").collect()]
    assert got == [(0, 1, 3, 0.0), (0, 2, 1, 1.0)]
    assert nearest_neighbours(few.limit(0), "vec_id = 0").collect() == []
