"""The nearest-vector search in small pieces."""

from __future__ import annotations

import numpy as np

from tremor.llm import neighbours


def test_no_task_gets_all_queries_of_a_group(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK", 20)
    monkeypatch.setattr(neighbours, "_SLICE", 100)
    whole = neighbours._best

    def bounded(queries, group, width, k):
        assert queries.num_rows <= 60, "all queries of a group in one task"
        return whole(queries, group, width, k)

    monkeypatch.setattr(neighbours, "_best", bounded)
    values = np.random.default_rng(2).integers(-9, 9, (300, 4))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values.astype(float).tolist())], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.filter("vec_id < 200"), k=3, scale=1.0).collect()
    want = []
    for q in range(200):
        best = sorted((-int(values[q] @ v), i) for i, v in enumerate(values) if i != q)[:3]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_a_repeated_query_is_asked_once(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id long, embedding array<double>")
    asked = rows.filter("vec_id = 3")
    found = neighbours.nearest(rows, asked.unionByName(asked), k=5, scale=1.0).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found)] == [(1, 29), (2, 28), (3, 27), (4, 26), (5, 25)]
