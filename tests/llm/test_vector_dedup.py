"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from tremor.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<double>, label string, v string, node long, links long"


def plain(rows, limit):
    """Links and smallest reachable id of every row, by comparing all pairs."""
    good = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    linked = {i: set() for i in range(len(rows))}
    scaled = {i: np.array(rows[i][1]) / np.abs(rows[i][1]).max() for i in good}
    unit = {i: v / np.linalg.norm(v) for i, v in scaled.items()}
    for i in good:
        linked[i] = {j for j in good if j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= limit}
    least = {i: rows[i][0] for i in range(len(rows))}
    while True:
        new = {i: min([least[i], *(least[j] for j in linked[i])]) for i in least}
        if new == least:
            return sorted((rows[i][0], len(linked[i]), least[i], least[i] == rows[i][0]) for i in least)
        least = new


def near(rng, centre, spread):
    return (centre + rng.standard_normal(len(centre)) * spread / math.sqrt(len(centre))).tolist()


def table(spark, rows):
    """Further columns have names that the search uses itself."""
    return spark.createDataFrame([(i, v, label, "x", 1, 2) for i, v, label in rows], SCHEMA)


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "_BLOCK", 40)  # long lists are cut into several blocks
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = [near(rng, centres[0], 0.1) for _ in range(300)]  # a dense group
    vectors += [near(rng, centres[i % 12], 0.25 + 0.02 * (i % 8)) for i in range(500)]
    vectors += [vectors[3]] * 60 + [(1000 * np.array(vectors[4])).tolist()]
    rows = [(i, v, "ab"[i % 7 == 0]) for i, v in enumerate(vectors)]
    found = vector_dedup.near_duplicates(table(spark, rows).repartition(5)).collect()
    assert sorted(map(tuple, found)) == plain(rows, 0.93)


def test_unusable_and_repeated_vectors(spark):
    one = [1.0, 0.0, 2.0]
    rows = [(1, None, "a"), (2, [], "a"), (3, [0.0] * 3, "a"), (4, [math.nan, 1.0, 1.0], "a"), (5, [None, 1.0, 1.0], "a")]
    rows += [(6, [math.inf, 1.0, 1.0], "a"), (7, one, None), (8, one, None), (9, one, "a"), (10, one, "b"), (12, one, "b")]
    rows += [(11, one, "a"), (11, one, "a"), (13, [1e200, 0.0, 2e200], "a")]
    found = vector_dedup.near_duplicates(table(spark, rows)).collect()
    assert sorted(map(tuple, found)) == plain(rows, 0.93)
    assert vector_dedup.near_duplicates(table(spark, [])).count() == 0


def test_most_links_at_the_limit_are_found():
    """Of pairs whose cosine is just above the limit, at least nine in ten share enough pivots."""
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a, other = unit(rng.standard_normal((3_000, 64))), rng.standard_normal((3_000, 64))
    other = unit(other - (other * a).sum(1, keepdims=True) * a)
    b = 0.931 * a + math.sqrt(1 - 0.931**2) * other
    for most in (32, 256):
        pivots = vector_dedup.Pivots.fit(unit(rng.standard_normal((5_000, 64))), 0.93, most)
        near_a, near_b = pivots.lists(a)[1], pivots.lists(b)[1]
        shared = np.array([len(set(x) & set(y)) for x, y in zip(near_a, near_b)])
        assert (shared >= vector_dedup._SHARED).mean() > 0.95
