"""Top-k search against scores of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from cartwise.llm.vector_search import best_rows, top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def _by_hand(rows, k):
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, q in rows:
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i and len(v) == len(q))
            found += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(found)


def _search(spark, rows, k=20):
    table = spark.createDataFrame([(i, v, 0, "x", "y") for i, v in rows], SCHEMA)
    return sorted(map(tuple, top_matches(table, F.col("vec_id") % 20 == 0, k).collect()))


def _vectors(n, dim, seed=3):
    return np.random.default_rng(seed).normal(0, 0.2, (n, dim)).astype(np.float32).tolist()


def test_matches_all_pairs(spark):
    rows = list(enumerate(_vectors(400, 8)))
    same = [0.5] * 8
    rows += [(1000 + i, same) for i in range(150)] + [(2000, [float("nan")] * 8), (2020, [None] * 8), (2040, None), (None, same)]
    rows += [(3000 + i, v) for i, v in enumerate(_vectors(30, 3))] + [(4000, []), (4020, [])]
    rows += [(5000, [1e6] * 5), (5020, [-2e6] * 5), (5021, [3e6] * 5)]
    assert _search(spark, rows) == _by_hand(rows, 20)


def _best_by_hand(queries, rows, own, k):
    scores = np.where(own, -np.inf, queries @ rows.T)
    return [set(np.flatnonzero((s >= np.sort(s)[-k]) & (s > -np.inf))) for s in scores]


def test_lists_are_left_early_without_loss():
    skewed = np.floor(64 * np.random.default_rng(5).normal(0, 1, (1500, 32)) * 0.7 ** np.arange(32))
    queries, own = skewed[:80], np.arange(80)[:, None] == np.arange(1500)
    found = best_rows(queries, skewed, own, 20)
    assert all(want <= set(got) for want, got in zip(_best_by_hand(queries, skewed, own, 20), found.rows))
    assert found.read.mean() < 0.5 and (found.read < 1).mean() > 0.9
    assert max(map(len, found.rows)) <= 0.05 * 1500


def test_blocks_below_the_floor_are_not_read():
    rows = np.floor(64 * np.random.default_rng(6).normal(0, 0.2, (500, 8)))
    own = np.zeros((10, 500), dtype=bool)
    scores = rows[:10] @ rows.T
    unreachable = best_rows(rows[:10], rows, own, 5, np.full(10, np.abs(rows).max() ** 2 * 8 + 1))
    assert not unreachable.read.any() and not any(map(len, unreachable.rows))
    third = np.sort(scores, axis=1)[:, -3]
    some = best_rows(rows[:10], rows, own, 5, third)
    assert all(set(np.flatnonzero(s >= f)) <= set(got) for s, f, got in zip(scores, third, some.rows))


def test_blocks_of_several_tasks(spark):
    vectors = np.array(_vectors(9000, 6)) * 0.5 ** np.arange(6)
    rows = [(i if i % 900 == 0 else 20 * i + 1, v) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    assert _search(spark, rows, 3) == _by_hand(rows, 3)


def test_few_and_no_rows(spark):
    assert _search(spark, [(0, [1.0]), (20, [1.0])]) == [(0, 1, 20, 4096), (20, 1, 0, 4096)]
    assert _search(spark, []) == []
