"""Best inner products against a comparison of every query with every vector."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import nearest


def plainly(rows, k):
    """``rows`` of id and components; every fifth id asks."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in whole:
        if i % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i)[:k]
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scored)]
    return sorted(out)


def search(spark, rows, k):
    table = spark.createDataFrame([(*r, "x", 1.5) for r in rows], "vec_id long, vec array<float>, cell string, distance double")
    asking = table.withColumn("vec", nearest.whole_components("vec", 64)).withColumn("is_query", F.col("vec_id") % 5 == 0)
    return sorted(map(tuple, nearest.nearest(asking, k).collect()))


@pytest.mark.parametrize("block,pivots", [(8192, 128), (40, 9)])
def test_best_matches_equal_brute_force(spark, monkeypatch, block, pivots):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block)
    monkeypatch.setattr(nearest, "PIVOTS", pivots)
    pick = np.random.default_rng(5)
    # Tight groups far apart, so that most groups are of no use to each other, and many equal vectors.
    centres = pick.normal(size=(6, 8)) * 4
    points = [*(centres[k % 6] + pick.normal(size=8) * 0.02 for k in range(300)), *([centres[0]] * 150)]
    rows = [(k, [float(np.float32(x)) for x in p]) for k, p in enumerate(points)]
    rows += [(1000, None), (1005, []), (1010, [1.0, None]), (1015, [float("nan")]), (1020, [float("inf")]), (None, [1.0]), (1025, [0.5, -0.25])]
    assert search(spark, rows, 7) == plainly(rows, 7)


def test_few_or_no_vectors(spark):
    assert search(spark, [], 3) == [] and search(spark, [(5, [1.0])], 3) == [] and search(spark, [(5, None)], 3) == []
    assert search(spark, [(5, [1.0]), (6, [2.0]), (7, [0.5]), (7, [0.5])], 3) == [(5, 1, 6, 8192), (5, 2, 7, 2048), (5, 3, 7, 2048)]


def test_large_components_stay_exact():
    queries, data = np.array([[2.0 ** 30, 1.0]]), np.array([[2.0 ** 30, 1.0], [2.0 ** 30, 2.0]])
    found = nearest.best_matches(queries, np.array([9]), data, np.array([1, 2]), 1)
    assert [int(c[0]) for c in found] == [9, 2, 2 ** 60 + 2]


def test_floor_spares_far_cells():
    pivots = np.array([[10.0, 0.0], [-10.0, 0.0]])
    floors = nearest.score_floor(pivots, np.array([0.5, 0.5]), [np.array([0.0, 0.1, 0.1]), np.array([0.0, 0.1])], 2)
    assert floors[0] == pytest.approx(100 - 1 - 5 - 0.05)
