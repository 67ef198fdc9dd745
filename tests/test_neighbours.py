"""Exact neighbour search against brute force."""

import numpy as np
import pytest

from growthlens.operators.neighbours import nearest_others


@pytest.mark.parametrize("n,pivots,part", [(700, 20, 30), (300, 1, 1000), (4, 8, 10), (1, 4, 10), (0, 4, 10)])
def test_neighbours_equal_brute_force(spark, n, pivots, part):
    """Made-up points: clusters, a third of all points equal, ties."""
    r = np.random.default_rng(n)
    x = np.round(r.normal(0, 1, (n, 3)) + r.integers(0, 3, (n, 1)) * 5, 1)
    x[:n // 3] = 1.5
    ids = r.permutation(n * 3)[:n]
    points = spark.createDataFrame([(int(i), p.tolist()) for i, p in zip(ids, x)], "id long, features array<double>").repartition(4)
    got = {}
    for row in nearest_others(points, points.filter("id % 2 = 0"), k=5, pivots=pivots, part=part).orderBy("id", "rank").collect():
        got.setdefault(row.id, []).append((row.other, row.distance))
    expected = {}
    for i, p in zip(ids, x):
        if i % 2 == 0 and n > 1:
            d = np.sqrt(((x - p) ** 2).sum(1))
            expected[i] = [(ids[j], d[j]) for j in np.lexsort((ids, d)) if ids[j] != i][:5]
    assert set(got) == set(expected)
    for i, rows in got.items():
        assert [o for o, _ in rows] == [o for o, _ in expected[i]] and np.allclose([d for _, d in rows], [d for _, d in expected[i]])
