"""Neighbour search against brute force."""

import numpy as np

from growthlens.llm.neighbours import nearest


def rows(n=1500, seed=1):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, 16))
    v = (centres[r.integers(0, 12, n)] + 0.6 * r.normal(size=(n, 16))).astype(np.float32)
    v[200:500] = v[200]
    return [(i, v[i].tolist()) for i in range(n)]


ODD = [(9000, None), (9001, [0.0] * 16), (9002, [None] + [1.0] * 15), (9003, [float("nan")] + [1.0] * 15), (9004, [float("inf")] + [1.0] * 15)]


def direct(data, asked, k):
    ids = np.array([i for i, _ in data])
    v = np.array([x for _, x in data], np.float64)
    norm = np.sqrt((v * v).sum(1))
    out = {}
    for i, x in asked:
        x = np.array(x, np.float64)
        s = (v * x).sum(1) / (norm * np.sqrt((x * x).sum()))
        s[ids == i] = -np.inf
        top = np.lexsort((ids, -s))[:k]
        out[i] = [(int(ids[t]), float(s[t])) for t in top]
    return out


def search(spark, data, k=5, **options):
    df = spark.createDataFrame([(i, v, 1) for i, v in data], "vec_id long, embedding array<float>, shard int").repartition(3)
    got = {}
    for r in nearest(df, df.filter("vec_id % 20 = 0"), k=k, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def test_factor_one_is_exact(spark):
    data = rows()
    expected = direct(data, [x for x in data if x[0] % 20 == 0], 5)
    got = search(spark, data + ODD, relax=1.0, shard_rows=400)
    assert {q: [i for i, _ in h] for q, h in got.items()} == {q: [i for i, _ in h] for q, h in expected.items()}
    assert all(abs(a[1] - b[1]) < 1e-12 for q in got for a, b in zip(got[q], expected[q]))


def test_recall_of_the_relaxed_search(spark):
    data = rows(6000, 2)
    expected = direct(data, [x for x in data if x[0] % 20 == 0], 5)
    got = search(spark, data)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in h}) for q, h in expected.items())
    assert hits >= 0.9 * 5 * len(expected)


def test_few_rows(spark):
    data = [(0, [1.0, 0.0]), (20, [1.0, 1.0]), (3, [2.0, 0.0]), (3, [2.0, 0.0])]
    assert {q: [i for i, _ in h] for q, h in search(spark, data).items()} == {0: [3, 20], 20: [0, 3]}
    assert search(spark, [(0, [1.0, 0.0])]) == {} and search(spark, []) == {}
