"""Property tests: joins and exact positions against brute force on random rows built by the test."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from growthlens.functions.ordering import global_position, range_position, seeded_hash
from growthlens.operators import catalog as cat

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
T0 = datetime(2021, 3, 1)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3 * 86400)), min_size=1, max_size=25),
       st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3 * 86400)), min_size=1, max_size=25))
def test_interval_join_equals_brute_force(spark, left, right):
    l = [(i, p, T0 + timedelta(seconds=s)) for i, (p, s) in enumerate(left)]
    r = [(100 + j, p, T0 + timedelta(seconds=s)) for j, (p, s) in enumerate(right)]
    ldf = spark.createDataFrame(l, "artifact_id long, person_id long, captured_at timestamp_ntz")
    rdf = spark.createDataFrame(r, "measurement_id long, person_id long, measured_at timestamp_ntz")
    got = {(x.artifact_id, x.measurement_id) for x in
           cat.within_interval(ldf, rdf, "person_id", "captured_at", "measured_at").collect()}
    want = {(a, m) for a, pa, ta in l for m, pm, tm in r if pa == pm and abs((ta - tm).total_seconds()) <= 86400}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40)), min_size=1, max_size=20),
       st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40)), min_size=0, max_size=20))
def test_as_of_join_equals_brute_force(spark, depth, colour):
    d = [(i, s, t / 4) for i, (s, t) in enumerate(depth)]
    c = [(100 + j, s, t / 4) for j, (s, t) in enumerate(colour)]
    schema = "artifact_id long, scan_id long, device_seconds double"
    got = {x.depth_artifact_id: x.rgb_artifact_id for x in
           cat.nearest_in_time(spark.createDataFrame(d, schema), spark.createDataFrame(c, schema)).collect()}
    want = {}
    for i, s, t in d:
        cands = [(abs(ct - t), -ct, -cid, cid) for cid, cs, ct in c if cs == s]
        if cands:
            want[i] = min(cands)[3]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=60), st.integers(0, 5))
def test_positions_equal_ranks(spark, rows, seed):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g long, v long")
    hashed = global_position(df.withColumn("h", seeded_hash(seed, "id")), ["h", "id"], partition=["g"], bits=3,
                             total="n").toPandas()
    by_time = range_position(df, ["v", "id"], ["g"], buckets=4, total="n").toPandas()
    for frame, keys in ((hashed, ["h", "id"]), (by_time, ["v", "id"])):
        for _, grp in frame.groupby("g"):
            expected = grp.sort_values(keys)["id"].tolist()
            assert grp.sort_values("position")["id"].tolist() == expected
            assert sorted(grp["position"]) == list(range(len(grp))) and (grp["n"] == len(grp)).all()


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(1, 120), st.integers(1, 25), st.integers(0, 10_000), st.booleans())
def test_grid_knn_equals_brute_force(n, k, seed, rounded):
    import numpy as np

    from growthlens.operators.depth import knn_grid
    rng = np.random.default_rng(seed)
    pts = rng.random((n, 3)) * rng.choice([0.01, 1.0, 50.0], size=3)
    pts[: n // 3] *= 20                                  # a far, sparse cluster
    if rounded:
        pts = np.round(pts, 1)                           # exact ties and duplicate points
    idx, dist = knn_grid(pts, k)
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    want = np.lexsort((np.broadcast_to(np.arange(n), d.shape), d), axis=1)[:, :min(k, n)]
    assert (idx == want).all() and np.allclose(dist, np.take_along_axis(d, want, 1))


def test_pca_normals_of_a_plane():
    import numpy as np

    from growthlens.operators.depth import pca_normals
    g = np.stack(np.meshgrid(np.arange(10) * 0.02, np.arange(10) * 0.02), -1).reshape(-1, 2)
    pts = np.column_stack([g[:, 0], np.full(len(g), 0.5), g[:, 1]])     # a level plane y = 0.5
    n, c = pca_normals(pts, k=30, radius=0.1)
    assert (c >= 3).all() and np.allclose(np.abs(n[:, 1]), 1.0)
