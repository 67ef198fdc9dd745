"""What a task holds of its frames does not grow with their number."""

import numpy as np
import pyarrow as pa

from growthlens.operators import frames as fr
from growthlens.plans import depth


def _batch(n):
    return pa.RecordBatch.from_pydict({"name": [f"f{i}" for i in range(n)], "depth": [[float(i)] for i in range(n)]})


def test_points_of_a_frame_leave_in_bounded_batches():
    schema = pa.schema([("name", pa.string()), ("v", pa.float64())])
    mapper = fr.point_mapper(lambda row: {"v": np.full(150_000, row["depth"][0])} if row["depth"][0] else None, "name", schema, {"depth": np.float64})
    out = list(mapper(iter([_batch(3)])))
    assert max(b.num_rows for b in out) <= fr.POINTS_PER_OUTPUT_BATCH and sum(b.num_rows for b in out) == 300_000
    assert {(n, v) for b in out for n, v in zip(b["name"].to_pylist(), b["v"].to_pylist())} == {("f1", 1.0), ("f2", 2.0)}


def test_large_results_are_not_gathered():
    schema = pa.schema([("name", pa.string()), ("values", pa.list_(pa.float64()))])
    mapper = fr.frame_mapper(lambda row: [{"name": row["name"], "values": np.zeros(1 << 20)}], schema, {"depth": np.float64})
    assert [b["name"].to_pylist() for b in mapper(iter([_batch(3)]))] == [["f0"], ["f1"], ["f2"]]


def test_unused_confidence_is_not_handed_over(spark):
    df = spark.createDataFrame([(1, [1.0], [0.5])], "id long, depth array<double>, confidence array<double>")
    seen = lambda row: [{"given": ",".join(row)}]
    assert fr.map_frames(df, lambda row: [{"id": row["id"]} | seen(row)[0]], ("id",), [("given", "string")]).first().given == "id,depth"


def test_frames_are_unpacked_where_they_are_used(spark, mini):
    for job in (depth.export_frame_geometry, depth.smooth_depth, depth.surface_normals, depth.triangulate_frames, depth.augment_frames):
        plan = job(spark, mini)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("MapInArrow") == 1, "pixels must not move from one Python worker to another"


def test_lines_of_numbers():
    assert depth._lines("v %.5f %.2f", np.array([[1.0, -0.0], [np.nan, 2.345678]])) == "v 1.00000 -0.00\nv nan 2.35\n"
    assert depth._lines("f %d %d %d", np.zeros((0, 3), np.int64)) == ""
