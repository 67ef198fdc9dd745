"""What the writers of jobs leave on disk reads back as what the jobs return."""

import pytest
from growthlens.plans import catalog, depth


def test_frames_and_rejects_make_up_all_files(spark, mini, scratch):
    depth.write_frames(depth.ingest_depth_captures(spark, mini), depth.capture_rejects(spark, mini), f"{scratch}/out")
    frames, rejects = (spark.read.parquet(f"{scratch}/out/{name}") for name in ("frames", "rejects"))
    files = {r.file_path for r in spark.read.parquet(f"{mini}/captures.parquet").select("file_path").collect()}
    paths = [r.file_path for df in (frames, rejects) for r in df.select("file_path").collect()]
    assert len(paths) == len(files) and set(paths) == files
    assert all(len(r.depth) == r.width * r.height for r in frames.collect())


def test_geometry_is_written_as_text(spark, mini, scratch):
    docs = depth.export_frame_geometry(spark, mini, meshes=True).cache()
    depth.write_geometry(docs, f"{scratch}/out")
    for kind in ("points", "mesh", "skeleton"):
        lines = [r.value for r in spark.read.text(f"{scratch}/out/kind={kind}").collect()]
        assert len(lines) == sum(len(r.document.split("\n")) for r in docs.filter(docs.kind == kind).collect()) > 0
        assert kind == "mesh" or any(x.startswith("v ") for x in lines)     # the test's frames are too small for triangles


def test_pairs_by_order_are_written(spark, mini, scratch):
    alone = catalog.write_order_pairs(spark, mini, f"{scratch}/out")
    pairs = spark.read.parquet(f"{scratch}/out/pairs")
    frames = catalog.t.depth_artifacts(spark, mini).count()
    assert 0 < pairs.count() == frames - alone < frames
    assert spark.read.parquet(f"{scratch}/out/rejects").count() == 0
