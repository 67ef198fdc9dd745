"""Jobs over recorded scans, on frames and images built by the test, against direct versions."""

import io
import zipfile
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from growthlens.operators import images as im
from growthlens.sources import ply
from growthlens.sources.recordings import read_outline, write_image

W, H = 48, 36
CAMERA = (0.7, 0.9, 0.5, 0.5)
UPRIGHT = "0.0_0.0_0.0_1.0_0.0_0.1_0.0"


def depth_file(mm, pose=UPRIGHT):
    """A frame file of depths in millimetres ``[x, y]``."""
    w, h = mm.shape
    body = np.zeros((h, w, 3), np.uint8)
    body[..., 0], body[..., 1] = mm.T[::-1] // 256, mm.T[::-1] % 256
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("data", f"{w}x{h}_0.001_7{'_' + pose if pose else ''}\n".encode() + body.tobytes())
    return buffer.getvalue()


def scene(child_top_m=1.0, distance=2.0, camera_height=0.9):
    """A floor seen from above it, a wall and a child that stands at ``distance``: depth in mm and the child's pixels."""
    fx, fy, cx, cy = CAMERA[0] * W, CAMERA[1] * H, CAMERA[2] * W, CAMERA[3] * H
    x, y = np.meshgrid(np.arange(W), np.arange(H), indexing="ij")
    down = (y - cy) / fy
    d = np.where(down > 0.05, np.minimum(camera_height / np.maximum(down, 0.05), 4.0), 4.0)
    top, bottom = cy - (child_top_m - camera_height) / distance * fy, cy + camera_height / distance * fy
    child = (np.abs(x - cx) < 4) & (y >= top) & (y < bottom)
    return np.where(child, distance, d).__mul__(1000).round().astype(int), child


def runs(inside):
    flat = np.concatenate([[False], inside.ravel()])
    cuts = np.flatnonzero(np.diff(flat)) 
    return np.diff(np.concatenate([[0], cuts, [inside.size]])).tolist()


def image(seed=1):
    return np.random.default_rng(seed).integers(0, 256, (H, W, 3)).astype(np.uint8)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Scans 1 (good frames), 2 (only bad frames) and 3 (lying); all values are made up."""
    folder = str(tmp_path_factory.mktemp("recordings"))
    mm, child = scene()
    hidden = child.copy()
    hidden[20, 0] = True
    colour, face = write_image(image()), [(5, 30, 15, 20)]
    rows = [(1, 1, 1, depth_file(mm), colour, runs(child), face), (2, 1, 2, depth_file(mm), colour, runs(child), face * 2),
            (3, 1, 3, b"", colour, runs(child), face), (4, 1, 4, depth_file(mm), colour[:-9], None, None),
            (5, 2, 1, depth_file(mm), colour, runs(hidden), []), (6, 2, 2, depth_file(mm, None), None, runs(child), None),
            (7, 3, None, depth_file(mm), colour, [5, 5], [(-9, 500, 4, 40)]), (8, 9, 1, depth_file(mm), colour, runs(child), face)]
    face_type = "array<struct<top:int,right:int,bottom:int,left:int>>"
    save = lambda name, data, schema: spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    save("recordings", rows, f"frame_id long, scan_id long, order_number int, depth binary, colour binary, mask array<int>, faces {face_type}")
    day = datetime(2021, 6, 1, 10)
    save("scans", [(1, 1, 100, 11, day), (2, 1, 102, 11, day), (3, 1, 200, 11, day)],
         "scan_id long, person_id long, scan_type int, device_id long, started_at timestamp_ntz")
    save("devices", [(11, "none", *CAMERA)], "device_id long, calibration string, fx double, fy double, cx double, cy double")
    save("persons", [(1, "F", "Train")], "person_id long, sex string, data_category string")
    save("measurements", [(1, 1, "manual", day, 700, 99.0, 14.0, 15.0)],
         "measurement_id long, person_id long, type string, measured_at timestamp_ntz, age_days int, height double, weight double, muac double")
    camera = lambda name, values: f'<camera name="{name}"><camera_model><params>[ {values} ]</params></camera_model></camera>'
    rig = (camera("depth", "1; 1; 0; 0; 0; 0; 0") + camera("colour", f"{CAMERA[0] * W}; {CAMERA[1] * H}; {CAMERA[2] * W}; {CAMERA[3] * H}; 0; 0; 0"))
    save("rigs", [(11, f"<rig>{rig}<extrinsic_calibration><A_T_B>[ 1, 0, 0, 0; 0, 1, 0, 0; 0, 0, 1, 0 ]</A_T_B></extrinsic_calibration></rig>")],
         "device_id long, rig string")
    return folder


def test_blur_equals_a_direct_gaussian():
    pixels = image(2)
    for box in ((5, 30, 15, 20), (-4, 90, 3, 40), (7, 9, 8, 8), (50, 60, 55, 52), (0, W, H, 0)):
        top, right, bottom, left = box
        part = pixels[max(top, 0):max(bottom, 0), max(left, 0):max(right, 0)].astype(float)
        expected = pixels.copy()
        if part.size:
            weight = np.exp(-np.arange(-49, 50) ** 2 / 1800)
            weight /= weight.sum()
            for axis in (0, 1):
                padded = np.pad(part, [(49, 49) if a == axis else (0, 0) for a in range(3)], mode="reflect")
                part = sum(w * np.take(padded, range(i, i + part.shape[axis]), axis) for i, w in enumerate(weight))
            expected[max(top, 0):max(bottom, 0), max(left, 0):max(right, 0)] = np.rint(part)
        got = im.blur_boxes(pixels, [box])
        assert np.abs(got.astype(int) - expected).max() <= 1


PLY = "ply\nformat ascii 1.0\ncomment made up\nelement edge 1\nproperty int a\nelement vertex 2\nproperty {}\nend_header\n7\n{}\n{}\n"


def test_clouds_are_read_by_their_header(spark, scratch):
    good = PLY.format("float z\nproperty uchar red\nproperty float x\nproperty list uchar int near\nproperty double y\nproperty float c", "3 9 1 2 8 8 2 0.5", "6 7 4 0 5.5 1")
    files = {"good": good, "windows": good.replace("\n", "\r\n"), "empty": " \n", "missing": None, "not_ply": "plx" + good, "binary": good.replace("ascii", "binary_little_endian"),
             "flat": good.replace("float z", "float w"), "short": good.rsplit("\n", 2)[0], "odd": good.replace("5.5", "?"), "infinite": good.replace("5.5", "inf"), "cut": good[:90]}
    df = spark.createDataFrame(list(files.items()), "file_path string, content string")
    got = ply.cloud_points(df).orderBy("file_path", "point_index").collect()
    assert [tuple(r) for r in got] == [(f, i, *p) for f in ("good", "windows") for i, p in enumerate(
        [(1.0, 2.0, 3.0, None, None, None, 9, None, None, 0.5), (4.0, 5.5, 6.0, None, None, None, 7, None, None, 1.0)])]
    reasons = {r.file_path: r.reason for r in ply.cloud_rejects(df).collect()}
    assert reasons == {"empty": "empty", "missing": "empty", "not_ply": "not_ply", "binary": "not_ascii", "flat": "no_coordinates", "short": "short",
                       "odd": "bad_number", "infinite": "bad_number", "cut": "no_coordinates"}
    ply.write_cloud_files(df, scratch + "/out")
    assert spark.read.parquet(scratch + "/out/points").count() == 4 and spark.read.parquet(scratch + "/out/rejects").count() == 9


def test_cloud_files_arrive_as_a_stream(spark, scratch):
    text = ply.ply_document({"x": [1.0, 2.0], "y": [0.1, 0.2], "z": [3.0, 4.0], "red": [1, 2]})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(scratch + "/in")
    query = (ply.cloud_points(ply.read_clouds(spark, scratch + "/in", stream=True)).writeStream.format("parquet")
             .option("checkpointLocation", scratch + "/checkpoint").trigger(availableNow=True).start(scratch + "/out"))
    query.awaitTermination()
    assert sorted((r.x, r.y, r.z, r.red) for r in spark.read.parquet(scratch + "/out").collect()) == [(1.0, 0.1, 3.0, 1), (2.0, 0.2, 4.0, 2)]


def test_outlines():
    inside = np.array([[False, True, True], [True, False, False]])
    assert runs(inside) == [1, 3, 2] and np.array_equal(read_outline([1, 3, 2], 2, 3), inside)
    assert read_outline([0, 6], 2, 3).all()
    assert [read_outline(r, 2, 3) for r in (None, [1, 2], [7], [-1, 7], [None, 6], [])] == [None] * 6
