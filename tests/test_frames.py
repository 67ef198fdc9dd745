"""Depth capture decoding and frame geometry on frames built by the test."""


import numpy as np
import pytest

from growthlens.operators import depth as dk
from growthlens.plans import depth as pd_
from growthlens.sources.captures import decode_capture
from tests.minicatalog import FRAME_H, FRAME_W, POSE, capture_bytes, frame_depth_mm

GOOD = "scans/q-1/100/depth_q-1_1622541600000_100_001.depth"


def test_decode_pixel_layout_and_edges():
    fields, reason = decode_capture(capture_bytes())
    assert reason is None
    w, h, scale, maxconf, pose, valid, depth, conf = fields
    assert (w, h, pose, valid) == (FRAME_W, FRAME_H, list(POSE), True)
    d = depth.reshape(w, h)
    expected = frame_depth_mm() * 0.001
    expected[0, :] = 0
    expected[:, 0] = 0
    assert np.allclose(d, expected)
    assert np.allclose(conf, 5 / 7)


@pytest.mark.parametrize("content,reason", [(b"", "empty"), (b"not a zip", "not_zip"),
                                            (capture_bytes(header="1x2x3"), "bad_header"),
                                            (capture_bytes(truncate_body=True), "short_body")])
def test_decode_rejects(content, reason):
    assert decode_capture(content) == (None, reason)


def test_ingest_accepts_and_rejects_every_file(spark, mini):
    frames = pd_.ingest_depth_captures(spark, mini)
    rejects = pd_.capture_rejects(spark, mini)
    got = {r.file_path: r.reason for r in rejects.collect()}
    assert frames.count() + len(got) == 7
    assert sorted(got.values()) == ["bad_header", "empty", "not_zip", "short_body"]
    row = frames.filter(frames.file_path == GOOD).first()
    # Intrinsics: the calibration's depth line times the frame size.
    assert row.fx == pytest.approx(0.6786797 * FRAME_W)
    assert row.cy == pytest.approx(0.5035042 * FRAME_H)


def test_attach_calibration_example(spark, tmp_path):
    from growthlens.sources.captures import depth_intrinsics
    df = spark.createDataFrame([(1, "Depth camera intrinsic:\n0.6786797 0.90489584 0.49585155 0.5035042\n",
                                 None, None, None, None)],
                               "device_id long, calibration string, fx double, fy double, cx double, cy double")
    r = depth_intrinsics(df).first()
    got = (r.nfx * 240, r.nfy * 180, r.ncx * 240, r.ncy * 180)
    assert got == pytest.approx((162.883128, 162.881251, 119.004372, 90.630756), abs=1e-6)


def test_smooth_example():
    d = np.ones((4, 4))
    d[1, 0] = 0
    s = dk.smooth(d)
    zeros = {(0, 0), (1, 0), (2, 0), (1, 1)}
    for x in range(4):
        for y in range(4):
            assert s[x, y] == (0.0 if (x, y) in zeros else 1.0)


def test_resample_intrinsics_example():
    kernel = pd_._resample_kernel(640, 360)
    row = {"file_path": "f", "width": 240, "height": 180, "fx": 162.883128, "fy": 162.881251, "cx": 119.004372,
           "cy": 90.630756, "depth": np.ones(240 * 180)}
    out = kernel(row)[0]
    assert (out["fx"], out["fy"], out["cx"], out["cy"]) == pytest.approx(
        (434.355008, 325.762502, 317.344992, 181.261512), abs=1e-6)
    assert np.allclose(out["depth"], 1.0)


def test_resample_blanks_depth_steps():
    d = np.ones((8, 6))
    d[4:, :] = 2.0
    r = dk.resample(d, 16, 12)
    assert (r == 0).any() and np.isclose(r[0, 0], 1.0) and np.isclose(r[-1, -1], 2.0)


def test_world_points_match_numpy(spark, mini):
    got = {(r.x, r.y): (r.wx, r.wy, r.wz) for r in pd_.world_points(spark, mini).filter(f"file_path = '{GOOD}'").collect()}
    d = frame_depth_mm() * 0.001
    d[0, :] = 0
    d[:, 0] = 0
    fx, fy, cx, cy = 0.6786797 * FRAME_W, 0.90489584 * FRAME_H, 0.49585155 * FRAME_W, 0.5035042 * FRAME_H
    p = dk.world_points(d, fx, fy, cx, cy, dk.pose_matrix(POSE))
    assert len(got) == int((d > 0).sum())
    for (x, y), v in got.items():
        assert v == pytest.approx(tuple(p[x, y]), rel=1e-9, abs=1e-12)


def test_world_points_are_a_rigid_motion():
    m = dk.pose_matrix((0.5, 0, 0, 0.8660254, 0, 1, 0))
    p = dk.world_points(np.ones((3, 3)), 100.0, 100.0, 1.0, 1.0, m)
    assert p[1, 1] == pytest.approx((0, -1.8660254, 0.5), abs=1e-6)
    v = dk.world_points(np.ones((3, 3)), 100.0, 100.0, 1.0, 1.0, np.eye(4))
    assert np.linalg.norm(p[0, 0] - p[2, 1]) == pytest.approx(np.linalg.norm(v[0, 0] - v[2, 1]))


def test_capture_conditions_of_a_built_scene():
    # a level floor 1.5 m below the camera, and a wall 3 m ahead
    w, h, f = 60, 80, 60.0
    slope = np.maximum((np.arange(h) - h / 2) / f, 1e-9)
    d = np.tile(np.minimum(3.0, 1.5 / slope), (w, 1))
    height, distance = dk.capture_conditions(d, f, f, w / 2, h / 2, (0, 0, 0, 1, 0.1, 0.2, 0.3))
    assert height == pytest.approx(1.5, abs=0.02)
    assert distance == pytest.approx(3.0, abs=0.15)


def test_orient_frames_turns(spark, mini):
    rows = {r.file_path: r for r in pd_.orient_frames(spark, mini).collect()}
    d = frame_depth_mm() * 0.001
    d[0, :] = 0
    d[:, 0] = 0
    w, h = FRAME_W, FRAME_H
    standing = rows[GOOD]                                   # clockwise: (x, y) -> (h - 1 - y, x)
    assert (standing.width, standing.height) == (h, w)
    new = np.asarray(standing.depth).reshape(h, w)
    lying = np.asarray(rows["scans/q-1/200/depth_q-1_1622545200000_200_001.depth"].depth).reshape(h, w)
    for x in range(w):
        for y in range(h):
            assert new[h - 1 - y, x] == pytest.approx(d[x, y])
            assert lying[y, w - 1 - x] == pytest.approx(d[x, y])   # anticlockwise: (x, y) -> (y, w - 1 - x)


def test_camera_geometry_matches_kernel(spark, mini):
    r = pd_.camera_geometry(spark, mini).filter(f"file_path = '{GOOD}'").first()
    pitch, heading = dk.camera_angles(POSE)
    assert r.pitch == pytest.approx(pitch) and r.heading == pytest.approx(heading)


def test_zero_position_is_audited(spark, mini):
    flags = {r.file_path: r for r in pd_.audit_depth_frames(spark, mini).collect()}
    zero = flags["scans/q-2/101/depth_q-2_1625130000000_101_001.depth"]
    assert zero.zero_position and zero.flagged and not zero.too_far
    assert flags[GOOD].max_depth == pytest.approx(1.53) and flags[GOOD].min_depth == 0.0


def test_components_split_on_depth_steps():
    d = np.ones((6, 4))
    d[3:, :] = 1.2
    roots = dk.components(d > 0, d)
    assert len(np.unique(roots)) == 2 and roots[0, 0] != roots[5, 3]


def test_height_of_a_synthetic_scene():
    """A box standing on a level floor seen by an unposed camera looking horizontally."""
    w, h = 120, 90
    fx = fy = 100.0
    cx, cy = w / 2, h / 2
    cam_height, dist = 1.0, 2.0
    d = np.zeros((w, h))
    for x in range(w):
        for y in range(h):
            ray_y = -(y - cy) / fy                       # camera-space y of a unit-depth ray (rigid form)
            if ray_y < 0:                                # below the horizon: the floor
                d[x, y] = min(cam_height / -ray_y, 6.0)
            else:
                d[x, y] = 6.0                            # a wall far away
    box = (slice(50, 70), slice(10, 60))
    d[box] = dist
    d[0, :] = 0
    d[:, 0] = 0
    info = dk.analyse_frame(d, fx, fy, cx, cy, None)
    assert info["floor"] is not None
    assert info["reject_reason"] in (None, "not_fully_visible")
    assert info["regions"], "the box is a region above the floor"


def test_mesh_and_point_documents(spark, mini):
    docs = {(r.file_path, r.kind): r for r in pd_.export_frame_geometry(spark, mini, meshes=True).collect()}
    mesh = docs[(GOOD, "mesh")]
    lines = mesh.document.splitlines()
    n_v = sum(1 for l in lines if l.startswith("v "))
    faces = [tuple(int(v) for v in l.split()[1:]) for l in lines if l.startswith("f ")]
    assert len(faces) == mesh.n_items and all(1 <= i <= n_v for f in faces for i in f)
    assert ("skeletons/10/2000.obj", "skeleton") in docs


def test_capture_files_from_a_folder_tree(spark, scratch):
    import os

    from growthlens.sources.captures import decode_captures, read_capture_files
    folder = os.path.join(scratch, "store", "scans", "q-9", "100")
    os.makedirs(folder)
    with open(os.path.join(folder, "depth_q-9_1_100_001.depth"), "wb") as fh:
        fh.write(capture_bytes())
    with open(os.path.join(folder, "depth_q-9_1_100_002.depth"), "wb") as fh:
        fh.write(b"PK\x03\x04 broken")                  # a corrupt upload, made up for the test
    files = read_capture_files(spark, os.path.join(scratch, "store"))
    got = {r.file_path: r.reject_reason for r in decode_captures(files).collect()}
    assert got == {"scans/q-9/100/depth_q-9_1_100_001.depth": None, "scans/q-9/100/depth_q-9_1_100_002.depth": "not_zip"}


def upright_scene():
    """A child of 40 pixels before a wall on a floor, as depth in metres; the camera is level."""
    w, h = 120, 90
    camera = (84.0, 81.0, 60.0, 45.0)
    x, y = np.meshgrid(np.arange(w), np.arange(h), indexing="ij")
    down = (y - camera[3]) / camera[1]
    d = np.where(down > 0.05, np.minimum(0.9 / np.maximum(down, 0.05), 4.0), 4.0)
    child = (np.abs(x - 60) < 6) & (y >= 40) & (y < 81)
    d[child] = 2.0
    d[0], d[:, 0] = 0, 0
    return d, child, camera, (0.0, 0.0, 0.0, 1.0, 0.0, 0.1, 0.0)


def test_faces_are_hidden_around_eyes_boxes_or_the_head():
    d, child, camera, pose = upright_scene()
    top, n = dk.anonymize(d, camera, pose)
    assert n > 0 and ((top != d) & ~child).sum() == 0 and (top != d)[60, 40] and not (top != d)[60, 70]
    eyes, m = dk.anonymize(d, camera, pose, eyes=[(57.0, 50.0, 63.0, 50.0)])
    p = dk.world_points(d, *camera, dk.pose_matrix(pose))
    expected = (np.abs(p - (p[57, 50] + p[63, 50]) / 2).sum(-1) < 0.15) & (d > 0)
    assert m == expected.sum() > 0 and np.array_equal(eyes[~expected], d[~expected])
    assert eyes[60, 50] == pytest.approx(d[50:71, 40:61].mean())
    outside, k = dk.anonymize(d, camera, pose, eyes=[(57.0, 500.0, 63.0, 50.0)])
    assert k == n and np.array_equal(outside, top)
    boxed, b = dk.anonymize(d, [None] * 4, None, boxes=[(-5, 10, 8, 3)])
    assert b == 7 * 8 and boxed[3, 0] == pytest.approx(d[:14, :11].mean())
    assert dk.anonymize(np.full((40, 30), 2.0), [None] * 4, None)[1] == 0


def test_frames_without_a_face_are_withheld(spark, mini, scratch):
    faces = spark.createDataFrame([(GOOD, [(0, 3, 2, 1)])], "file_path string, faces array<struct<top:int,right:int,bottom:int,left:int>>")
    got = pd_.anonymize_frames(spark, mini, faces).collect()
    assert [(r.file_path, r.n_hidden) for r in got] == [(GOOD, 4)]
    pd_.write_anonymous_frames(pd_.hidden_faces(spark, mini, faces), scratch + "/out")
    rejects = spark.read.parquet(scratch + "/out/rejects")
    assert rejects.count() == 2 and rejects.columns == ["file_path", "reason"] and spark.read.parquet(scratch + "/out/frames").count() == 1


def test_scans_without_a_height_say_why(spark, mini, sf):
    got = {r.scan_id: r for r in pd_.explain_missing_heights(spark, mini).collect()}
    assert (got[10].n_frames, got[10].last_reason, got[10].frames_by_reason["short_body"]) == (5, "short_body", 1)
    measured = {r.scan_id for r in pd_.geometric_scan_heights(spark, sf).collect()}
    missing = {r.scan_id for r in pd_.explain_missing_heights(spark, sf).collect()}
    scans = {r.scan_id for r in pd_.cp.all_frames(spark, sf, pixels=False).select("scan_id").distinct().collect()}
    assert not measured & missing and measured | missing == scans


def test_the_height_of_a_child_in_a_scene(spark):
    """The child's top pixel row is at y = 40: 0.1 m above the camera, which is 0.9 m above the floor."""
    d, _, camera, pose = upright_scene()
    out = dk.analyse_frame(d, *camera, pose)
    assert out["reject_reason"] is None and out["height_cm"] == pytest.approx((0.9 + 2 * 5 / 81) * 100, abs=3)


def test_joints_land_on_the_same_place_of_the_view():
    """A joint found at the child's head in the colour image lies on the child, near that height above the floor."""
    d, child, camera, pose = upright_scene()
    row = {"file_path": "f", "width": 120, "height": 90, "pose": pose, "depth": d.ravel(), "confidence": np.ones(d.size),
           **dict(zip(("fx", "fy", "cx", "cy"), camera)), "keys": ["7:0:0"], "kx": np.array([60 * 16.0]), "ky": np.array([42 * 12.0])}
    joint, = pd_._lift_kernel(*pd_.COLOUR_SIZE)(row)
    assert child[joint["px"], joint["py"]] and (joint["px"], joint["py"]) == (60, 42) and joint["result_id"] == 7
    assert joint["y"] == pytest.approx(0.9 + 2 * 3 / 81, abs=0.03)
