"""A small catalog written by the tests, with odd rows: repeats, NULLs, odd spellings and corrupt files.

All values are made up for the tests.
"""

from __future__ import annotations

import io
import json
import os
import zipfile
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

# A tiny depth frame: width 6, height 4, depth in millimetres per pixel, scale 0.001.
FRAME_W, FRAME_H = 6, 4
POSE = (0.1, 0.2, -0.05, 0.97, 0.3, 1.1, -0.2)


def frame_depth_mm() -> np.ndarray:
    """Depth in mm as d[x, y]."""
    d = np.zeros((FRAME_W, FRAME_H), dtype=np.int64)
    for x in range(FRAME_W):
        for y in range(FRAME_H):
            d[x, y] = 1000 + 100 * x + 10 * y
    return d


def capture_bytes(w=FRAME_W, h=FRAME_H, depth_mm=None, pose=POSE, header=None, truncate_body=False) -> bytes:
    d = frame_depth_mm() if depth_mm is None else depth_mm
    body = bytearray(w * h * 3)
    for x in range(w):
        for y in range(h):
            off = ((h - y - 1) * w + x) * 3
            v = int(d[x, y])
            body[off], body[off + 1], body[off + 2] = v // 256, v % 256, 5
    if header is None:
        header = f"{w}x{h}_0.001_7" + ("" if pose is None else "_" + "_".join(str(v) for v in pose))
    data = header.encode() + b"\n" + bytes(body[: len(body) // 2] if truncate_body else body)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("data", data)
    return buf.getvalue()


def skeleton_text(n_joints=17, bad=False, nan=False) -> str:
    lines = ["# joint coordinates", "# connections"]
    for j in range(n_joints):
        x, y, z = 0.01 * j, 1.0 - 0.05 * j, -1.2
        if nan and j == 3:
            x = float("nan")
        lines.append(f"v {x} {y} {z}  # 0.9 {j}.5")
    if bad:
        lines[4] = "v 0.1 0.2 oops  # 0.9 1.0"
    lines += ["l 1 2", "l 2 3"]
    return "\n".join(lines) + "\n"


def pose_json(n=1, truncated=False, missing=False):
    joints = ["nose", "left_eye", "right_eye", "left_ear", "right_ear", "left_shoulder", "right_shoulder",
              "left_elbow", "right_elbow", "left_wrist", "right_wrist", "left_hip", "right_hip", "left_knee",
              "right_knee", "left_ankle", "right_ankle"]
    people = [{"bbox_coordinates": [[100.0, 200.0], [400.0, 900.0]], "bbox_confidence_score": 0.95,
               "key_points_coordinate": [{j: {"x": 10.0 * i, "y": 20.0 * i}} for i, j in enumerate(joints)],
               "key_points_prob": [{j: {"score": 0.05 if (p == 0 and j == "left_ankle") else 0.5 + 0.01 * i}}
                                   for i, j in enumerate(joints)],
               "body_pose_score": 0.8} for p in range(n)]
    doc = {"no_of_body_pose_detected": n, "time": 1.0}
    if not missing:
        doc["pose_result"] = people
    text = json.dumps(doc)
    return text[: len(text) // 2] if truncated else text


def ts(*a):
    return datetime(*a)


def write(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)

    def save(name, df, schema=None):
        pq.write_table(pa.Table.from_pandas(df, schema=schema, preserve_index=False),
                       os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us", allow_truncated_timestamps=True)

    save("persons", pd.DataFrame({
        "person_id": [1, 2, 3, 4], "qr_code": ["q-1", "q-2", "q-2", "q-4"],
        "sex": ["female", " male", None, "F"],
        "birth_date": [date(2019, 1, 1), date(2019, 6, 1), None, date(2020, 1, 1)],
        "created_at": [ts(2020, 1, 1)] * 4, "data_category": ["Train", "Test", None, None]}))
    save("scans", pd.DataFrame({
        "scan_id": [10, 11, 12, 13], "person_id": [1, 1, 2, 3], "scan_type": [100, 200, 101, 0],
        "scan_version": ["v1.0.0", "v0.8.1", "v0.9.1 ", None], "device_id": [11, 11, None, 12],
        "started_at": [ts(2021, 6, 1, 10), ts(2021, 6, 1, 11), ts(2021, 7, 1, 9), ts(2021, 7, 2, 9)]}),
        pa.schema([("scan_id", pa.int64()), ("person_id", pa.int64()), ("scan_type", pa.int32()),
                   ("scan_version", pa.string()), ("device_id", pa.int64()), ("started_at", pa.timestamp("us"))]))
    m = pd.DataFrame({
        "measurement_id": [100, 101, 101, 102, 103, 104, 105],
        "person_id": [1, 1, 1, 1, 2, 2, 2],
        "type": ["manual", "manual", "manual", "v1.0.0", "manual", "manual", "manual"],
        "measured_at": [ts(2021, 6, 1, 9), ts(2021, 6, 1, 12), ts(2021, 6, 1, 12), ts(2021, 6, 1, 10),
                        ts(2021, 7, 1, 8), ts(2021, 7, 3, 8), ts(2021, 7, 1, 8)],
        "age_days": [882, 882, 882, 882, 700, 702, None],
        "height": [80.0, 83.0, 83.0, 81.0, 95.0, 101.0, 94.0],
        "weight": [10.0, 10.5, 10.5, None, None, 14.0, 13.0],
        "muac": [13.0, None, None, None, 12.0, 12.2, None],
        "latitude": [None, 20.0, 20.0, 21.0, None, None, None],
        "longitude": [76.0, None, None, 77.0, None, None, None]})
    m["recorded_at"] = m["measured_at"] + timedelta(minutes=5)
    save("measurements", m, pa.schema([("measurement_id", pa.int64()), ("person_id", pa.int64()), ("type", pa.string()),
                                       ("measured_at", pa.timestamp("us")), ("age_days", pa.int32()),
                                       ("height", pa.float64()), ("weight", pa.float64()), ("muac", pa.float64()),
                                       ("latitude", pa.float64()), ("longitude", pa.float64()),
                                       ("recorded_at", pa.timestamp("us"))]))
    rows = []
    # Scan 10: 20 depth frames (orders 1..20) and colour frames near them on the device clock.
    for i in range(20):
        rows.append((1000 + i, 10, 1, "depth", i + 1, f"scans/q-1/100/depth_q-1_1622541600000_100_{i + 1:03d}.depth",
                     ts(2021, 6, 1, 10) + timedelta(seconds=i), 5.0 + i, ts(2021, 6, 1, 10, 30), 100, 204, None))
    for i in range(3):
        rows.append((2000 + i, 10, 1, "rgb", i + 1, f"scans/q-1/100/rgb_q-1_1622541600000_100_{i + 1:03d}.jpg",
                     ts(2021, 6, 1, 10) + timedelta(seconds=i), 5.05 + i, ts(2021, 6, 3, 10, 30), 100, 204, "good"))
    rows.append((2003, 10, 1, "image/jpeg", None, "scans/q-1/100/rgb_q-1_1622541600000_100_009.jpg",
                 ts(2021, 6, 1, 10), 6.5, ts(2021, 6, 1, 10, 30), 100, 204, None))
    rows.append((1000, 10, 1, "depth", 1, "scans/q-1/100/depth_q-1_1622541600000_100_001.depth",
                 ts(2021, 6, 1, 10), 5.0, ts(2021, 6, 1, 10, 30), 100, 204, None))  # upload retry
    rows.append((1100, 11, 1, "application/zip", 1, "scans/q-1/200/depth_q-1_1622545200000_200_001.depth",
                 ts(2021, 6, 1, 11), 1.0, ts(2021, 6, 1, 11, 5), 100, 204, None))
    rows.append((1200, 12, 2, "depth", 1, "scans/q-2/101/depth_q-2_1625130000000_101_001.depth",
                 ts(2021, 7, 1, 9), 1.0, ts(2021, 7, 1, 9, 5), 100, 204, None))
    rows.append((1300, 13, 3, "pcd", 1, "qrcode/q-3/measure/1625216400000/pc/pc_q-3_1625216400000_0_001.pcd",
                 ts(2021, 7, 2, 9), 1.0, ts(2021, 7, 2, 9, 5), 100, 404, None))
    save("artifacts", pd.DataFrame(rows, columns=["artifact_id", "scan_id", "person_id", "format", "order_number",
                                                  "file_path", "captured_at", "device_seconds", "uploaded_at",
                                                  "file_size", "status", "tag"]),
         pa.schema([("artifact_id", pa.int64()), ("scan_id", pa.int64()), ("person_id", pa.int64()),
                    ("format", pa.string()), ("order_number", pa.int32()), ("file_path", pa.string()),
                    ("captured_at", pa.timestamp("us")), ("device_seconds", pa.float64()),
                    ("uploaded_at", pa.timestamp("us")), ("file_size", pa.int64()), ("status", pa.int32()),
                    ("tag", pa.string())]))
    res = [
        (1, 1000, "height_depth_a", 80.4, None, 0.5), (2, 1001, "height_depth_a", 79.0, None, 0.5),
        (3, 1002, "height_depth_a", float("nan"), None, 0.5), (4, 1003, "height_depth_a", None, None, 0.5),
        (5, 1100, "height_depth_a", 120.0, None, 0.5), (6, 1200, "height_depth_a", 44.0, None, 0.5),
        (7, 1000, "height_depth_b", 81.0, None, 0.5), (8, 1000, "height_depth_c", 82.0, None, 0.5),
        (9, 1000, "weight_depth_a", 10.2, None, None), (10, 2000, "standing_laying_v2", 0.95, None, None),
        (11, 2000, "face_detect_v1", 1.0, None, 1.0), (12, 2000, "pose_hr_v1", None, pose_json(1), 1.0),
        (13, 2001, "pose_hr_v1", None, pose_json(1, truncated=True), 1.0),
        (14, 2002, "pose_hr_v1", None, pose_json(0), 1.0), (15, 2003, "pose_hr_v1", None, pose_json(1, missing=True), 1.0),
        (16, 2001, "standing_laying_v2", 0.5, None, None)]
    save("artifact_results", pd.DataFrame(res, columns=["result_id", "artifact_id", "model_id", "float_value",
                                                        "json_value", "confidence_value"]).assign(
        created_at=ts(2021, 6, 2)))
    caps = [("scans/q-1/100/depth_q-1_1622541600000_100_001.depth", capture_bytes()),
            ("scans/q-1/100/depth_q-1_1622541600000_100_002.depth", b""),
            ("scans/q-1/100/depth_q-1_1622541600000_100_003.depth", b"\x13\x37 not a zip file at all"),
            ("scans/q-1/100/depth_q-1_1622541600000_100_004.depth", capture_bytes(header="garbage")),
            ("scans/q-1/100/depth_q-1_1622541600000_100_005.depth", capture_bytes(truncate_body=True)),
            ("scans/q-1/200/depth_q-1_1622545200000_200_001.depth", capture_bytes(pose=None)),
            ("scans/q-2/101/depth_q-2_1625130000000_101_001.depth",
             capture_bytes(pose=(0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0)))]
    save("captures", pd.DataFrame({"file_path": [c[0] for c in caps], "modified_at": [ts(2021, 6, 2)] * len(caps),
                                   "length": [len(c[1]) for c in caps], "content": [c[1] for c in caps]}))
    sk = [("skeletons/10/2000.obj", skeleton_text()), ("skeletons/10/2000.obj", skeleton_text()),
          ("skeletons/10/2001.obj", skeleton_text(16)), ("skeletons/10/2002.obj", skeleton_text(bad=True)),
          ("skeletons/10/2003.obj", skeleton_text(nan=True))]
    save("skeletons", pd.DataFrame({"file_path": [s[0] for s in sk], "modified_at": [ts(2021, 6, 2)] * len(sk),
                                    "content": [s[1] for s in sk]}))
    cal = ("Color camera intrinsic:\n0.7 0.93 0.5 0.5\nDepth camera intrinsic:\n"
           "0.6786797 0.90489584 0.49585155 0.5035042\nDepth camera position:\n0 0 0\n")
    save("devices", pd.DataFrame({"device_id": [11, 12], "model": ["Test Phone", "unknown"],
                                  "manufacturer": ["Maker", None], "has_tof": [True, None],
                                  "depth_width": [240, None], "depth_height": [180, None],
                                  "fx": [0.6787, None], "fy": [0.9049, None], "cx": [0.4959, None],
                                  "cy": [0.5035, None], "calibration": [cal, None]}),
         pa.schema([("device_id", pa.int64()), ("model", pa.string()), ("manufacturer", pa.string()),
                    ("has_tof", pa.bool_()), ("depth_width", pa.int32()), ("depth_height", pa.int32()),
                    ("fx", pa.float64()), ("fy", pa.float64()), ("cx", pa.float64()), ("cy", pa.float64()),
                    ("calibration", pa.string())]))
    gs = []
    for sex in ("F", "M"):
        for key in range(0, 1857):
            gs.append(("wfa", sex, key, 0.1, 9.0 + key * 0.005, 0.11))
            gs.append(("lhfa", sex, key, 1.0, 70.0 + key * 0.015, 0.04))
        for key in range(450, 1101):
            gs.append(("wfl", sex, key, -0.35, key / 80.0, 0.09))
        for key in range(650, 1201):
            gs.append(("wfh", sex, key, -0.35, key / 78.0, 0.09))
    save("growth_standards", pd.DataFrame(gs, columns=["chart", "sex", "key", "l", "m", "s"]),
         pa.schema([("chart", pa.string()), ("sex", pa.string()), ("key", pa.int32()), ("l", pa.float64()),
                    ("m", pa.float64()), ("s", pa.float64())]))
    return folder
