"""Depth-frame jobs: decoding, calibration, audits, geometry, height and frame transforms.

Frames stay packed as one row per frame; NumPy kernels run inside
``mapInArrow`` on the executors, and only per-frame results (scalars, small
arrays) leave a task.  Simple array transforms stay native Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import height_reject_reason
from growthlens.operators import depth as dk
from growthlens.operators import evaluation as ev
from growthlens.operators.frames import frame_mapper, map_in_arrow
from growthlens.session import written
from growthlens.sources import captures as cp
from growthlens.sources import tables as t

COLOUR_SIZE = (1920, 1080)      # the images that found joints refer to
KERNEL_INPUT = ("file_path", "width", "height", "fx", "fy", "cx", "cy", "pose", "depth")


def ingest_depth_captures(spark: SparkSession, root: str) -> DataFrame:
    """The frame table: one row per decodable capture with intrinsics in pixels and its pose."""
    return cp.accepted_frames(spark, root).select(*cp.FRAME_COLUMNS)


def capture_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Capture files that do not decode, with the reason."""
    return cp.capture_rejects(spark, root)


def write_frames(frames: DataFrame, rejects: DataFrame, path: str) -> None:
    """Write the frame table and its rejects; accepted plus rejected equals the input files."""
    frames.write.mode("errorifexists").parquet(f"{path}/frames")
    rejects.write.mode("errorifexists").parquet(f"{path}/rejects")


def attach_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Every capture file with its device's depth intrinsics scaled to pixels of the decoded size."""
    f = cp.all_frames(spark, root, pixels=False)
    return f.select("file_path", "device_id", "width", "height", "fx", "fy", "cx", "cy")


def audit_depth_frames(spark: SparkSession, root: str) -> DataFrame:
    """Flags for far or negative depth, wrong or legacy shape and zero device position."""
    f = cp.accepted_frames(spark, root)
    a = f.select("file_path", "width", "height", F.array_max("depth").alias("max_depth"),
                 F.array_min("depth").alias("min_depth"),
                 (F.size("depth") != F.col("width") * F.col("height")).alias("wrong_shape"),
                 (~F.col("pose_valid")).alias("zero_position"))
    a = a.select("file_path", "width", "height", "max_depth", "min_depth",
                 (F.col("max_depth") >= 10).alias("too_far"), (F.col("min_depth") < 0).alias("negative"),
                 "wrong_shape", "zero_position",
                 ((F.col("width") == 180) & (F.col("height") == 135)).alias("legacy_shape"))
    return a.withColumn("flagged", F.col("too_far") | F.col("negative") | F.col("wrong_shape")
                        | F.col("zero_position") | F.col("legacy_shape"))


POSE_TERMS = ("__qx", "__qy", "__qz", "__qw", "__px", "__py", "__pz")


def with_pose_terms(df: DataFrame, pose: str = "pose") -> DataFrame:
    """Add the normalised quaternion and position of ``pose`` as columns (NULL without a pose).

    Later expressions refer to these columns instead of repeating the
    normalisation, which keeps generated code small.
    """
    p = F.col(pose)
    n = F.sqrt(F.get(p, 0) * F.get(p, 0) + F.get(p, 1) * F.get(p, 1) + F.get(p, 2) * F.get(p, 2)
               + F.get(p, 3) * F.get(p, 3))
    df = df.withColumn("__qn", F.when(n > 0, n).otherwise(F.lit(1.0)))
    return df.select("*", *[(F.get(p, i) / F.col("__qn")).alias(POSE_TERMS[i]) for i in range(4)],
                     *[F.get(p, i).alias(POSE_TERMS[i]) for i in range(4, 7)]).drop("__qn")


def _pose_terms(_pose: Column = None):
    return tuple(F.col(c) for c in POSE_TERMS)


def pose_angles(pose: Column = None) -> tuple[Column, Column]:
    """Pitch and heading (degrees) of the posed camera, as native expressions over :func:`with_pose_terms`.

    With c and f the transforms of the origin and of the unit z point:
    pitch = asin(c.y - f.y), heading = atan2(c.x - f.x, c.z - f.z) - 90.
    The origin maps to (0, 0, 0) and f = (R20 / s, R21 / s, R22) with s = |1 - pz|.
    """
    qx, qy, qz, qw, px, py, pz = _pose_terms()
    r20 = 2 * (qx * qz - qy * qw)
    r21 = 2 * (qy * qz + qx * qw)
    r22 = 1 - 2 * (qx * qx + qy * qy)
    s = F.abs(F.lit(1.0) - pz)
    s = F.when(s == 0, F.lit(1.0)).otherwise(s)
    fx_, fy_, fz_ = r20 / s, r21 / s, r22
    arg = -fy_
    pitch = F.when(arg.between(-1.0, 1.0), F.degrees(F.asin(arg)))
    heading = F.degrees(F.atan2(-fx_, -fz_)) - 90.0
    return pitch, heading


def _posed_headers(spark: SparkSession, root: str) -> DataFrame:
    frames = cp.accepted_frames(spark, root, pixels=False)
    return frames.filter(F.col("pose").isNotNull() & F.col("pose_valid"))


def camera_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Pitch and heading in degrees of every posed frame with a valid position."""
    f = with_pose_terms(_posed_headers(spark, root))
    pitch, heading = pose_angles()
    return f.select("file_path", pitch.alias("pitch"), heading.alias("heading"))


def camera_motion(spark: SparkSession, root: str) -> DataFrame:
    """Per scan: last and total camera movement and turn between consecutive posed frames."""
    f = with_pose_terms(_posed_headers(spark, root))
    arts = t.artifacts(spark, root).select("artifact_id", "order_number")
    _, heading = pose_angles()
    f = f.join(arts, "artifact_id").select("scan_id", "artifact_id", "order_number", heading.alias("heading"),
                                            F.get("pose", 4).alias("px"), F.get("pose", 5).alias("py"),
                                            F.get("pose", 6).alias("pz"))
    w = Window.partitionBy("scan_id").orderBy(F.col("order_number").asc_nulls_last(), "artifact_id")
    f = f.select("*", F.row_number().over(w).alias("__i"),
                 F.sqrt(F.pow(F.col("px") - F.lag("px").over(w), 2) + F.pow(F.col("py") - F.lag("py").over(w), 2)
                        + F.pow(F.col("pz") - F.lag("pz").over(w), 2)).alias("move"),
                 F.abs(F.col("heading") - F.lag("heading").over(w)).alias("turn"))
    return (f.groupBy("scan_id")
            .agg(F.count(F.lit(1)).alias("n_frames"), F.max_by("move", "__i").alias("last_move"),
                 F.sum("move").alias("total_move"), F.max_by("turn", "__i").alias("last_turn"),
                 F.sum("turn").alias("total_turn"))
            .filter(F.col("n_frames") >= 2))


def _map(df: DataFrame, kernel, fields: list[tuple[str, str, pa.DataType]], arrays=None) -> DataFrame:
    schema = pa.schema([(n, at) for n, _, at in fields])
    ddl = ", ".join(f"{n} {st}" for n, st, _ in fields)
    arrays = arrays if arrays is not None else {"depth": np.float64}
    return map_in_arrow(df, frame_mapper(kernel, schema, arrays), ddl)


def _map_captures(spark: SparkSession, root: str, kernel, fields: list[tuple[str, str, pa.DataType]]) -> DataFrame:
    """``kernel`` over every accepted frame, each unpacked in the same Python pass."""
    files = cp.catalogued_captures(spark, root).select("file_path", "content", "nfx", "nfy", "ncx", "ncy")
    return _map(files, cp.unpacking(kernel), fields, arrays={})


def _lines(pattern: str, rows: np.ndarray) -> str:
    """A line of text for each row of numbers."""
    return f"{pattern}\n" * len(rows) % tuple(rows.ravel().tolist())


def _smooth_kernel(row):
    d = dk.grid(row["depth"], row["width"], row["height"])
    return [{"file_path": row["file_path"], "width": row["width"], "height": row["height"],
             "smoothed": dk.smooth(d).ravel()}]


def smooth_depth(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded frame smoothed: mean of each pixel and its four neighbours, 0 next to a missing reading."""
    return _map_captures(spark, root, _smooth_kernel,
                         [("file_path", "string", pa.string()), ("width", "int", pa.int32()),
                          ("height", "int", pa.int32()), ("smoothed", "array<double>", pa.list_(pa.float64()))])


def posed_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames with a valid pose and intrinsics, with their rotation (``r00`` to ``r22``) and position (``p0`` to ``p2``)."""
    f = with_pose_terms(cp.accepted_frames(spark, root).filter("pose_valid").dropna(subset=["fx", "fy", "cx", "cy"]))
    qx, qy, qz, qw, px, py, pz = _pose_terms()
    has = F.col("pose").isNotNull()
    r = [[1 - 2 * (qy * qy + qz * qz), 2 * (qx * qy - qz * qw), 2 * (qx * qz + qy * qw)],
         [2 * (qx * qy + qz * qw), 1 - 2 * (qx * qx + qz * qz), 2 * (qy * qz - qx * qw)],
         [2 * (qx * qz - qy * qw), 2 * (qy * qz + qx * qw), 1 - 2 * (qx * qx + qy * qy)]]
    terms = [F.when(has, r[i][j]).otherwise(F.lit(float(i == j))).alias(f"r{i}{j}") for i in range(3) for j in range(3)]
    terms += [F.when(has, c).otherwise(F.lit(0.0)).alias(f"p{i}") for i, c in enumerate((px, py, pz))]
    return f.select("file_path", "height", "fx", "fy", "cx", "cy", *terms, "depth")


def to_world(frame, x, y, d) -> list:
    """World coordinates of pixels (x, y) with depth d; ``frame(name)`` gives a column of :func:`posed_frames`, or its value."""
    v = [-d * (x - frame("cx")) / frame("fx"), -d * (y - frame("cy")) / frame("fy"), d]
    return [sum(frame(f"r{i}{j}") * v[j] for j in range(3)) - frame(f"p{i}") for i in range(3)]


def pixel_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid pixel with its world point and flat index, computed with native column arithmetic.

    The pose terms are computed once per frame before the pixels are exploded,
    so the per-pixel expression stays small enough for whole-stage codegen.
    """
    f = posed_frames(spark, root)
    f = f.select(*[c for c in f.columns if c != "depth"], F.posexplode("depth").alias("i", "depth")).filter(F.col("depth") > 0)
    x = F.floor(F.col("i") / F.col("height"))
    y = F.col("i") % F.col("height")
    w = to_world(F.col, x, y, F.col("depth"))
    return f.select("file_path", x.cast("int").alias("x"), y.cast("int").alias("y"), "depth",
                    w[0].alias("wx"), w[1].alias("wy"), w[2].alias("wz"), F.col("i").cast("int").alias("point_index"))


def world_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid pixel of every posed, calibrated frame with its world point."""
    return pixel_points(spark, root).drop("point_index")


def _normals_kernel(row):
    if row["fx"] is None or row["fy"] is None or row["cx"] is None or row["cy"] is None:
        return []
    d = dk.grid(row["depth"], row["width"], row["height"])
    s = dk.smooth(d)
    p = dk.world_points(s, row["fx"], row["fy"], row["cx"], row["cy"], dk.pose_matrix(row["pose"]))
    n = dk.normals(p, s > 0)
    return [{"file_path": row["file_path"], "width": row["width"], "height": row["height"],
             "nx": n[..., 0].ravel(), "ny": n[..., 1].ravel(), "nz": n[..., 2].ravel()}]


def surface_normals(spark: SparkSession, root: str) -> DataFrame:
    """Per frame, unit-L1 normals of the smoothed world points as three arrays indexed x*height + y."""
    return _map_captures(spark, root, _normals_kernel,
                         [("file_path", "string", pa.string()), ("width", "int", pa.int32()), ("height", "int", pa.int32()),
                          ("nx", "array<double>", pa.list_(pa.float64())), ("ny", "array<double>", pa.list_(pa.float64())),
                          ("nz", "array<double>", pa.list_(pa.float64()))])


REGION = pa.struct([("region", pa.int32()), ("n_pixels", pa.int32()), ("min_x", pa.int32()), ("min_y", pa.int32()),
                    ("max_x", pa.int32()), ("max_y", pa.int32())])
REGION_DDL = "array<struct<region:int,n_pixels:int,min_x:int,min_y:int,max_x:int,max_y:int>>"
ANALYSIS_FIELDS = [("file_path", "string", pa.string()), ("width", "int", pa.int32()), ("height", "int", pa.int32()),
                   ("floor", "double", pa.float64()), ("n_floor_points", "int", pa.int32()),
                   ("labels", "array<int>", pa.list_(pa.int32())), ("n_floor", "int", pa.int32()),
                   ("n_invalid", "int", pa.int32()), ("n_other", "int", pa.int32()),
                   ("child_distance", "double", pa.float64()), ("regions", REGION_DDL, pa.list_(REGION)),
                   ("child_region", "int", pa.int32()), ("fully_visible", "boolean", pa.bool_()),
                   ("height_cm", "double", pa.float64()), ("reject_reason", "string", pa.string())]


def _analysis_kernel(row):
    d = dk.grid(row["depth"], row["width"], row["height"])
    out = dk.analyse_frame(d, row["fx"], row["fy"], row["cx"], row["cy"], row["pose"])
    out.update(file_path=row["file_path"], width=row["width"], height=row["height"])
    return [out]


def analyse_frames(frames: DataFrame) -> DataFrame:
    """Floor, labels, regions, child and height of each frame row, from one fused kernel."""
    return _map(frames.select(*KERNEL_INPUT), _analysis_kernel, ANALYSIS_FIELDS)


def frame_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Floor, labels, regions, child and height of every decoded frame."""
    return analyse_frames(cp.accepted_frames(spark, root))


def floor_level(spark: SparkSession, root: str) -> DataFrame:
    """Per frame, the floor height and the number of near-vertical-normal points it was taken from."""
    return frame_analysis(spark, root).select("file_path", "floor", "n_floor_points")


def label_floor(spark: SparkSession, root: str) -> DataFrame:
    """Per frame: pixel labels (1 floor, 3 invalid, 0 other), their counts and the child distance."""
    return frame_analysis(spark, root).select("file_path", "width", "height", "labels", "n_floor", "n_invalid",
                                              "n_other", "child_distance")


def segment_objects(spark: SparkSession, root: str) -> DataFrame:
    """One row per large region above the floor with its pixel count and box."""
    return (frame_analysis(spark, root).select("file_path", F.explode("regions").alias("r"))
            .select("file_path", "r.*"))


def select_child(spark: SparkSession, root: str) -> DataFrame:
    """Per frame, the region chosen as the child and whether it is fully visible."""
    a = frame_analysis(spark, root)
    child = F.get(F.filter("regions", lambda r: r["region"] == F.col("child_region")), 0)
    return a.select("file_path", "child_region", child["min_x"].alias("min_x"), child["min_y"].alias("min_y"),
                    child["max_x"].alias("max_x"), child["max_y"].alias("max_y"), "fully_visible")


def height_from_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per frame: child height above the floor in centimetres, or the reason it was rejected."""
    return frame_analysis(spark, root).select("file_path", "floor", "height_cm", "reject_reason")


SCAN_KEYS = (("scan_id", "bigint", pa.int64()), ("scan_type", "int", pa.int32()),
             ("person_id", "bigint", pa.int64()), ("scan_date", "date", pa.date32()))
GEOMETRY_TOLERANCES_CM = (0.2, 0.4, 0.6, 1.0, 1.2, 1.4, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0)


def _gated_heights(spark: SparkSession, root: str, frames: DataFrame) -> DataFrame:
    """Geometric frame heights with ``gate``: why a height does not count, null if it does."""
    rows = frame_heights(frames, keep=SCAN_KEYS)
    return rows.withColumn("gate", F.coalesce("reject_reason", height_reject_reason("height_cm", "scan_type")))


def explain_missing_heights(spark: SparkSession, root: str) -> DataFrame:
    """Scans with depth captures but no valid geometric height: frames, frames per reason and the last frame's reason."""
    order = t.artifacts(spark, root).groupBy("file_path").agg(F.max("order_number").alias("order_number"))
    rows = _gated_heights(spark, root, cp.all_frames(spark, root)).filter("scan_id is not null").join(order, "file_path", "left")
    last = F.struct(F.coalesce("order_number", F.lit(-1)), "file_path")
    per = rows.groupBy("scan_id", "scan_type", "person_id", "scan_date", "gate").agg(F.count("*").alias("n"), F.max(last).alias("last"))
    scans = per.groupBy("scan_id", "scan_type", "person_id", "scan_date").agg(
        F.sum("n").alias("n_frames"), F.count_if(F.col("gate").isNull()).alias("valid"), F.max_by("gate", "last").alias("last_reason"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("gate").isNotNull(), F.struct("gate", "n"))))).alias("frames_by_reason"))
    return scans.filter("valid = 0").select("scan_id", "scan_type", "person_id", "scan_date", "n_frames", "last_reason", "frames_by_reason")


def geometric_scan_heights(spark: SparkSession, root: str) -> DataFrame:
    """Per scan: median gated geometric height, spread, frames, camera pitch, truth and error."""
    rows = _gated_heights(spark, root, cp.accepted_frames(spark, root))
    ok = rows.filter(F.col("gate").isNull() & F.col("scan_id").isNotNull())
    truth = ev.same_day_truth(t.manual_measurements(spark, root), required=("height",))
    g = ok.groupBy("scan_id", "scan_type", "person_id", "scan_date").agg(
        F.count(F.lit(1)).alias("n_frames"), F.median("height_cm").alias("median_height"),
        (F.max("height_cm") - F.min("height_cm")).alias("spread"), F.median("pitch").alias("median_pitch"))
    return (g.join(truth.select("person_id", "scan_date", F.col("height").alias("truth")),
                   ["person_id", "scan_date"], "left")
            .withColumn("error", F.abs(F.col("truth") - F.col("median_height"))))


def measure_height_from_depth(spark: SparkSession, root: str, tolerances=GEOMETRY_TOLERANCES_CM) -> DataFrame:
    """Whole geometric run: accuracy of per-scan median heights by view and tolerance (view NULL = all)."""
    s = geometric_scan_heights(spark, root).filter(F.col("error").isNotNull()) \
        .withColumn("view", F.col("scan_type") % 100)
    aggs = [F.count(F.lit(1)).alias("n_scans"), F.avg("error").alias("mean_error")]
    aggs += [F.count_if(F.col("error") <= tol).alias(f"__c{i}") for i, tol in enumerate(tolerances)]
    g = s.rollup("view").agg(*aggs)
    rows = F.inline(F.array(*[F.struct(F.lit(float(tol)).alias("tolerance"), F.col(f"__c{i}").alias("__hit"))
                              for i, tol in enumerate(tolerances)]))
    return (g.select("view", "n_scans", "mean_error", rows)
            .select("view", "tolerance", "n_scans", (F.lit(100.0) * F.col("__hit") / F.col("n_scans")).alias("pct_within"),
                    "mean_error"))


def _resample_kernel(new_w: int, new_h: int):
    def run(row):
        w, h = row["width"], row["height"]
        d = dk.grid(row["depth"], w, h)
        sx, sy = new_w / w, new_h / h
        scale = lambda v, s: None if v is None else v * s
        shift = lambda c, size, new, s: None if c is None else (c - size / 2.0) * s + new / 2.0
        return [{"file_path": row["file_path"], "width": new_w, "height": new_h, "fx": scale(row["fx"], sx),
                 "fy": scale(row["fy"], sy), "cx": shift(row["cx"], w, new_w, sx), "cy": shift(row["cy"], h, new_h, sy),
                 "depth": dk.resample(d, new_w, new_h).ravel()}]
    return run


RESAMPLE_FIELDS = [("file_path", "string", pa.string()), ("width", "int", pa.int32()), ("height", "int", pa.int32()),
                   ("fx", "double", pa.float64()), ("fy", "double", pa.float64()), ("cx", "double", pa.float64()),
                   ("cy", "double", pa.float64()), ("depth", "array<double>", pa.list_(pa.float64()))]


def resample_frames(frames: DataFrame, width: int = 240, height: int = 180) -> DataFrame:
    """Frames bilinearly resized to width x height with rescaled intrinsics."""
    return _map(frames.select(*KERNEL_INPUT), _resample_kernel(width, height), RESAMPLE_FIELDS)


def resample_depth(spark: SparkSession, root: str, width: int = 240, height: int = 180) -> DataFrame:
    """Every decoded frame resized to width x height, blanking samples across depth steps."""
    return resample_frames(cp.accepted_frames(spark, root), width, height)


def orient_frames(spark: SparkSession, root: str) -> DataFrame:
    """Turn standing frames 90 degrees clockwise and lying frames anticlockwise, with native array indexing."""
    f = cp.accepted_frames(spark, root).select("file_path", "scan_type", "width", "height", "depth")
    w, h = F.col("width"), F.col("height")
    n = F.size("depth")
    standing = F.col("scan_type").isin(100, 101, 102)
    lying = F.col("scan_type").isin(200, 201, 202)
    # Clockwise: new size (h, w); new (x', y') = (h - 1 - y, x), so source (x, y) = (y', h - 1 - x').
    cw = F.transform(F.sequence(F.lit(0), n - 1),
                     lambda k: F.get(F.col("depth"), (k % w) * h + (h - 1 - F.floor(k / w))))
    # Anticlockwise: new (x', y') = (y, w - 1 - x), so source (x, y) = (w - 1 - y', x').
    acw = F.transform(F.sequence(F.lit(0), n - 1),
                      lambda k: F.get(F.col("depth"), (w - 1 - (k % w)) * h + F.floor(k / w)))
    turned = standing | lying
    # The turned array is computed before the size columns are renamed, so the
    # lambdas read the original width and height.
    out = f.select("file_path", "scan_type", "width", "height",
                   F.when(standing, cw).when(lying, acw).otherwise(F.col("depth")).alias("__turned"))
    return out.select("file_path", "scan_type",
                      F.when(turned, h).otherwise(w).alias("width"), F.when(turned, w).otherwise(h).alias("height"),
                      F.col("__turned").alias("depth"))


def _triangulate_kernel(row):
    d = dk.grid(row["depth"], row["width"], row["height"])
    index, faces = dk.triangulate(d)
    return [{"file_path": row["file_path"], "n_vertices": int((index >= 0).sum()), "n_triangles": int(len(faces)),
             "triangles": faces.ravel().astype(np.int32)}]


def triangulate_frames(spark: SparkSession, root: str) -> DataFrame:
    """Per frame: vertex count, triangle count and the triangles as flat vertex-index triples."""
    return _map_captures(spark, root, _triangulate_kernel,
                         [("file_path", "string", pa.string()), ("n_vertices", "int", pa.int32()),
                          ("n_triangles", "int", pa.int32()), ("triangles", "array<int>", pa.list_(pa.int32()))])


def _anonymize_kernel(row):
    w, h = row["width"], row["height"]
    scale = np.array([w / COLOUR_SIZE[0], h / COLOUR_SIZE[1]] * 2)
    boxes = [(f["top"], f["right"], f["bottom"], f["left"]) for f in row["faces"] or []]
    out, n = dk.anonymize(dk.grid(row["depth"], w, h), [row[c] for c in ("fx", "fy", "cx", "cy")], row["pose"],
                          [tuple(np.array(e) * scale) for e in row["eyes"] or []], boxes)
    return [{"file_path": row["file_path"], "width": w, "height": h, "n_hidden": n, "depth": out.ravel() if n else None}]


def frame_eyes(spark: SparkSession, root: str) -> DataFrame:
    """Per depth file, the eyes found in the colour frames of its scan and order: x and y of both eyes of each person."""
    from growthlens.plans.pose import ingest_pose_results
    eye = lambda name: F.max(F.when(F.col("joint_name") == name, F.struct("x", "y")))
    people = (ingest_pose_results(spark, root).filter(F.col("joint_name").isin("left_eye", "right_eye"))
              .groupBy("artifact_id", "result_id", "person_index").agg(eye("left_eye").alias("a"), eye("right_eye").alias("b"))
              .select("artifact_id", F.array("a.x", "a.y", "b.x", "b.y").alias("eyes")).filter(F.forall("eyes", lambda v: v.isNotNull())))
    keys = ["scan_id", "order_number"]
    colour = t.colour_artifacts(spark, root).select("artifact_id", *keys).join(people, "artifact_id").drop("artifact_id")
    return t.depth_artifacts(spark, root).select("file_path", *keys).join(colour, keys).groupBy("file_path").agg(F.collect_list("eyes").alias("eyes"))


def hidden_faces(spark: SparkSession, root: str, faces: DataFrame | None = None) -> DataFrame:
    """Every decoded frame with its faces hidden; ``depth`` is null where nothing was, as a face may then be left.

    faces: found boxes in pixels of the depth frame, as ``file_path`` and ``faces``
    (array of structs with top, right, bottom and left).
    """
    boxes = "array<struct<top:int,right:int,bottom:int,left:int>>"
    more = frame_eyes(spark, root)
    more = more.join(faces, "file_path", "full") if faces is not None else more.withColumn("faces", F.lit(None).cast(boxes))
    frames = cp.accepted_frames(spark, root, more=more, how="left").select(*KERNEL_INPUT, "eyes", "faces")
    return _map(frames, _anonymize_kernel,
                [("file_path", "string", pa.string()), ("width", "int", pa.int32()), ("height", "int", pa.int32()),
                 ("n_hidden", "int", pa.int32()), ("depth", "array<double>", pa.list_(pa.float64()))])


def anonymize_frames(spark: SparkSession, root: str, faces: DataFrame | None = None) -> DataFrame:
    """Frames for export with every face hidden; frames in which none was found are withheld."""
    return hidden_faces(spark, root, faces).filter("n_hidden > 0")


def write_anonymous_frames(frames: DataFrame, path: str) -> None:
    """Write the frames of ``hidden_faces``, and the withheld ones without their pixels as rejects."""
    frames = written(frames)
    frames.filter("n_hidden > 0").write.mode("errorifexists").parquet(f"{path}/frames")
    frames.filter("n_hidden = 0").select("file_path", F.lit("no_face_found").alias("reason")).write.mode("errorifexists").parquet(f"{path}/rejects")


def _augment_kernel(copies: int, seed: int):
    import zlib

    def run(row):
        d = dk.grid(row["depth"], row["width"], row["height"])
        out = []
        for c in range(copies):
            rng = np.random.default_rng([seed, zlib.crc32(row["file_path"].encode()), c])
            a, ops = dk.augment(d, rng)
            out.append({"file_path": row["file_path"], "copy": c, "ops": ",".join(ops), "width": row["width"],
                        "height": row["height"], "depth": a.ravel()})
        return out
    return run


def augment_frames(spark: SparkSession, root: str, copies: int = 4, seed: int = 0) -> DataFrame:
    """Seeded augmented copies of every frame; the same seed gives the same copies."""
    return _map_captures(spark, root, _augment_kernel(copies, seed),
                         [("file_path", "string", pa.string()), ("copy", "int", pa.int32()), ("ops", "string", pa.string()),
                          ("width", "int", pa.int32()), ("height", "int", pa.int32()),
                          ("depth", "array<double>", pa.list_(pa.float64()))])


def _export_kernel(row):
    if row["fx"] is None or row["fy"] is None or row["cx"] is None or row["cy"] is None:
        return []
    import io
    d = dk.grid(row["depth"], row["width"], row["height"])
    info = dk.analyse_frame(d, row["fx"], row["fy"], row["cx"], row["cy"], row["pose"])
    m = dk.pose_matrix(row["pose"])
    s = dk.smooth(d)
    p = dk.world_points(d, row["fx"], row["fy"], row["cx"], row["cy"], m)
    n = dk.normals(dk.world_points(s, row["fx"], row["fy"], row["cx"], row["cy"], m), s > 0)
    valid = d > 0
    pts = p[valid]
    pts[:, 1] -= info["floor"] or 0.0
    buf = io.StringIO()
    buf.write(f"# {row['file_path']}\n")
    buf.write(_lines("v %.5f %.5f %.5f", pts))
    buf.write(_lines("vn %.5f %.5f %.5f", n[valid]))
    return [{"file_path": row["file_path"], "kind": "points", "n_items": int(valid.sum()), "document": buf.getvalue()}]


def _mesh_kernel(row):
    if row["fx"] is None or row["fy"] is None or row["cx"] is None or row["cy"] is None:
        return []
    import io
    d = dk.grid(row["depth"], row["width"], row["height"])
    info = dk.analyse_frame(d, row["fx"], row["fy"], row["cx"], row["cy"], row["pose"])
    p = dk.world_points(d, row["fx"], row["fy"], row["cx"], row["cy"], dk.pose_matrix(row["pose"]))
    index, faces = dk.triangulate(d)
    order = np.argsort(index[index >= 0])
    pts = p[index >= 0][order]
    pts[:, 1] -= info["floor"] or 0.0
    w, h = d.shape
    xs, ys = np.nonzero(index >= 0)
    uv = np.stack([xs / max(w - 1, 1), ys / max(h - 1, 1)], axis=1)[order]
    buf = io.StringIO()
    buf.write(f"# {row['file_path']}\n")
    buf.write(_lines("v %.5f %.5f %.5f", pts))
    buf.write(_lines("vt %.5f %.5f", uv))
    buf.write(_lines("f %d %d %d", faces + 1))
    return [{"file_path": row["file_path"], "kind": "mesh", "n_items": int(len(faces)), "document": buf.getvalue()}]


def export_frame_meshes(frames: DataFrame) -> DataFrame:
    """One textured OBJ mesh per frame: vertices above the floor, texture coordinates and triangles."""
    return _map(frames.select(*KERNEL_INPUT), _mesh_kernel,
                [("file_path", "string", pa.string()), ("kind", "string", pa.string()),
                 ("n_items", "int", pa.int32()), ("document", "string", pa.string())])


def export_frame_geometry(spark: SparkSession, root: str, meshes: bool = False) -> DataFrame:
    """One OBJ document per frame (points with normals, floor at zero) and per skeleton (joints and bones);
    with ``meshes`` also a textured triangle mesh per frame."""
    from growthlens.operators.pose import JOINT_PAIRS
    from growthlens.plans.pose import accepted_skeletons
    frames = _map_captures(spark, root, _export_kernel,
                           [("file_path", "string", pa.string()), ("kind", "string", pa.string()),
                            ("n_items", "int", pa.int32()), ("document", "string", pa.string())])
    sk = accepted_skeletons(spark, root)
    floor_y = F.array_min(F.transform("joints", lambda j: j["y"]))
    verts = F.transform("joints", lambda j: F.format_string("v %.5f %.5f %.5f", j["x"], j["y"] - floor_y, j["z"]))
    edges = F.array(*[F.lit(f"l {a + 1} {b + 1}") for a, b in JOINT_PAIRS])
    skel = sk.select("file_path", F.lit("skeleton").alias("kind"), F.size("joints").alias("n_items"),
                     F.concat_ws("\n", F.concat(verts, edges)).alias("document"))
    out = frames.unionByName(skel)
    if meshes:
        out = out.unionByName(export_frame_meshes(cp.accepted_frames(spark, root)))
    return out


def write_geometry(docs: DataFrame, path: str) -> None:
    """Write the documents as text, one folder per kind; each task writes its own files."""
    docs.select("kind", "document").write.mode("errorifexists").partitionBy("kind").text(path)


def _lift_kernel(colour_w: int, colour_h: int):
    def run(row):
        if row["fx"] is None or row["fy"] is None or row["cx"] is None or row["cy"] is None or row["kx"] is None:
            return []
        w, h = row["width"], row["height"]
        d = dk.grid(row["depth"], w, h)
        conf = dk.grid(row["confidence"], w, h)
        info = dk.analyse_frame(d, row["fx"], row["fy"], row["cx"], row["cy"], row["pose"])
        # Both images show the same view and count from the top left.
        kx = np.asarray(row["kx"]) * w / colour_w
        ky = np.asarray(row["ky"]) * h / colour_h
        lifted = dk.lift_keypoints(d, conf, row["fx"], row["fy"], row["cx"], row["cy"], row["pose"],
                                   info["floor"], kx, ky)
        out = []
        for key, res in zip(row["keys"], lifted):
            if res is None:
                continue
            px, py, x, y, z, c, dist = res
            rid, person, joint = (int(v) for v in key.split(":"))
            out.append({"file_path": row["file_path"], "result_id": rid, "person_index": person, "joint": joint,
                        "px": px, "py": py, "x": x, "y": y, "z": z, "confidence": c, "distance_px": dist})
        return out
    return run


def lift_joints(spark: SparkSession, root: str, colour_size=COLOUR_SIZE) -> DataFrame:
    """3D joints: each 2D keypoint of a colour frame lifted onto the depth frame of the same scan and order."""
    from growthlens.plans.pose import ingest_pose_results
    kp = ingest_pose_results(spark, root).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    colour = t.colour_artifacts(spark, root).select(F.col("artifact_id"), "scan_id", "order_number")
    orders = t.artifacts(spark, root).select("artifact_id", "order_number").filter(F.col("order_number").isNotNull())
    depth = (cp.accepted_frames(spark, root, pixels=False).join(orders, "artifact_id")
             .groupBy("scan_id", "order_number").agg(F.min("file_path").alias("file_path")))
    per_frame = (kp.join(colour, "artifact_id").join(depth, ["scan_id", "order_number"])
                 .groupBy("file_path")
                 .agg(F.collect_list(F.concat_ws(":", "result_id", "person_index", "joint")).alias("keys"),
                      F.collect_list("x").alias("kx"), F.collect_list("y").alias("ky")))
    rows = cp.accepted_frames(spark, root, more=per_frame).select(*KERNEL_INPUT, "confidence", "keys", "kx", "ky")
    fields = [("file_path", "string", pa.string()), ("result_id", "bigint", pa.int64()),
              ("person_index", "int", pa.int32()), ("joint", "int", pa.int32()), ("px", "int", pa.int32()),
              ("py", "int", pa.int32()), ("x", "double", pa.float64()), ("y", "double", pa.float64()),
              ("z", "double", pa.float64()), ("confidence", "double", pa.float64()),
              ("distance_px", "double", pa.float64())]
    return _map(rows, _lift_kernel(*colour_size), fields,
                arrays={"depth": np.float64, "confidence": np.float64, "kx": np.float64, "ky": np.float64})


def _mask_height_kernel(row):
    if row["fx"] is None or row["mask"] is None:
        return [{"file_path": row["file_path"], "height_cm": None, "reject_reason": "no_intrinsics_or_mask"}]
    d = dk.grid(row["depth"], row["width"], row["height"])
    mask = np.asarray(row["mask"], dtype=np.float64).reshape(row["mask_width"], row["mask_height"])
    info = dk.analyse_frame(d, row["fx"], row["fy"], row["cx"], row["cy"], row["pose"])
    pitch, _ = dk.camera_angles(row["pose"])
    hcm, reason = dk.height_from_mask(d, mask, row["fx"], row["fy"], row["cx"], row["cy"], row["pose"],
                                      info["floor"], pitch)
    return [{"file_path": row["file_path"], "height_cm": hcm, "reject_reason": reason}]


def height_from_masks(frames: DataFrame, masks: DataFrame) -> DataFrame:
    """Per frame with a supplied person mask (file_path, mask_width, mask_height, mask): height or a reject reason."""
    rows = frames.select(*KERNEL_INPUT).join(masks.select("file_path", "mask_width", "mask_height", "mask"), "file_path")
    return _map(rows, _mask_height_kernel,
                [("file_path", "string", pa.string()), ("height_cm", "double", pa.float64()),
                 ("reject_reason", "string", pa.string())],
                arrays={"depth": np.float64, "mask": np.float64})


def _frame_height_kernel(row):
    out = row | {"file_path": row["file_path"], "floor": None, "height_cm": None, "reject_reason": row["reject_reason"],
           "pitch": None, "heading": None}
    if row["reject_reason"] is None:
        d = dk.grid(row["depth"], row["width"], row["height"])
        info = dk.analyse_frame(d, row["fx"], row["fy"], row["cx"], row["cy"], row["pose"])
        out.update(floor=info["floor"], height_cm=info["height_cm"], reject_reason=info["reject_reason"])
        if row["pose"] is not None:
            out["pitch"], out["heading"] = dk.camera_angles(row["pose"])
    return [out]


def frame_heights(frames: DataFrame, keep: tuple = ()) -> DataFrame:
    """Per decoded (or rejected) frame row: floor, height, reject reason and camera angles, in one kernel pass.

    ``keep``: columns to hand through, each as (name, Spark type, Arrow type).
    """
    return _map(frames.select(*KERNEL_INPUT, "reject_reason", *[name for name, _, _ in keep]), _frame_height_kernel,
                [("file_path", "string", pa.string()), ("floor", "double", pa.float64()),
                 ("height_cm", "double", pa.float64()), ("reject_reason", "string", pa.string()),
                 ("pitch", "double", pa.float64()), ("heading", "double", pa.float64()), *keep])


def _conditions_kernel(row):
    d = dk.grid(row["depth"], row["width"], row["height"])
    height, distance = dk.capture_conditions(d, row["fx"], row["fy"], row["cx"], row["cy"], row["pose"])
    if distance is None:
        return []
    return [{"scan_id": row["scan_id"], "camera_height": height, "child_distance": distance}]


def scan_capture_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Per scan: median height of the phone above the floor and median distance of the child, in centimetres.

    Frames need a device pose and known intrinsics; the old 180 x 135 format is left out, and so
    are frames without a floor or without anything standing on it.
    """
    frames = cp.accepted_frames(spark, root).filter(
        F.col("pose").isNotNull() & F.col("pose_valid") & F.col("scan_id").isNotNull()
        & ~((F.col("width") == 180) & (F.col("height") == 135))).dropna(subset=["fx", "fy", "cx", "cy"])
    rows = _map(frames.select(*KERNEL_INPUT, "scan_id"), _conditions_kernel,
                [("scan_id", "bigint", pa.int64()), ("camera_height", "double", pa.float64()),
                 ("child_distance", "double", pa.float64())])
    return rows.groupBy("scan_id").agg(F.count(F.lit(1)).alias("n_frames"),
                                       *[(F.median(c) * 100).alias(c) for c in ("camera_height", "child_distance")])
