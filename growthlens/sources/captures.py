"""Raw depth captures: ZIP files decoded into a frame table on the executors.

A capture is a ZIP with one member ``data``: a header line
``<w>x<h>_<depth scale>_<max confidence>[_qx_qy_qz_qw_px_py_pz]``, a newline,
then ``w*h*3`` bytes.  Pixel (x, y) starts at byte ``((h - y - 1) * w + x) * 3``:
a big-endian 16-bit depth (times the scale gives metres, 0 = no reading) and a
confidence byte.  Frames are stored as flat arrays indexed ``x * height + y``;
the first row and column carry no reading.

Decoding is the one step that needs Python (``zipfile``): it runs in
``mapInArrow`` on each executor, row by row within an Arrow batch, and writes
its output in small batches so a partition never holds more than a few frames.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.sources import tables as t

HEADER_FIELDS = [("width", "int", pa.int32()), ("height", "int", pa.int32()), ("depth_scale", "double", pa.float64()),
                 ("max_confidence", "double", pa.float64()), ("pose", "array<double>", pa.list_(pa.float64())),
                 ("pose_valid", "boolean", pa.bool_())]
PIXEL_FIELDS = [("depth", "array<double>", pa.list_(pa.float64())), ("confidence", "array<float>", pa.list_(pa.float32()))]

OUTPUT_ROWS_PER_BATCH = 16


def parse_header(line: bytes):
    """(width, height, scale, max confidence, pose or None) from a header line, or None if malformed."""
    try:
        parts = line.decode("ascii").strip().split("_")
        if len(parts) not in (3, 10):
            return None
        w, h = (int(v) for v in parts[0].split("x"))
        scale, maxconf = float(parts[1]), float(parts[2])
        pose = [float(v) for v in parts[3:]] if len(parts) == 10 else None
        if w <= 0 or h <= 0:
            return None
        return w, h, scale, maxconf, pose
    except (ValueError, UnicodeDecodeError):
        return None


def decode_capture(content: bytes | None, pixels: bool = True):
    """Decode one capture; returns (fields, reject_reason), without the pixel arrays if ``pixels`` is false."""
    if not content:
        return None, "empty"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            data = z.read("data")
    except (zipfile.BadZipFile, KeyError, EOFError, OSError, ValueError, zipfile.LargeZipFile, NotImplementedError):
        return None, "not_zip"
    except Exception:  # corrupt streams raise zlib.error and others
        return None, "not_zip"
    nl = data.find(b"\n")
    header = parse_header(data[:nl] if nl >= 0 else data)
    if header is None:
        return None, "bad_header"
    w, h, scale, maxconf, pose = header
    body = data[nl + 1:]
    if len(body) < w * h * 3:
        return None, "short_body"
    valid = None if pose is None else any(v != 0.0 for v in pose[4:7])
    if not pixels:
        return (w, h, scale, maxconf, pose, valid), None
    px = np.frombuffer(body, dtype=np.uint8, count=w * h * 3).reshape(h, w, 3)
    raw = (px[:, :, 0].astype(np.float64) * 256 + px[:, :, 1]) * scale
    depth = np.ascontiguousarray(raw[::-1, :].T)  # [x, y]
    depth[0, :] = 0.0
    depth[:, 0] = 0.0
    conf = np.ascontiguousarray((px[:, :, 2].astype(np.float32) / np.float32(maxconf))[::-1, :].T) \
        if maxconf else np.zeros((w, h), np.float32)
    return (w, h, scale, maxconf, pose, valid, depth.ravel(), conf.ravel()), None


def _decoder(pixels: bool):
    fields = [*HEADER_FIELDS, *(PIXEL_FIELDS if pixels else []), ("reject_reason", "string", pa.string())]
    schema = pa.schema([(name, arrow) for name, _, arrow in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from growthlens.operators.frames import column_batch
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS_PER_BATCH):
                part, rows = batch.slice(start, OUTPUT_ROWS_PER_BATCH), []
                for content in part.column("content"):
                    values, reason = decode_capture(content.as_py(), pixels)
                    row = dict(zip(schema.names, values)) if values else {}
                    if values and row["pose"] is None:
                        row["pose_valid"] = True
                    rows.append(row | {"reject_reason": reason})
                kept = part.drop_columns(["content"])
                yield pa.RecordBatch.from_arrays([*kept.columns, *column_batch(rows, schema).columns],
                                                 names=[*kept.schema.names, *schema.names])
    return run, fields


def decode_captures(captures: DataFrame, pixels: bool = True) -> DataFrame:
    """Decoded frames of every capture file; undecodable files keep a ``reject_reason``.

    The columns other than ``content`` are handed through, so whatever a frame needs from the
    catalog is joined to the compressed files first and decoded pixels never move.

    pixels: whether to return the depth and confidence arrays; without them each file is
    still checked as a whole, but only its header leaves the task.
    """
    from growthlens.operators.frames import map_in_arrow
    run, fields = _decoder(pixels)
    decoded = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind, _ in fields))
    return map_in_arrow(captures, run, T.StructType([*[f for f in captures.schema if f.name != "content"], *decoded]))


def spread(captures: DataFrame, key: str = "file_path") -> DataFrame:
    """Captures dealt over a few tasks per core by ``key`` if they come in fewer partitions than cores.

    A catalog stored in few large files would otherwise decode, and run every later frame
    kernel, in a handful of tasks.  A join on ``key`` that follows keeps this partitioning.
    """
    cores = captures.sparkSession.sparkContext.defaultParallelism
    return captures.repartition(4 * cores, key) if captures.rdd.getNumPartitions() < cores else captures


def read_capture_files(spark, path: str, glob: str = "*.depth") -> DataFrame:
    """Capture files from a storage tree as (file_path relative to ``path``, modified_at, length, content).

    Uses the binary-file source, so files are listed and read in parallel by the
    executors; decode the result with :func:`decode_captures`.  Zero-byte files
    are not listed by Spark's file sources; the catalog comparison
    (``reconcile_capture_files``) reports them as missing.
    """
    base = path.rstrip("/").split(":", 1)[-1] if path.startswith("file:") else path.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob)
             .load(path))
    start = F.instr(F.col("path"), base + "/") + len(base) + 1
    rel = F.col("path").substr(start, F.length("path"))
    return files.select(rel.alias("file_path"), F.col("modificationTime").alias("modified_at"), "length", "content")


def depth_intrinsics(devices: DataFrame) -> DataFrame:
    """Normalised depth intrinsics per device from its calibration text (falling back to its columns).

    The calibration holds label lines followed by value lines; the line after
    ``Depth camera intrinsic:`` gives fx fy cx cy normalised by the frame size.
    """
    line = F.regexp_extract(F.col("calibration"), r"Depth camera intrinsic:\s*\n([^\n]*)", 1)
    vals = F.split(F.trim(line), r"\s+")
    pick = lambda i, c: F.coalesce(F.get(vals, i).try_cast("double"), F.col(c))
    return devices.select("device_id", pick(0, "fx").alias("nfx"), pick(1, "fy").alias("nfy"),
                          pick(2, "cx").alias("ncx"), pick(3, "cy").alias("ncy"))


def frame_catalog(spark, root: str) -> DataFrame:
    """Capture file paths with their artifact, scan type, device and normalised intrinsics."""
    arts = t.artifacts(spark, root).select("file_path", "artifact_id", "scan_id")
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type", "device_id", "person_id",
                                                     F.to_date("started_at").alias("scan_date"))
    dev = F.broadcast(depth_intrinsics(t.read_table(spark, root, "devices")))
    return arts.join(scans, "scan_id", "left").join(dev, "device_id", "left")


def with_pixel_intrinsics(frames: DataFrame) -> DataFrame:
    """Normalised intrinsics (``nfx`` to ``ncy``) scaled to pixels of the decoded size."""
    return frames.select("*", (F.col("nfx") * F.col("width")).alias("fx"), (F.col("nfy") * F.col("height")).alias("fy"),
                         (F.col("ncx") * F.col("width")).alias("cx"), (F.col("ncy") * F.col("height")).alias("cy")) \
        .drop("nfx", "nfy", "ncx", "ncy")


def catalogued_captures(spark, root: str) -> DataFrame:
    """Every capture file, still packed, joined to its catalog entry."""
    return spread(t.read_table(spark, root, "captures").select("file_path", "content")).join(frame_catalog(spark, root), "file_path", "left")


def unpacking(kernel: Callable[[dict], list[dict]]) -> Callable[[dict], list[dict]]:
    """``kernel`` of an accepted frame as a kernel of its packed file, for rows of :func:`catalogued_captures`.

    The file is decoded right before the kernel runs, so a task holds the pixels of one frame
    only and they are never handed from one Python worker to another.  Files that do not decode give no rows.
    """
    def run(row: dict) -> list[dict]:
        values, reason = decode_capture(row["content"])
        if reason is not None:
            return []
        w, h, _, _, pose, _, depth, _ = values
        pixels = {name: None if row[f"n{name}"] is None else row[f"n{name}"] * size
                  for name, size in (("fx", w), ("fy", h), ("cx", w), ("cy", h))}
        return kernel({"file_path": row["file_path"], "width": w, "height": h, **pixels, "pose": pose, "depth": depth})
    return run


def all_frames(spark, root: str, pixels: bool = True, more: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Every capture joined to its catalog entry, then decoded (or rejected), with pixel intrinsics.

    more: further columns by ``file_path``; only captures with such a row are decoded, or all if ``how`` is ``left``.
    """
    caps = catalogued_captures(spark, root)
    return with_pixel_intrinsics(decode_captures(caps if more is None else caps.join(more, "file_path", how), pixels))


FRAME_COLUMNS = ("file_path", "artifact_id", "width", "height", "depth_scale", "max_confidence", "pose",
                 "pose_valid", "fx", "fy", "cx", "cy", "depth", "confidence")


def accepted_frames(spark, root: str, pixels: bool = True, more: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Decoded frames (the frame table), with their scan keys and the columns of ``more``."""
    return all_frames(spark, root, pixels, more, how).filter(F.col("reject_reason").isNull())


def capture_rejects(spark, root: str) -> DataFrame:
    """Capture files that do not decode, with the reason."""
    return all_frames(spark, root, pixels=False).filter(F.col("reject_reason").isNotNull()) \
        .select("file_path", F.col("reject_reason").alias("reason"))
