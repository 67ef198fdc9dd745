"""Recorded scans: frames with depth, a colour image, the child's outline and found faces.

Images are binary PPM (``P6``): width, height and 255 in a header of three lines, then
red, green and blue byte of each pixel, row by row from the top.  Outlines are run
lengths that alternate between pixels outside and inside the child, in the order
``x * height + y`` from the top left.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.sources import captures as cp
from growthlens.sources import tables as t

_HEADER = re.compile(rb"P6\n(\d+) (\d+)\n255\n")


def recorded_files(spark, root: str, *columns: str) -> DataFrame:
    """Recordings with the named columns, the scan's type, child and day, and the device's normalised intrinsics."""
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type", "device_id", "person_id", F.to_date("started_at").alias("scan_date"))
    devices = F.broadcast(cp.depth_intrinsics(t.read_table(spark, root, "devices")))
    files = cp.spread(t.read_table(spark, root, "recordings").select("frame_id", "scan_id", "order_number", *columns), "scan_id")
    return files.join(scans, "scan_id", "left").join(devices, "device_id", "left")


def recorded_frames(files: DataFrame) -> DataFrame:
    """Recorded files with their depth decoded as capture files are, and intrinsics in pixels."""
    return cp.with_pixel_intrinsics(cp.decode_captures(files.withColumnRenamed("depth", "content")))


def read_image(data: bytes | None) -> np.ndarray | None:
    """The pixels ``[y, x, channel]`` of an image, None if it is missing, no such image or not whole."""
    header = _HEADER.match(data or b"")
    if not header:
        return None
    w, h = int(header[1]), int(header[2])
    return np.frombuffer(data, np.uint8, w * h * 3, header.end()).reshape(h, w, 3) if len(data) == header.end() + w * h * 3 and w * h else None


def write_image(pixels: np.ndarray) -> bytes:
    h, w, _ = pixels.shape
    return b"P6\n%d %d\n255\n" % (w, h) + np.ascontiguousarray(pixels, np.uint8).tobytes()


def read_outline(runs: list[int] | None, width: int, height: int) -> np.ndarray | None:
    """Which pixels ``[x, y]`` lie inside the child; None if the runs are missing or do not add up to the frame."""
    if runs is None or None in runs or min(runs, default=0) < 0 or sum(runs) != width * height:
        return None
    return np.repeat(np.arange(len(runs)) % 2 == 1, runs).reshape(width, height)
