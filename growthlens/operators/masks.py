"""Person-mask measures of depth frames and detections: sensor validity and mask coverage.

Masks arrive as tables from a segmentation model: a flat 0/1 (or probability)
array per frame in the frame's index order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_VALID_DEPTH_M = 0.1
DETECTION_SCORE_MIN = 0.8
MASK_PROB_MIN = 0.5


def sensor_validity(frames: DataFrame, masks: DataFrame, scan_col: str = "scan_id") -> DataFrame:
    """Share of person pixels with depth above 0.1 m per frame, averaged per scan (0 without a usable frame)."""
    j = frames.select("file_path", scan_col, "depth").join(masks.select("file_path", "mask"), "file_path")
    person = F.aggregate(F.col("mask"), F.lit(0), lambda acc, m: acc + F.when(m > 0.5, 1).otherwise(0))
    valid = F.aggregate(F.zip_with("mask", "depth", lambda m, d: F.when((m > 0.5) & (d > MIN_VALID_DEPTH_M), 1).otherwise(0)),
                        F.lit(0), lambda acc, v: acc + v)
    per = j.select(scan_col, F.when(person > 0, valid / person).alias("share"))
    return per.groupBy(scan_col).agg(F.coalesce(F.avg("share"), F.lit(0.0)).alias("validity"))


def mask_coverage(detections: DataFrame, min_score: float = DETECTION_SCORE_MIN) -> DataFrame:
    """Per confident person detection: mask area (pixels above 0.5) and its percent of the image."""
    d = detections.filter((F.col("label") == "person") & (F.col("score") >= min_score))
    area = F.size(F.filter("mask", lambda p: p > MASK_PROB_MIN))
    return d.select("image_id", "detection_index", "score", area.alias("area"),
                    (F.lit(100.0) * area / F.size("mask")).alias("percent"))
