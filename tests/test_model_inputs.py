"""Operators fed by model outputs (heatmaps, colour pixels, person masks), on rows built by the test."""

import numpy as np
import pytest
from growthlens.plans import depth as pd_


def test_height_from_a_supplied_mask(spark, mini):
    frames = pd_.ingest_depth_captures(spark, mini)
    masks = spark.createDataFrame(
        [("scans/q-1/100/depth_q-1_1622541600000_100_001.depth", 6, 4, [0.0] * 4 + [0.0, 1.0, 1.0, 0.0] * 5),
         ("scans/q-1/200/depth_q-1_1622545200000_200_001.depth", 6, 4, [1.0] * 24)],
        "file_path string, mask_width int, mask_height int, mask array<double>")
    got = {r.file_path: r for r in pd_.height_from_masks(frames, masks).collect()}
    edge = got["scans/q-1/200/depth_q-1_1622545200000_200_001.depth"]
    assert edge.height_cm is None and edge.reject_reason in ("mask_at_edge", "no_floor")
