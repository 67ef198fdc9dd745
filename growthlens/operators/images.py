"""Blurring boxes of colour images and random changes to training frames."""

from __future__ import annotations

import math

import numpy as np

from growthlens.operators.depth import resample


def _smoothing(length: int, sigma: float, taps: int) -> np.ndarray:
    """The matrix that smooths a line of pixels, mirrored at its ends without repeating the end pixel."""
    reach = np.arange(taps) - taps // 2
    weight = np.exp(-reach ** 2 / (2 * sigma ** 2))
    source = np.abs(np.arange(length)[:, None] + reach) % max(2 * length - 2, 1)
    source = np.minimum(source, 2 * length - 2 - source) if length > 1 else source * 0
    out = np.zeros((length, length))
    np.add.at(out, (np.arange(length)[:, None].repeat(taps, 1), source), weight / weight.sum())
    return out


def blur_boxes(pixels: np.ndarray, boxes: list[tuple[int, int, int, int]], sigma: float = 30.0, taps: int = 99) -> np.ndarray:
    """The image ``[y, x, channel]`` with a Gaussian blur inside each box (top, right, bottom, left), one after another.

    A box is cut at the image's edges and sees only its own pixels.
    """
    out = pixels.copy()
    for top, right, bottom, left in boxes:
        part = np.s_[max(top, 0):max(bottom, 0), max(left, 0):max(right, 0)]
        box = out[part].astype(np.float64)
        if box.size:
            down, across = _smoothing(box.shape[0], sigma, taps), _smoothing(box.shape[1], sigma, taps)
            out[part] = np.rint(np.einsum("ab,bcd,ec->aed", down, box, across, optimize=True)).clip(0, 255)
    return out


def vary(frame: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, bool, float, float]:
    """A frame ``[x, y]`` changed at random: the result, whether it was mirrored, its turn in degrees and its gain.

    Also cropped or padded by up to 2 %, blurred a little and, half the time, given dropout or
    noise.  Pixels without a reading stay without one.
    """
    w, h = frame.shape
    mirrored, angle = bool(rng.random() < 0.5), float(rng.uniform(-10, 10))
    gain = float(rng.uniform(0.95, 1.1)) if rng.random() < 0.5 else 1.0
    out = (frame[::-1] if mirrored else frame) * gain
    turn = math.radians(angle)
    x, y = np.meshgrid(np.arange(w) - (w - 1) / 2, np.arange(h) - (h - 1) / 2, indexing="ij")
    sx = np.rint(math.cos(turn) * x + math.sin(turn) * y + (w - 1) / 2).astype(int)
    sy = np.rint(math.cos(turn) * y - math.sin(turn) * x + (h - 1) / 2).astype(int)
    inside = (sx >= 0) & (sx < w) & (sy >= 0) & (sy < h)
    out = np.where(inside, out[sx.clip(0, w - 1), sy.clip(0, h - 1)], 0.0)
    dx, dy = np.rint(rng.uniform(-0.02, 0.02, 2) * (w, h)).astype(int)
    out = np.pad(out, ((max(dx, 0),) * 2, (max(dy, 0),) * 2))[max(-dx, 0):w + 2 * max(dx, 0) - max(-dx, 0), max(-dy, 0):h + 2 * max(dy, 0) - max(-dy, 0)]
    out = resample(out, w, h, step=math.inf) if dx or dy else out
    sigma, read = rng.uniform(0, 1), out > 0
    if sigma > 0.1:
        out = np.where(read, _smoothing(w, sigma, 7) @ out @ _smoothing(h, sigma, 7).T, 0.0)
    if rng.random() < 0.5:
        dropped = rng.random() < 0.5
        out = np.where(rng.random(out.shape) < 0.05, 0.0, out) if dropped else np.where(read, np.maximum(out + rng.normal(0, 0.002, out.shape), 0), 0.0)
    return out, mirrored, angle, gain
