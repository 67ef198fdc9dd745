"""Depth-frame geometry kernels (NumPy, one frame at a time inside a Spark task).

A frame is an array ``d[x, y]`` of metres (0 = no reading) of shape
(width, height), with pixel intrinsics fx, fy, cx, cy and an optional device
pose (quaternion qx qy qz qw and position px py pz).

The pose matrix M (row-major 4x4) holds the transpose of the quaternion's
rotation matrix in its top-left 3x3 block, ``(-px, -py, -pz, 1)`` as its last
row and zeros in the last column of the first three rows; without a pose it is
the identity.  With camera coordinates ``v = (-d (x - cx) / fx, -d (y - cy) / fy, d, 1)``
the world point of a pixel is ``v . M = R v - p``, the rigid motion of the device: the
floor is a level plane and heights come out in metres above it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

FLOOR_NORMAL_MIN = 0.5          # |normal y| above which a smoothed point counts as floor
FLOOR_MARGIN_M = 0.1            # pixels less than this above the floor are floor
SEGMENT_STEP_M = 0.05           # neighbouring depths closer than this join a region
VISIBILITY_MARGIN = 0.05        # share of the frame size a child box must keep from the valid-depth box
RESAMPLE_STEP_M = 0.05          # bilinear samples mixing depths further apart than this are blanked
TRIANGLE_MAX_STEP_M = 0.2       # sum of a triangle's three depth steps must stay under this
TRIANGLE_BORDER_PX = 2

LABEL_OTHER, LABEL_FLOOR, LABEL_INVALID = 0, 1, 3


def grid(depth: np.ndarray, width: int, height: int) -> np.ndarray:
    """A flat frame array (index x * height + y) as a (width, height) grid."""
    return np.asarray(depth, dtype=np.float64).reshape(width, height)


def smooth(d: np.ndarray) -> np.ndarray:
    """Mean of each pixel and its four neighbours (edges repeat); 0 if any of the five is 0."""
    p = np.pad(d, 1, mode="edge")
    c, l, r = p[1:-1, 1:-1], p[:-2, 1:-1], p[2:, 1:-1]
    u, dn = p[1:-1, :-2], p[1:-1, 2:]
    s = (c + l + r + u + dn) / 5.0
    s[(c == 0) | (l == 0) | (r == 0) | (u == 0) | (dn == 0)] = 0.0
    return s


def pose_matrix(pose) -> np.ndarray:
    """The 4x4 pose matrix of a header pose (qx, qy, qz, qw, px, py, pz); identity without a pose."""
    if pose is None:
        return np.eye(4)
    qx, qy, qz, qw, px, py, pz = (float(v) for v in pose)
    n = math.sqrt(qx * qx + qy * qy + qz * qz + qw * qw)
    if n > 0:
        qx, qy, qz, qw = qx / n, qy / n, qz / n, qw / n
    r = np.array([[1 - 2 * (qy * qy + qz * qz), 2 * (qx * qy - qz * qw), 2 * (qx * qz + qy * qw)],
                  [2 * (qx * qy + qz * qw), 1 - 2 * (qx * qx + qz * qz), 2 * (qy * qz - qx * qw)],
                  [2 * (qx * qz - qy * qw), 2 * (qy * qz + qx * qw), 1 - 2 * (qx * qx + qy * qy)]])
    m = np.zeros((4, 4))
    m[:3, :3] = r.T
    m[3, :3] = (-px, -py, -pz)
    m[3, 3] = 1.0
    return m


def world_points(d: np.ndarray, fx: float, fy: float, cx: float, cy: float, m: np.ndarray) -> np.ndarray:
    """World points (width, height, 3) of every pixel, y up."""
    w, h = d.shape
    x = np.arange(w, dtype=np.float64)[:, None]
    y = np.arange(h, dtype=np.float64)[None, :]
    v = (-d * (x - cx) / fx, -d * (y - cy) / fy, d)
    out = [v[0] * m[0, j] + v[1] * m[1, j] + v[2] * m[2, j] + m[3, j] for j in range(3)]
    return np.stack(out, axis=-1)


def normals(p: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """(P - P[x-1]) x (P - P[y-1]) / its L1 norm; zero on the first row and column and at invalid pixels."""
    n = np.zeros_like(p)
    a = p[1:, 1:] - p[:-1, 1:]
    b = p[1:, 1:] - p[1:, :-1]
    c = np.cross(a, b)
    l1 = np.abs(c).sum(axis=-1, keepdims=True)
    ok = (valid[1:, 1:] & valid[:-1, 1:] & valid[1:, :-1])[..., None] & (l1 > 0)
    n[1:, 1:] = np.where(ok, c / np.where(l1 > 0, l1, 1.0), 0.0)
    return n


def floor_level(sp: np.ndarray, svalid: np.ndarray) -> tuple[float | None, int]:
    """Median world y of smoothed points whose normal is mostly vertical."""
    nrm = normals(sp, svalid)
    sel = svalid & (np.abs(nrm[..., 1]) > FLOOR_NORMAL_MIN)
    ys = sp[..., 1][sel]
    return (float(np.median(ys)) if ys.size else None), int(ys.size)


def components(mask: np.ndarray, d: np.ndarray, step: float = SEGMENT_STEP_M) -> np.ndarray:
    """Four-connected component root (smallest flat index) of each masked pixel, -1 elsewhere."""
    w, h = mask.shape
    idx = np.arange(w * h).reshape(w, h)
    ex = mask[:-1, :] & mask[1:, :] & (np.abs(d[:-1, :] - d[1:, :]) < step)
    ey = mask[:, :-1] & mask[:, 1:] & (np.abs(d[:, :-1] - d[:, 1:]) < step)
    a = np.concatenate([idx[:-1, :][ex], idx[:, :-1][ey]])
    b = np.concatenate([idx[1:, :][ex], idx[:, 1:][ey]])
    parent = np.arange(w * h)
    while True:
        pa_, pb_ = parent[a], parent[b]
        lo = np.minimum(pa_, pb_)
        before = parent.copy()
        np.minimum.at(parent, pa_, lo)
        np.minimum.at(parent, pb_, lo)
        while True:
            nxt = parent[parent]
            if np.array_equal(nxt, parent):
                break
            parent = nxt
        if np.array_equal(parent, before):
            break
    roots = parent.reshape(w, h)
    return np.where(mask, roots, -1)


def region_boxes(roots: np.ndarray) -> pd.DataFrame:
    """Pixel count and bounding box of each component root."""
    w, h = roots.shape
    xs, ys = np.nonzero(roots >= 0)
    if xs.size == 0:
        return pd.DataFrame(columns=["region", "n_pixels", "min_x", "min_y", "max_x", "max_y"])
    df = pd.DataFrame({"region": roots[xs, ys], "x": xs, "y": ys})
    g = df.groupby("region", sort=True).agg(n_pixels=("x", "size"), min_x=("x", "min"), min_y=("y", "min"),
                                            max_x=("x", "max"), max_y=("y", "max")).reset_index()
    return g


def analyse_frame(d: np.ndarray, fx, fy, cx, cy, pose) -> dict:
    """Floor, pixel labels, regions, child choice and height of one frame (all geometry steps at once)."""
    w, h = d.shape
    out = {"floor": None, "n_floor_points": 0, "labels": None, "n_floor": 0, "n_invalid": 0, "n_other": 0,
           "child_distance": None, "regions": [], "child_region": None, "fully_visible": None,
           "height_cm": None, "reject_reason": None}
    if fx is None or fy is None or cx is None or cy is None:
        out["reject_reason"] = "no_intrinsics"
        return out
    m = pose_matrix(pose)
    s = smooth(d)
    svalid = s > 0
    sp = world_points(s, fx, fy, cx, cy, m)
    floor, n_fp = floor_level(sp, svalid)
    out["floor"], out["n_floor_points"] = floor, n_fp
    labels = np.full(d.shape, LABEL_OTHER, dtype=np.int32)
    labels[~svalid] = LABEL_INVALID
    if floor is not None:
        labels[(sp[..., 1] - floor) < FLOOR_MARGIN_M] = LABEL_FLOOR
    out["labels"] = labels.ravel()
    out["n_floor"] = int((labels == LABEL_FLOOR).sum())
    out["n_invalid"] = int((labels == LABEL_INVALID).sum())
    other = labels == LABEL_OTHER
    out["n_other"] = int(other.sum())
    if other.any():
        out["child_distance"] = float(d[other].min())
    if floor is None:
        out["reject_reason"] = "no_floor"
        return out
    roots = components(other & (d > 0), d)
    boxes = region_boxes(roots)
    if len(boxes):
        longer = np.maximum(boxes["max_x"] - boxes["min_x"], boxes["max_y"] - boxes["min_y"])
        boxes = boxes[longer > w / 4.0]
    out["regions"] = [{k: int(v) for k, v in r.items()} for r in boxes.to_dict("records")]
    if not len(boxes):
        out["reject_reason"] = "no_child"
        return out
    ccx, ccy = w / 2.0, h / 2.0
    dist = ((boxes["min_x"] - ccx) ** 2 + (boxes["min_y"] - ccy) ** 2
            + (boxes["max_x"] - ccx) ** 2 + (boxes["max_y"] - ccy) ** 2).to_numpy()
    child = boxes.iloc[int(np.argmin(dist))]
    out["child_region"] = int(child["region"])
    vx, vy = np.nonzero(d > 0)
    margin = VISIBILITY_MARGIN * max(w, h)
    visible = bool(child["min_x"] - vx.min() >= margin and child["min_y"] - vy.min() >= margin
                   and vx.max() - child["max_x"] >= margin and vy.max() - child["max_y"] >= margin)
    out["fully_visible"] = visible
    if not visible:
        out["reject_reason"] = "not_fully_visible"
        return out
    raw = world_points(d, fx, fy, cx, cy, m)
    top = raw[..., 1][roots == child["region"]].max()
    out["height_cm"] = float((top - floor) * 100.0)
    return out


def camera_angles(pose) -> tuple[float | None, float | None]:
    """Pitch and heading in degrees of the posed camera axis."""
    m = pose_matrix(pose)

    def t(v):
        w_ = m @ np.array([v[0], v[1], v[2], 1.0])
        s = abs(w_[3]) or 1.0
        return np.array([w_[0] / s, w_[1] / s, w_[2]])

    c, f = t((0.0, 0.0, 0.0)), t((0.0, 0.0, 1.0))
    arg = c[1] - f[1]
    pitch = math.degrees(math.asin(arg)) if -1.0 <= arg <= 1.0 else None
    heading = math.degrees(math.atan2(c[0] - f[0], c[2] - f[2])) - 90.0
    return pitch, heading


def resample(d: np.ndarray, new_w: int, new_h: int, step: float = RESAMPLE_STEP_M) -> np.ndarray:
    """Bilinear resize; a sample whose four sources differ by more than ``step`` becomes 0."""
    w, h = d.shape
    sx, sy = new_w / w, new_h / h
    u = np.arange(new_w) / sx
    v = np.arange(new_h) / sy
    u = np.where(u + 1 >= w - 1, w - 2, u)
    v = np.where(v + 1 >= h - 1, h - 2, v)
    a, b = np.floor(u).astype(int), np.floor(v).astype(int)
    mx, my = (u - a)[:, None], (v - b)[None, :]
    d00, d10 = d[a][:, b], d[a + 1][:, b]
    d01, d11 = d[a][:, b + 1], d[a + 1][:, b + 1]
    val = d00 * (1 - mx) * (1 - my) + d10 * mx * (1 - my) + d01 * (1 - mx) * my + d11 * mx * my
    stack = np.stack([d00, d10, d01, d11])
    val[(stack.max(axis=0) - stack.min(axis=0)) > step] = 0.0
    return val


def triangulate(d: np.ndarray, border: int = TRIANGLE_BORDER_PX, max_step: float = TRIANGLE_MAX_STEP_M):
    """Vertices (valid pixels inside the border, numbered by x then y) and triangles per cell."""
    w, h = d.shape
    inside = np.zeros_like(d, dtype=bool)
    inside[border:w - border, border:h - border] = True
    vmask = inside & (d > 0)
    index = np.full(d.shape, -1, dtype=np.int64)
    index[vmask] = np.arange(int(vmask.sum()))
    faces = []
    a, b = index[:-1, :-1], index[1:, :-1]
    c, e = index[:-1, 1:], index[1:, 1:]
    da, db, dc, de = d[:-1, :-1], d[1:, :-1], d[:-1, 1:], d[1:, 1:]
    t1 = (a >= 0) & (b >= 0) & (c >= 0) & ((np.abs(da - db) + np.abs(db - dc) + np.abs(dc - da)) < max_step)
    t2 = (b >= 0) & (e >= 0) & (c >= 0) & ((np.abs(db - de) + np.abs(de - dc) + np.abs(dc - db)) < max_step)
    for mask, p, q, r in ((t1, a, b, c), (t2, b, e, c)):
        faces.append(np.stack([p[mask], q[mask], r[mask]], axis=1))
    f = np.concatenate(faces) if faces else np.zeros((0, 3), np.int64)
    return index, f


def box_blur(d: np.ndarray, half: int) -> np.ndarray:
    """Mean over a (2 half + 1) square window, edges repeated."""
    k = 2 * half + 1
    p = np.pad(d, half, mode="edge")
    c = p.cumsum(0).cumsum(1)
    c = np.pad(c, ((1, 0), (1, 0)))
    s = c[k:, k:] - c[:-k, k:] - c[k:, :-k] + c[:-k, :-k]
    return s / (k * k)


def knn_grid(points: np.ndarray, k: int, max_pairs: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Exact k nearest neighbours (self included, ties by lower index) of each point.

    Multi-level grid search: points are hashed into cubic cells; a point compares
    only with the points of the 27 cells around its own, which is exact when its
    k-th distance is below the cell size (any point outside is at least one cell
    away).  Points that fail move to the next level with cells twice as large.
    Each level is vectorised: the candidate lists of all query points are laid
    out as one flat array (in chunks of at most ``max_pairs`` pairs), and one
    lexicographic sort by (query, distance, index) gives every point's nearest.
    """
    n = len(points)
    kk = min(k, n)
    if n == 0 or kk == 0:
        return np.zeros((n, 0), np.int64), np.zeros((n, 0))
    lo = points.min(0)
    extent = float(max(np.max(points.max(0) - lo), 1e-9))
    # Start where a point's own cell holds about k / 2 points on average.
    cell = extent
    for _ in range(80):
        _, occ = np.unique(_cell_keys(points, lo, cell), return_counts=True)
        if float((occ.astype(np.float64) ** 2).sum()) / n <= kk / 2 or cell < 1e-9:
            break
        cell /= 2.0
    nbr_idx = np.zeros((n, kk), np.int64)
    nbr_dist = np.zeros((n, kk))
    todo = np.arange(n)
    offsets = np.array([(i, j, l) for i in (-1, 0, 1) for j in (-1, 0, 1) for l in (-1, 0, 1)], dtype=np.int64)
    while todo.size:
        final = cell > 2 * extent
        if final:
            cells = np.zeros((n, 3), np.int64)
        else:
            cells = np.floor((points - lo) / cell).astype(np.int64)
        keys = _pack(cells)
        order = np.argsort(keys, kind="stable")
        skeys = keys[order]
        qkeys = _pack((cells[todo][:, None, :] + offsets[None, :, :]).reshape(-1, 3)).reshape(len(todo), 27)
        if final:
            qkeys = qkeys[:, 13:14]                      # one cell holds everything
        starts = np.searchsorted(skeys, qkeys, "left")
        counts = np.searchsorted(skeys, qkeys, "right") - starts
        totals = counts.sum(axis=1)
        failed = [todo[totals < kk]]
        ok = totals >= kk
        q_all, st_all, ct_all, tot_all = todo[ok], starts[ok], counts[ok], totals[ok]
        bounds = np.searchsorted(np.cumsum(tot_all), np.arange(0, int(tot_all.sum()) + max_pairs, max_pairs),
                                 side="right")
        bounds = np.unique(np.clip(np.append(bounds, len(q_all)), 0, len(q_all)))
        prev = 0
        for b in bounds:
            if b <= prev:
                continue
            b = max(b, prev + 1)
            q, st, ct = q_all[prev:b], st_all[prev:b].ravel(), ct_all[prev:b].ravel()
            prev = b
            m = int(ct.sum())
            seg = np.repeat(np.arange(len(ct)), ct)
            pos = np.arange(m) - np.repeat(np.cumsum(ct) - ct, ct) + st[seg]
            cand = order[pos]
            qi = seg // qkeys.shape[1]
            dist = np.sqrt(((points[q[qi]] - points[cand]) ** 2).sum(axis=1))
            sel_idx, sel_dist = _select_nearest(qi, dist, cand, len(q), kk, max_pairs)
            nbr_idx[q] = sel_idx
            nbr_dist[q] = sel_dist
            if not final:
                failed.append(q[sel_dist[:, -1] >= cell])
        todo = np.concatenate(failed) if failed else np.zeros(0, np.int64)
        if final:
            break
        cell *= 2.0
    return nbr_idx, nbr_dist


def _select_nearest(qi: np.ndarray, dist: np.ndarray, cand: np.ndarray, nq: int, kk: int, max_pairs: int):
    """The ``kk`` smallest (distance, index) candidates of each query, sorted.

    Candidates arrive grouped by query (``qi`` non-decreasing).  They are laid
    into a padded (query x candidate) matrix and the k-th distance is found with a
    partial partition; rows with exact ties at the k-th distance, and matrices too
    uneven to pad, fall back to a full lexicographic sort.
    """
    counts = np.bincount(qi, minlength=nq)
    width = int(counts.max())
    if nq * width > 4 * max_pairs:
        o = np.lexsort((cand, dist, qi))
        first = np.searchsorted(qi[o], np.arange(nq), "left")
        take = first[:, None] + np.arange(kk)[None, :]
        return cand[o][take], dist[o][take]
    row_start = np.cumsum(counts) - counts
    col = np.arange(len(qi)) - row_start[qi]
    d = np.full((nq, width), np.inf)
    c = np.full((nq, width), np.iinfo(np.int64).max, dtype=np.int64)
    d[qi, col] = dist
    c[qi, col] = cand
    kth = np.partition(d, kk - 1, axis=1)[:, kk - 1]
    below = d < kth[:, None]
    at = d == kth[:, None]
    simple = (below.sum(axis=1) + at.sum(axis=1)) == kk
    out_idx = np.empty((nq, kk), np.int64)
    out_dist = np.empty((nq, kk))
    rows = np.nonzero(simple)[0]
    if rows.size:
        mask = (below | at)[rows]
        ds = d[rows][mask].reshape(len(rows), kk)
        cs = c[rows][mask].reshape(len(rows), kk)
        order = np.lexsort((cs, ds), axis=1)
        out_idx[rows] = np.take_along_axis(cs, order, 1)
        out_dist[rows] = np.take_along_axis(ds, order, 1)
    rest = np.nonzero(~simple)[0]
    if rest.size:
        order = np.lexsort((c[rest], d[rest]), axis=1)[:, :kk]
        out_idx[rest] = np.take_along_axis(c[rest], order, 1)
        out_dist[rest] = np.take_along_axis(d[rest], order, 1)
    return out_idx, out_dist


def _pack(cells: np.ndarray) -> np.ndarray:
    cells = np.atleast_2d(cells)
    return (cells[:, 0] * 2_000_003 + cells[:, 1]) * 2_000_029 + cells[:, 2]


def _cell_keys(points: np.ndarray, lo: np.ndarray, cell: float) -> np.ndarray:
    return _pack(np.floor((points - lo) / cell).astype(np.int64))


HEAD_RADIUS_M, EYES_RADIUS_M = 0.3, 0.15    # distance (sum of absolute differences) from the head top or from between the eyes
BLUR_HALF_WIDTH_PX = 10


def neighbourhood_mean(d: np.ndarray, half: int) -> np.ndarray:
    """Mean over the pixels of the frame up to ``half`` away in x and y."""
    inside = box_blur(np.pad(np.ones_like(d), half), half)[half:-half, half:-half]
    return box_blur(np.pad(d, half), half)[half:-half, half:-half] / inside


def head_top(d: np.ndarray, points: np.ndarray, camera, pose) -> np.ndarray | None:
    """The world point of the child's highest pixel, None if no child is found."""
    info = analyse_frame(d, *camera, pose)
    if info["child_region"] is None:
        return None
    child = components((info["labels"].reshape(d.shape) == LABEL_OTHER) & (d > 0), d) == info["child_region"]
    heights = np.where(child, points[..., 1], -np.inf)
    return points[np.unravel_index(np.argmax(heights), heights.shape)]


def anonymize(d: np.ndarray, camera, pose, eyes=(), boxes=()) -> tuple[np.ndarray, int]:
    """The frame with faces hidden, and how many pixels that are.

    Hidden are the face boxes (top, right, bottom, left; right and bottom exclusive) and what lies
    around the middle of each person's eyes (``eyes``: x and y of both, in pixels); without eyes,
    the surroundings of the child's highest point.  Hidden pixels get the mean depth around them.
    """
    w, h = d.shape
    hidden = np.zeros(d.shape, bool)
    for top, right, bottom, left in boxes:
        hidden[max(left, 0):max(right, 0), max(top, 0):max(bottom, 0)] = True
    if None not in camera:
        points = world_points(d, *camera, pose_matrix(pose))
        pairs = [e for e in eyes if all(0 <= x < w and 0 <= y < h for x, y in (e[:2], e[2:]))]
        found = lift_keypoints(d, np.zeros_like(d), *camera, pose, None, np.ravel([(e[0], e[2]) for e in pairs]), np.ravel([(e[1], e[3]) for e in pairs]))
        centres = [(np.add(a[2:5], b[2:5]) / 2, EYES_RADIUS_M) for a, b in zip(found[::2], found[1::2]) if a and b]
        if not centres and (top := head_top(d, points, camera, pose)) is not None:
            centres = [(top, HEAD_RADIUS_M)]
        for centre, radius in centres:
            hidden |= (np.abs(points - centre).sum(axis=-1) < radius) & (d > 0)
    return np.where(hidden, neighbourhood_mean(d, BLUR_HALF_WIDTH_PX), d), int(hidden.sum())


def augment(d: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, list[str]]:
    """One random augmentation of a frame: flip, small turn, gain, crop, blur, then dropout or noise."""
    w, h = d.shape
    ops = []
    out = d
    if rng.random() < 0.5:
        out = out[::-1, :].copy()
        ops.append("flip")
    angle = rng.uniform(-10.0, 10.0)
    if abs(angle) > 0.5:
        a = math.radians(angle)
        xs, ys = np.meshgrid(np.arange(w) - (w - 1) / 2, np.arange(h) - (h - 1) / 2, indexing="ij")
        sx = np.round(np.cos(a) * xs + np.sin(a) * ys + (w - 1) / 2).astype(int)
        sy = np.round(-np.sin(a) * xs + np.cos(a) * ys + (h - 1) / 2).astype(int)
        inside = (sx >= 0) & (sx < w) & (sy >= 0) & (sy < h)
        turned = np.zeros_like(out)
        turned[inside] = out[sx[inside], sy[inside]]
        out = turned
        ops.append(f"turn{angle:+.1f}")
    gain = rng.uniform(0.95, 1.1)
    out = out * gain
    ops.append(f"gain{gain:.3f}")
    cw, ch = int(round(w * rng.uniform(0.0, 0.02))), int(round(h * rng.uniform(0.0, 0.02)))
    if cw or ch:
        ox, oy = rng.integers(0, cw + 1), rng.integers(0, ch + 1)
        out = resample(out[ox:w - cw + ox, oy:h - ch + oy], w, h)
        ops.append("crop")
    if rng.random() < 0.3:
        valid = out > 0
        out = np.where(valid, box_blur(out, 1), 0.0)
        ops.append("blur")
    if rng.random() < 0.5:
        out = np.where(rng.random(out.shape) < 0.05, 0.0, out)
        ops.append("dropout")
    else:
        out = np.where(out > 0, out + rng.normal(0.0, 0.01, out.shape), 0.0)
        ops.append("noise")
    return out, ops


def lift_keypoints(d: np.ndarray, conf: np.ndarray, fx, fy, cx, cy, pose, floor: float | None,
                   kx: np.ndarray, ky: np.ndarray, min_depth: float = 0.2):
    """For each keypoint (depth-pixel coordinates), the pixel with depth >= ``min_depth`` minimising
    ``trunc(L1 pixel distance + 10 * depth)``, lowest (x, y) on ties, and its world point above the floor."""
    w, h = d.shape
    xs, ys = np.nonzero(d >= min_depth)          # sorted by x, then y
    if xs.size == 0:
        return [None] * len(kx)
    p = world_points(d, fx, fy, cx, cy, pose_matrix(pose))
    out = []
    for x0, y0 in zip(kx, ky):
        cost = np.trunc(np.abs(xs - x0) + np.abs(ys - y0) + 10.0 * d[xs, ys])
        i = int(np.argmin(cost))                  # first minimum = lowest (x, y)
        px, py = int(xs[i]), int(ys[i])
        wp = p[px, py]
        out.append((px, py, float(wp[0]), float(wp[1] - (floor or 0.0)), float(wp[2]), float(conf[px, py]),
                    float(abs(px - x0) + abs(py - y0))))
    return out


def capture_conditions(d: np.ndarray, fx, fy, cx, cy, pose) -> tuple[float | None, float | None]:
    """Height of the camera above the floor and the least depth of anything standing on it, in metres."""
    s = smooth(d)
    p = world_points(s, fx, fy, cx, cy, pose_matrix(pose))
    floor, _ = floor_level(p, s > 0)
    if floor is None:
        return None, None
    above = (s > 0) & (p[..., 1] - floor >= FLOOR_MARGIN_M)
    return -float(pose[5]) - floor, float(d[above].min()) if above.any() else None


def height_from_mask(d: np.ndarray, mask: np.ndarray, fx, fy, cx, cy, pose, floor: float | None,
                     pitch_deg: float | None) -> tuple[float | None, str | None]:
    """Height from a supplied person mask (mask grid ``mask[x, y]``, any size).

    Rejects a mask touching the first column.  The depth is resampled to the mask
    size, every mask pixel is placed at the child distance (the least depth under
    the mask) and the highest of those points above the floor gives the height,
    corrected for camera pitch: ``(1 + 0.05 sin(pitch)) * (top - floor) * 100 + 0.25``.
    """
    if floor is None:
        return None, "no_floor"
    mw, mh = mask.shape
    sel = mask > 0.5
    if not sel.any():
        return None, "empty_mask"
    if sel[0, :].any():
        return None, "mask_at_edge"
    w, h = d.shape
    r = resample(d, mw, mh) if (mw, mh) != (w, h) else d
    under = r[sel & (r > 0)]
    if under.size == 0:
        return None, "no_depth_under_mask"
    dist = float(under.min())
    sx, sy = mw / w, mh / h
    flat = np.full(mask.shape, dist)
    p = world_points(flat, fx * sx, fy * sy, (cx - w / 2) * sx + mw / 2, (cy - h / 2) * sy + mh / 2, pose_matrix(pose))
    top = p[..., 1][sel].max()
    tilt = 1 + 0.05 * math.sin(math.radians(pitch_deg or 0.0))
    return float(tilt * (top - floor) * 100 + 0.25), None


def pca_normals(points: np.ndarray, k: int = 30, radius: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Unit normals from the up to ``k`` nearest neighbours within ``radius`` (the point included):
    the eigenvector of the smallest eigenvalue of their covariance.  Returns normals and neighbour counts;
    points with fewer than 3 neighbours get a zero normal."""
    n = len(points)
    if n == 0:
        return np.zeros((0, 3)), np.zeros(0, np.int64)
    idx, dist = knn_grid(points, k)
    inside = dist <= radius
    counts = inside.sum(axis=1)
    nb = points[idx]                                              # (n, k, 3)
    w = inside[..., None].astype(np.float64)
    mean = (nb * w).sum(axis=1) / np.maximum(counts, 1)[:, None]
    centred = (nb - mean[:, None, :]) * w
    cov = np.einsum("nki,nkj->nij", centred, centred) / np.maximum(counts, 1)[:, None, None]
    _, vecs = np.linalg.eigh(cov)
    normals = vecs[:, :, 0]
    normals[counts < 3] = 0.0
    return normals, counts
