"""Exact nearest neighbours among points of any number, by pivots and the triangle inequality.

Every point belongs to the cell of its nearest pivot.  A point first looks in its own cell;
the distance of its k-th find, or the radii and sizes of all cells, bound how far its
neighbours can be, and only cells that reach within that bound are searched after that.
Cells are searched in parts of bounded size.  Equal points are searched once, and of each
group of them only the first few can be anyone's neighbours, so copies add no work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.ordering import seeded_hash
from growthlens.operators.frames import map_in_arrow
from growthlens.session import written

_FOUND = "v long, id long, distance double"


def _matrix(column) -> np.ndarray:
    """A column of equally long lists of doubles as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[None, :, i]) ** 2
    return np.sqrt(total)


def _nearest(points: pa.Table, asked: pa.Table, k: int, block: int = 256) -> pa.Table:
    """The k nearest points of each asked vector, by distance and then identifier."""
    out = [[], [], []]
    if len(points) and len(asked):
        ids, at, v, vectors = points["id"].to_numpy(), _matrix(points["features"]), asked["v"].to_numpy(), _matrix(asked["features"])
        for i in range(0, len(v), block):
            d = _distances(vectors[i:i + block], at)
            last = np.partition(d, min(k, d.shape[1]) - 1, axis=1)[:, min(k, d.shape[1]) - 1]
            q, p = np.nonzero(d <= last[:, None])
            order = np.lexsort((ids[p], d[q, p], q))
            q, p = q[order], p[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            for column, values in zip(out, (v[i + q[best]], ids[p[best]], d[q[best], p[best]])):
                column.append(values)
    join = lambda c, dtype: np.concatenate(c).astype(dtype) if c else np.zeros(0, dtype)
    return pa.table({"v": join(out[0], np.int64), "id": join(out[1], np.int64), "distance": join(out[2], np.float64)})


def nearest_others(points: DataFrame, asked: DataFrame, k: int = 5, pivots: int = 256, part: int = 20_000) -> DataFrame:
    """The ``k`` nearest other points of each asked one: ``id``, ``rank`` from 1, ``other`` and ``distance``.

    points: ``id`` (unique long) and ``features`` (array of doubles, all of one length); asked:
    ``id`` of some of them.  Euclidean distance; equal distances go by the smaller identifier.
    All others, if there are fewer than k.  pivots: number of cells; part: points a task compares at once.
    """
    copies = Window.partitionBy("features")
    ranked = written(points.select("id", "features").withColumn("copy", F.row_number().over(copies.orderBy("id"))).filter(F.col("copy") <= k + 1))
    first = ranked.filter("copy = 1").select(F.col("id").alias("v"), "features")
    centres = np.array([r.features for r in first.orderBy(seeded_hash(1, "features"), "v").limit(pivots).select("features").collect()])
    if not len(centres):
        return points.sparkSession.createDataFrame([], "id long, rank int, other long, distance double")

    def place(batches):
        for batch in batches:
            d = _distances(_matrix(batch["features"]), centres)
            cell = d.argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(d[np.arange(len(cell)), cell])],
                                  names=[*batch.schema.names, "cell", "reach"])

    cells = written(map_in_arrow(ranked.select("id", "features"), place, "id long, features array<double>, cell int, reach double"))
    sizes = {r.cell: (r.n, r.reach) for r in cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("reach").alias("reach")).collect()}
    count = np.array([sizes.get(c, (0, 0.0))[0] for c in range(len(centres))])
    reach = np.array([sizes.get(c, (0, -np.inf))[1] for c in range(len(centres))])
    parts = np.maximum(1, -(-count // part))

    def visits(own: bool):
        """Sends each vector to the parts of its own cell, or of the other cells within its bound."""
        def run(batches):
            for batch in batches:
                d = _distances(_matrix(batch["features"]), centres)
                home = d.argmin(axis=1)
                go = np.zeros(d.shape, bool)
                go[np.arange(len(d)), home] = True
                if not own:
                    far = d + reach
                    order = far.argsort(axis=1)
                    enough = np.minimum((count[order].cumsum(axis=1) < k + 1).sum(axis=1), len(centres) - 1)
                    bound = np.take_along_axis(far, order, 1)[np.arange(len(d)), enough]
                    bound = np.where(count.sum() > k, np.fmin(bound, batch["bound"].to_numpy(zero_copy_only=False)), np.inf)
                    # A little more than the bound, so that rounding cannot hide a neighbour.
                    go = ~go & (d - reach <= bound[:, None] * (1 + 1e-9) + 1e-12) & (count > 0)
                q, c = np.nonzero(go)
                rows, cell = np.repeat(q, parts[c]), np.repeat(c, parts[c])
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(parts[c]) - parts[c], parts[c])
                taken = batch.select(["v", "features"]).take(pa.array(rows))
                yield pa.record_batch([*taken.columns, pa.array(cell.astype(np.int32)), pa.array(piece.astype(np.int32))],
                                      names=["v", "features", "cell", "piece"])
        return run

    stored = cells.withColumn("piece", F.pmod(F.xxhash64("id"), F.element_at(F.array(*[F.lit(int(p)) for p in parts]), F.col("cell") + 1)).cast("int"))

    def search(vectors: DataFrame, own: bool) -> DataFrame:
        sent = map_in_arrow(vectors, visits(own), "v long, features array<double>, cell int, piece int")
        compare = lambda points, asked: _nearest(points, asked, k + 1)
        return stored.groupBy("cell", "piece").cogroup(sent.groupBy("cell", "piece")).applyInArrow(compare, _FOUND)

    wanted = points.join(asked.select("id").distinct(), "id", "left_semi").select("id", "features").join(first, "features")
    wanted = written(wanted)
    vectors = wanted.select("v", "features").dropDuplicates(["v"])
    best = Window.partitionBy("v").orderBy("distance", "id")
    near = written(search(vectors, own=True).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1))
    bounds = near.filter(F.col("place") == k + 1).select("v", F.col("distance").alias("bound"))
    others = search(vectors.join(bounds, "v", "left"), own=False)
    found = near.drop("place").union(others).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    pairs = wanted.select(F.col("id").alias("asked"), "v").join(found, "v").filter("asked <> id")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy("distance", "id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select(F.col("asked").alias("id"), "rank", F.col("id").alias("other"), "distance")
