"""Nearest neighbours by cosine, with vantage-point trees over shards.

Vectors are dealt into shards; each shard gets a vantage-point tree: a node splits
its vectors by their distance to one of them.  A search skips the side of a node that
the triangle inequality rules out.  ``relax`` makes it skip more: a side goes when its
least possible distance times ``relax`` exceeds the distance of the k-th best so far.
With a factor of one the search is exact.  Queries visit every shard, and the best of
all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.session import ship_package

LEAF = 128


class Tree:
    """A vantage-point tree over distinct unit vectors."""

    def __init__(self, unit: np.ndarray, seed: int = 5):
        self.unit, self.rng = unit, np.random.default_rng(seed)
        self.root = self._grow(np.arange(len(unit)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = int(self.rng.choice(rows))
        far = self._distance(self.unit[rows] @ self.unit[point])
        middle = np.median(far)
        inside = far <= middle
        if inside.all():
            return rows
        return point, float(middle), self._grow(rows[inside]), self._grow(rows[~inside])

    @staticmethod
    def _distance(cosine: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * cosine))

    def search(self, queries: np.ndarray, k: int, relax: float) -> np.ndarray:
        """Rows of the k nearest found for each query, -1 where there are fewer."""
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), -1)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                cosine = np.concatenate([best[who], queries[who] @ self.unit[node].T], 1)
                names = np.concatenate([rows[who], np.broadcast_to(node, (len(who), len(node)))], 1)
                top = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                best[who], rows[who] = np.take_along_axis(cosine, top, 1), np.take_along_axis(names, top, 1)
                return
            point, middle, near, far = node
            gap = self._distance(queries[who] @ self.unit[point]) - middle
            for first, second, side in ((near, far, gap <= 0), (far, near, gap > 0)):
                mine = who[side]
                visit(first, mine)
                worst = best[mine].min(1)
                visit(second, mine[~(np.abs(gap[side]) * relax > np.where(np.isfinite(worst), self._distance(worst), np.inf))])

        visit(self.root, np.arange(len(queries)))
        return rows


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.3, shard_rows: int = 8192,
            id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows of ``vectors`` nearest to each query by cosine: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``id`` and an array column of one length.  A query is
    never its own neighbour (equal ids).  Ties go to the smaller id.  Vectors that are
    null, zero or hold null or non-finite components take no part.  Rows that repeat an
    id and vector count once.  ``score`` is the cosine of the original vectors in double
    precision.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    clean = lambda df: df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).filter(
        F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    data, asked = clean(vectors), clean(queries)
    shards = max(1, -(-data.count() // shard_rows))
    rows = (data.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), "id", "v")
            .union(asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1), "id", "v")))

    def answer(ids, v, tree, keep, asked_ids, q):
        found = tree.search(_unit(q), min(k + 1, len(v)), relax)
        out = []
        for who, row, x in zip(asked_ids.tolist(), found, q):
            row = row[row >= 0]
            near = v[row]
            scores = (near * x).sum(1) / (np.sqrt((near * near).sum(1)) * np.sqrt((x * x).sum()))
            hits = sorted((-s, i) for s, r in zip(scores.tolist(), row.tolist()) for i in keep[r] if i != who)
            out += [(who, i, -s) for s, i in hits[:k]]
        who, near, score = zip(*out) if out else ([], [], [])
        return pa.record_batch({"query_id": pa.array(who, pa.int64()), "vec_id": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())})

    def run(batches):
        shard, parts, index = None, [], None

        def build():
            ids, v = np.concatenate([i for i, _ in parts]), np.concatenate([x for _, x in parts])
            v, place = np.unique(v, axis=0, return_inverse=True)
            keep: list[list[int]] = [[] for _ in v]
            for i, p in sorted(set(zip(ids.tolist(), place.ravel().tolist()))):
                if len(keep[p]) <= k:
                    keep[p].append(i)
            return ids, v, Tree(_unit(v)), keep

        for batch in batches:
            number, kind = batch["shard"].to_numpy(), batch["kind"].to_numpy()
            cuts = np.flatnonzero(np.diff(number * 2 + kind)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(number)]):
                if b <= a:
                    continue
                ids, v = batch["id"].to_numpy()[a:b], _matrix(batch["v"].slice(a, b - a))
                if number[a] != shard:
                    shard, parts, index = number[a], [], None
                if kind[a] == 0:
                    parts.append((ids, v))
                elif parts:
                    index = index or build()
                    yield answer(*index, ids, v)

    found = rows.repartition(shards, "shard").sortWithinPartitions("shard", "kind").mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
