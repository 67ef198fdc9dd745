"""A Merkle manifest of a table: one digest that stands for every row, and a short proof per row.

Rows are the leaves of one tree per group, in a given order; the trees' roots are the
leaves of a last tree.  Every level groups up to ``fanout`` consecutive nodes under one
parent: conditional aggregates spread the children into one column per slot, the
columns joined and hashed give the parent, and the columns without a child's own slot
are that child's siblings.

Positions come from range partitions and their sizes, so a group with a third of all
rows is spread like any other, and no task holds more than ``fanout`` children of a
parent at once.  Siblings are handed down per parent, not per row: each step down adds
one entry to the path that all children share.  Every level is written below
``spark.checkpoint.dir``; a lost executor costs at most the level at work.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.session import checkpoint_root

FANOUT = 16


def digest(*columns: Column | str) -> Column:
    """SHA-256 (lowercase hex) of the values, each as byte count, ``:`` and text, or ``-`` for null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its siblings give; equal to the manifest's root only if the row is unchanged."""
    up = lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256)
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def siblings(path: Column | str) -> Column:
    """All siblings of a path as one text, from the leaf's level to the root's, left to right."""
    return F.concat_ws("", F.transform(path, lambda level: F.concat(level["left"], level["right"])))


class _Store:
    """Intermediate tables of one run."""

    def __init__(self, spark):
        self.spark, self.folder, self.count = spark, f"{checkpoint_root(spark)}/manifest-{uuid.uuid4().hex}", 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def _numbered(nodes: DataFrame, order: Sequence[str], store: _Store) -> DataFrame:
    """Add ``pos``, each node's place in its tree, and ``size``, the number of nodes of that tree."""
    keys = ["tree", *order, "tie"]
    placed = store.keep(nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
                        .sortWithinPartitions(*keys).withColumn("nth", F.monotonically_increasing_id())
                        .withColumn("part", F.shiftright("nth", 33)).drop("tie", *order))
    parts = placed.groupBy("tree", "part").agg(F.min("nth").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "part"]).select("tree", "hash", "item", "size", (F.col("nth") + F.col("shift")).alias("pos"))


def _climb(nodes: DataFrame, fanout: int, store: _Store) -> tuple[list[DataFrame], DataFrame]:
    """Each level's parents with their children in slots, and the trees' roots (``tree``, ``hash``)."""
    size, levels = nodes.agg(F.max("size")).first()[0] or 1, []
    while True:
        slot = F.pmod("pos", F.lit(fanout))
        child = F.struct("hash", "item") if "item" in nodes.columns else F.struct("hash")
        children = [F.first(F.when(slot == s, child), ignorenulls=True).alias(f"slot{s}") for s in range(fanout)]
        runs = nodes.groupBy("tree", "size", F.floor(F.col("pos") / fanout).alias("run")).agg(*children)
        together = F.sha2(F.concat_ws("", *[f"slot{s}.hash" for s in range(fanout)]), 256)
        runs = store.keep(runs.withColumn("hash", F.when(F.col("size") == 1, F.col("slot0.hash")).otherwise(together)))
        levels.append(runs)
        nodes = runs.select("tree", F.col("run").alias("pos"), F.ceil(F.col("size") / fanout).alias("size"), "hash")
        size = -(-size // fanout)
        if size == 1:
            return levels, nodes.select("tree", "hash")


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves below ``tops`` (``tree``, ``path`` and further columns), each with its own ``path``."""
    more = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("run", F.lit(0).cast("long"))
    for runs in reversed(levels):
        hashes = [F.col(f"slot{s}.hash") for s in range(fanout)]
        kids = F.array(*[F.when(F.col(f"slot{s}").isNotNull(), F.struct(
            F.lit(s).alias("slot"), F.col(f"slot{s}").alias("child"),
            F.struct(F.concat_ws("", *hashes[:s]).alias("left"), F.concat_ws("", *hashes[s + 1:]).alias("right")).alias("level")))
            for s in range(fanout)])
        below = (runs.select("tree", "run", "size", kids.alias("kids")).join(above, ["tree", "run"])
                 .select("tree", "run", "size", "path", *more, F.explode("kids").alias("kid")).filter("kid is not null"))
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array("kid.level"), F.col("path")))
        above = below.select("tree", (F.col("run") * fanout + F.col("kid.slot")).alias("run"), path.alias("path"), *more, "kid.child")
        if runs is not levels[0]:
            above = above.drop("child")
    return above.select("tree", "path", *more, "child.*")


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, carry: Sequence[str | Column] = (), fanout: int = FANOUT) -> DataFrame:
    """The manifest's entry of every row: ``leaf``, ``subroot`` (of its group), ``root``, ``path`` and the carried columns.

    leaf: the row's digest, as ``digest`` gives it.  group: column that names a row's
    tree; null is a group of its own and comes first, the others follow in byte order.
    order: column that orders a tree's rows, nulls first; rows that share a value are
    ordered by their digest, so repeated rows give the same manifest on every run.
    path: per level the digests left and right of the row's own branch; ``fold`` gets
    the root from it.  A table without rows has an entry for none and no root.
    """
    store = _Store(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    item = F.struct(F.lit(0).alias("_"), *carry)
    leaves = store.keep(rows.select(tree.alias("tree"), F.col(order).alias("place"), leaf.alias("hash"), item.alias("item"))
                        .withColumn("equal", F.col("hash")))
    levels, subroots = _climb(_numbered(leaves, ["place", "equal"], store), fanout, store)
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "hash", F.struct("tree").alias("item"))
    top_levels, root = _climb(_numbered(named, ["place"], store), fanout, store)
    level = "array<struct<left:string,right:string>>"
    tops = _descend(top_levels, root.select("tree", F.array().cast(level).alias("path"), F.col("hash").alias("root")), fanout)
    tops = store.keep(tops.select("item.tree", "path", "root", F.col("hash").alias("subroot")))
    return _descend(levels, tops, fanout).select(F.col("hash").alias("leaf"), "subroot", "root", "path", "item.*").drop("_")
