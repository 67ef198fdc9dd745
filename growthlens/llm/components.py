"""Connected components of a graph given as a table of links, by alternating stars.

Each round ties every node's neighbours to the smallest node next to it, first the
larger neighbours, then the smaller ones, until nothing changes.  The number of
rounds grows with the logarithm of the graph's size.  Every few steps the links are
checkpointed in the folder of ``spark.checkpoint.dir``, so lost executors cost one
round and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and cut from their lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, its smallest node.

    links: columns ``a`` and ``b`` of one integer type; order, repeats and self-links do not matter.
    """
    greatest, least = F.greatest("a", "b"), F.least("a", "b")
    edges = cut_lineage(links.filter("a <> b").select(greatest.alias("a"), least.alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least_of = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least_of, "a")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct())
        least_of = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least_of, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct(F.col("a"), F.col("m").alias("b")))).alias("e"))
        edges = cut_lineage(small.select("e.*").filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
