"""Seeded pseudo-random orders and exact global positions.

Random choices are orderings by a seeded 64-bit hash of the key, so a run is
repeatable for a seed and independent of partitioning.  An exact position in a
global order (needed for exact split sizes) is computed without a
single-partition window: rows are grouped into hash buckets by the top bits of
the hash, bucket sizes give each bucket's offset, and positions are numbered
within each bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of ``seed`` and the key columns; uniform over longs."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def unit_uniform(seed: int, *cols: Column | str) -> Column:
    """A repeatable uniform draw in [0, 1) from the seed and the key columns."""
    h = seeded_hash(seed, *cols)
    # 53 low-order bits of the hash make an exact double in [0, 1).
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def global_position(df: DataFrame, order: Sequence[str], partition: Sequence[str] = (),
                    bits: int = 10, name: str = "position", total: str | None = None,
                    broadcast_offsets: bool | None = None) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order`` within ``partition``.

    The first ``order`` column must be a uniformly distributed long (a seeded hash),
    the rest break ties.  Rows are numbered inside buckets of the hash's top ``bits``
    bits; each bucket's offset comes from a table of at most ``len(partition groups) *
    2**bits`` counts, so no task ever sees more than one bucket of one group.
    """
    h = order[0]
    partition = list(partition)
    b = F.shiftright(F.col(h), 64 - bits).alias("__bucket")
    with_bucket = df.withColumn("__bucket", b)
    counts = with_bucket.groupBy(*partition, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    cum = Window.partitionBy(*partition).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("__n").over(Window.partitionBy(*partition)).alias(total)] if total else []
    offsets = counts.select(*partition, "__bucket",
                            F.coalesce(F.sum("__n").over(cum), F.lit(0)).alias("__offset"), *extra)
    inner = Window.partitionBy(*partition, "__bucket").orderBy(*[F.col(c) for c in order])
    numbered = with_bucket.withColumn("__rn", F.row_number().over(inner))
    if broadcast_offsets is None:
        broadcast_offsets = not partition
    offsets = F.broadcast(offsets) if broadcast_offsets else offsets
    return (numbered.join(offsets, [*partition, "__bucket"])
            .withColumn(name, (F.col("__offset") + F.col("__rn") - 1).cast("long"))
            .drop("__bucket", "__rn", "__offset"))


def range_position(df: DataFrame, order: Sequence[str], partition: Sequence[str], buckets: int = 64,
                   name: str = "position", total: str | None = None) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order`` within ``partition``.

    For orders led by a numeric or time column that is not a uniform hash: rows
    are cut into ``buckets`` equal ranges of that column between the group's
    minimum and maximum, numbered within (group, range), and offset by the sizes
    of the earlier ranges.  Each task then holds one range of one group, and the
    offset windows see at most ``buckets`` rows per group.
    """
    partition = list(partition)
    lead = F.col(order[0])
    if dict(df.dtypes).get(order[0], "").startswith("timestamp"):
        lead = F.unix_micros(lead.cast("timestamp"))
    lead = lead.cast("double")
    with_key = df.withColumn("__k", lead)
    bounds = with_key.groupBy(*partition).agg(F.min("__k").alias("__lo"), F.max("__k").alias("__hi"))
    span = F.col("__hi") - F.col("__lo")
    bucket = F.when(span > 0, F.least(F.floor((F.col("__k") - F.col("__lo")) / span * buckets),
                                      F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")
    b = with_key.join(bounds, partition).withColumn("__bucket", bucket).drop("__lo", "__hi")
    counts = b.groupBy(*partition, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    cum = Window.partitionBy(*partition).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("__n").over(Window.partitionBy(*partition)).alias(total)] if total else []
    offsets = counts.select(*partition, "__bucket", F.coalesce(F.sum("__n").over(cum), F.lit(0)).alias("__offset"),
                            *extra)
    inner = Window.partitionBy(*partition, "__bucket").orderBy(*[F.col(c) for c in order])
    numbered = b.withColumn("__rn", F.row_number().over(inner))
    return (numbered.join(offsets, [*partition, "__bucket"])
            .withColumn(name, (F.col("__offset") + F.col("__rn") - 1).cast("long"))
            .drop("__k", "__bucket", "__rn", "__offset"))
