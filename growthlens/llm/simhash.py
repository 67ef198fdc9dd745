"""Near-duplicate detection by SimHash fingerprints and pigeonhole blocks.

Texts get a 64-bit fingerprint; near copies differ in few bits.  The fingerprint is
split into ``max_bits`` + 3 pieces, so that two fingerprints within ``max_bits``
bits agree in at least three pieces.  Every choice of three pieces is a block key;
fingerprints meet in the blocks whose key they share, and each block yields the
links that hold its close fingerprints together, at most one per fingerprint.
Components of these links are the groups of near copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.components import components, cut_lineage
from growthlens.session import ship_package

SEED = 42
AGREE = 3


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles, each hashed by XXH64; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), len(words)
    size = np.fromiter(map(len, words), np.int64, n)
    end = np.cumsum(size + 1) - 1
    first = (end - size)[:max(1, n - shingle + 1)].tolist()
    last = end[min(n, shingle) - 1:].tolist()
    votes, hash_ = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(first), 1 << 16):
        h = np.array([hash_(joined[a:b], SEED) for a, b in zip(first[i:i + (1 << 16)], last[i:i + (1 << 16)])], "<u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer."""
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "print": pa.array(prints.view(np.int64))})

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, print long")


def tree_of_block(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a block reachable over steps of at most max_bits bits.

    Each fingerprint is compared only with those not yet reached, so a tight group of
    near copies costs little more than its size.
    """
    left, found, by = prints, [], []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            x = front.pop()
            near = np.bitwise_count(left ^ x) <= max_bits
            if near.any():
                found.append(left[near])
                by.append(np.full(near.sum(), x))
                front.extend(left[near])
                left = left[~near]
    return (np.concatenate(by), np.concatenate(found)) if found else (prints[:0], prints[:0])


def close_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that keep every group within ``max_bits`` steps connected."""
    pieces = max_bits + AGREE
    cuts = [64 * i // pieces for i in range(pieces + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in chosen) for chosen in combinations(range(pieces), AGREE)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(m)))) for i, m in enumerate(masks)])

    def run(batches):
        rest = None
        for batch in batches:
            key, value = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "print"))
            if rest is not None:
                key, value = np.append(rest[0], key), np.append(rest[1], value)
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            yield links(key[:last], value[:last])
            rest = key[last:], value[last:]
        if rest is not None:
            yield links(*rest)

    def links(key, value):
        value = value.astype(np.int64).view(np.uint64)
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
        size = np.diff(np.append(start, len(key)))
        pair = start[size == 2]
        pair = pair[np.bitwise_count(value[pair] ^ value[pair + 1]) <= max_bits]
        a, b = [value[pair]], [value[pair + 1]]
        for i, n in zip(start[size > 2].tolist(), size[size > 2].tolist()):
            x, y = tree_of_block(value[i:i + n], max_bits)
            a.append(x)
            b.append(y)
        return pa.record_batch({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    ship_package(prints.sparkSession)
    blocks = prints.select(F.explode(keys).alias("key"), "print")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def near_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row its group of near copies: ``doc_id``, ``print`` and ``component_id``.

    docs: ``doc_id`` (of any type that has an order, structs among them) and ``text``.
    Words are runs of characters other than ASCII white space, after lower-casing A to
    Z.  Two texts are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included.  Texts without words, null among them, have fingerprint 0 and are linked
    like others.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    least = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = components(close_links(least.select("print"), max_bits)).withColumnRenamed("node", "print")
    least = least.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(least.select("print", "root").join(ids, "root").drop("root"), "print").select("doc_id", "print", "component_id")
