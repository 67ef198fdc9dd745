"""Exact de-duplication by a tree-merge of sorted digest runs.

Every input partition sorts the digests of its texts into runs.  Partitions then meet
in binomial rounds: in each, those whose numbers differ in one group of bits swap the
ranges of digests that belong to the other side, and merge the runs they receive.
After the last round a partition holds one range of all digests, in order.  Equal
digests become one entry at every level, with the identifier that stays and their
number, so a text held by a third of all rows travels at most once per run and round.
A task merges as the runs arrive and holds little more than one block of each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthlens.llm.arrays import text_bytes
from growthlens.session import ship_package

BITS = 3  # of a partition's number settled per round
RUN, BLOCK = 1 << 17, 1 << 12  # entries of a first run and of a block
_PROOF, _SIZE = 32, 8
_SIGN = np.uint64(1 << 63)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _proofs(texts) -> list[bytes]:
    """SHA-256 of each text after lower-casing A to Z."""
    data, at = text_bytes(texts)
    data = _LOWER[data].tobytes()
    return [hashlib.sha256(data[a:b]).digest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def _digests(batches):
    for batch in batches:
        proofs = _proofs(batch["text"])
        digests = np.frombuffer(b"".join(proofs), ">i8").reshape(-1, 4)[:, 0].astype(np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "digest": pa.array(digests),
                               "proof": pa.array(proofs, pa.binary())})


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the first 64 bits of the normalised text's SHA-256, and the whole of it."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_digests, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest long, proof binary")


def merged(entries: np.ndarray) -> np.ndarray:
    """Sorted runs, one after the other, as one run in which every digest occurs once.

    An entry is a row of bytes: digest, identifier, number of rows.  Bytes order as the
    values do, so the first of equal digests has the identifier that stays.
    """
    if not len(entries):
        return entries
    keys = np.ascontiguousarray(entries[:, :-_SIZE])
    entries = entries[np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")]
    first = np.flatnonzero(np.append(True, (entries[1:, :_PROOF] != entries[:-1, :_PROOF]).any(1)))
    sizes = np.add.reduceat(np.ascontiguousarray(entries[:, -_SIZE:]).view("<i8").ravel(), first)
    entries = entries[first]
    entries[:, -_SIZE:] = sizes.astype("<i8").view(np.uint8).reshape(-1, _SIZE)
    return entries


def merged_stream(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """One run, in pieces, from blocks of many runs that come in the order of their first entries."""
    held = np.zeros((0, width), np.uint8)
    for batch in batches:
        blocks = batch["run"].to_pylist()
        if blocks:
            held = merged(np.concatenate([held, np.frombuffer(b"".join(blocks), np.uint8).reshape(-1, width)]))
            proofs = np.ascontiguousarray(held[:, :_PROOF]).view(f"S{_PROOF}").ravel()
            ready = int(np.searchsorted(proofs, np.array(blocks[-1][:_PROOF], proofs.dtype)))  # nothing smaller can follow
            yield held[:ready]
            held = held[ready:]
    yield held


def _sent(runs: Iterable[np.ndarray], bits: int, settled: int):
    """Blocks of the runs, each for the partition that shares its first ``settled`` bits with the digests."""
    own = TaskContext.get().partitionId() & ((1 << (bits - settled)) - 1)
    for run in runs:
        if len(run):
            home = np.ascontiguousarray(run[:, :4]).view(">u4").ravel() >> np.uint32(32 - settled)
            cuts = np.union1d(np.flatnonzero(np.diff(home)) + 1, np.arange(0, len(run), BLOCK))
            yield pa.record_batch({
                "place": pa.array([(int(home[a]) << (bits - settled)) + own for a in cuts], pa.int32()),
                "run": pa.array([r.tobytes() for r in np.split(run, cuts[1:])], pa.binary())})


def _words(kind) -> list[Column]:
    """An identifier as numbers: for each field whether it is null, and its value."""
    fields = [F.col("doc_id")[f.name] for f in kind] if isinstance(kind, StructType) else [F.col("doc_id")]
    return [w for f in fields for w in (f.isNull().cast("long"), F.coalesce(f.cast("long"), F.lit(0).cast("long")))]


def merge_runs(docs: DataFrame, keep: str = "smallest", partitions: int | None = None) -> DataFrame:
    """One row per distinct text: ``digest``, ``proof``, ``keep_id`` and ``group_size``.

    docs: as for ``exact_groups``.  Texts are equal if their whole SHA-256 is.
    keep: which identifier stays, ``smallest`` or ``largest``; a null one only if there
    is no other.  partitions: how many ranges the digests are dealt into, rounded up to
    a power of two; by default the session's number of shuffle partitions.
    """
    kind = docs.schema["doc_id"].dataType
    words = _words(kind)
    n, width = len(words), _PROOF + 8 * len(words) + _SIZE
    flip = np.array([0, 0 if keep == "smallest" else -1] * (n // 2), np.int64)
    bits = max(1, (int(partitions or docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    steps = [*range(BITS, bits, BITS), bits]

    def sort(batches):
        def runs():
            rows, count = [], 0
            for batch in batches:
                ids = np.stack([batch[f"w{i}"].to_numpy() for i in range(n)], 1) ^ flip
                entries = np.zeros((len(ids), width), np.uint8)
                entries[:, :_PROOF] = np.frombuffer(b"".join(_proofs(batch["text"])), np.uint8).reshape(-1, _PROOF)
                entries[:, _PROOF:-_SIZE] = (ids.view(np.uint64) ^ _SIGN).astype(">u8").view(np.uint8).reshape(len(ids), -1)
                entries[:, -_SIZE] = 1
                rows.append(entries)
                count += len(entries)
                if count >= RUN:
                    yield merged(np.concatenate(rows))
                    rows, count = [], 0
            if rows:
                yield merged(np.concatenate(rows))
        yield from _sent(runs(), bits, steps[0])

    def finish(batches):
        for run in merged_stream(batches, width):
            ids = (np.ascontiguousarray(run[:, _PROOF:-_SIZE]).view(">u8").astype(np.uint64) ^ _SIGN).view(np.int64) ^ flip
            proofs = np.ascontiguousarray(run[:, :_PROOF])
            yield pa.record_batch({
                "digest": pa.array(proofs.view(">i8")[:, 0].astype(np.int64)), "proof": pa.array([p.tobytes() for p in proofs], pa.binary()),
                **{f"w{i}": pa.array(ids[:, i]) for i in range(n)},
                "group_size": pa.array(np.ascontiguousarray(run[:, -_SIZE:]).view("<i8").ravel())})

    def exchange(runs: DataFrame) -> DataFrame:
        return runs.repartitionById(1 << bits, "place").sortWithinPartitions("run")

    ship_package(docs.sparkSession)
    block = "place int, run binary"
    runs = exchange(docs.select("text", *[w.alias(f"w{i}") for i, w in enumerate(words)]).mapInArrow(sort, block))
    for settled in steps[1:]:
        runs = exchange(runs.mapInArrow(lambda batches, s=settled: _sent(merged_stream(batches, width), bits, s), block))
    out = runs.mapInArrow(finish, "digest long, proof binary, " + ", ".join(f"w{i} long" for i in range(n)) + ", group_size long")
    fields = [F.when(F.col(f"w{i}") == 0, F.col(f"w{i + 1}")) for i in range(0, n, 2)]
    keep_id = F.struct(*[f.cast(k.dataType).alias(k.name) for f, k in zip(fields, kind)]) if isinstance(kind, StructType) else fields[0].cast(kind)
    return out.select("digest", "proof", keep_id.alias("keep_id"), "group_size")


def exact_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Per row its group of equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``proof``.

    docs: ``doc_id`` (an integer, or a struct of integers) and ``text``.
    Texts are equal when identical after lower-casing A to Z; null counts as empty, so
    null and empty texts form one group.  Rows that repeat an identifier are all
    marked as kept if theirs is the one that stays.
    """
    digests = text_digests(docs)
    groups = merge_runs(docs, keep).filter("group_size > 1")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    return (digests.join(groups, ["digest", "proof"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), size.alias("group_size"), "proof")
            .withColumn("kept", F.col("doc_id") == F.col("keep_id")))
