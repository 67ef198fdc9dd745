"""Packing of tokenised texts into training sequences by vector bin packing.

A sequence has three limits: tokens, segments (pieces of different texts) and tokens
that bear loss.  Each text is a vector of its share of the three.  A sequence is
filled by the dot-product heuristic: of the texts that still fit, take the one whose
vector points most along the room left, so that short texts are spread over the
sequences before their number becomes the limit.  When none fits whole, one is cut to
fill the sequence.  A sequence that another limit closes early is padded if it lacks
little; one that lacks much, as at the end of a batch, is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from growthlens.llm.arrays import text_bytes
from growthlens.llm.bpe import encode_texts, vocabulary
from growthlens.session import ship_package

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def fill(tokens: np.ndarray, silent: np.ndarray, capacity: int, max_segments: int, max_loss: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (text, start, length).

    tokens: length of each text; silent: how many of its first tokens bear no loss.
    Each token lies in exactly one piece.  Texts are cut only where none fits whole.
    """
    sequences = []
    kinds: dict[tuple[int, int], int] = {}
    heaps: list[list[tuple[int, int]]] = []
    table = np.zeros((256, 3), np.int64)
    scale = np.array([1 / capacity, 1 / max_segments, 1 / max_loss])
    left = 0

    def put(i: int, start: int) -> None:
        """Add what is left of a text to the heap of its kind: its tokens and loss-bearing tokens."""
        nonlocal table, left
        length = int(tokens[i]) - start
        if length:
            kind = (length, length - min(length, max(0, int(silent[i]) - start)))
            k = kinds.setdefault(kind, len(heaps))
            if k == len(heaps):
                heaps.append([])
                if k == len(table):
                    table = np.concatenate([table, np.zeros_like(table)])
            table[k] = kind[0], 1, kind[1]
            heapq.heappush(heaps[k], (i, start))
            left += 1

    for i, n in enumerate(tokens.tolist()):
        whole = n // capacity * capacity if max_loss >= capacity else 0
        sequences += [[(i, a, capacity)] for a in range(0, whole, capacity)]
        put(i, whole)
    while left:
        room, pieces = np.array([capacity, max_segments, max_loss], np.int64), []
        while left and room.min() > 0:
            fits = (table <= room).all(1) & (table[:, 1] > 0)
            if fits.any():
                k = int(np.argmax(np.where(fits, table @ (room * scale * scale), -1.0)))
            else:
                k = int(np.argmax(table[:, 0]))
            length = int(table[k, 0])
            i, start = heapq.heappop(heaps[k])
            left -= 1
            if not heaps[k]:
                table[k] = 0
            quiet = min(length, max(0, int(silent[i]) - start))
            if not fits.any():
                length = min(int(room[0]), quiet + int(room[2]), length)
                put(i, start + length)
            pieces.append((i, start, length))
            room -= [length, 1, length - min(length, quiet)]
        sequences.append(pieces)
    return sequences


def halve(pieces: list[tuple[int, int, int]], capacity: int, padding: int = 0) -> list[list[tuple[int, int, int]]]:
    """Cut a sequence that lacks more than ``padding`` tokens into sequences whose lengths are powers of two."""
    total = sum(p[2] for p in pieces)
    if total >= capacity - padding:
        return [pieces]
    out, rest = [], list(reversed(pieces))
    while total:
        size = 1 << (total.bit_length() - 1)
        total -= size
        part = []
        while size:
            i, start, length = rest.pop()
            take = min(size, length)
            part.append((i, start, take))
            size -= take
            if take < length:
                rest.append((i, start + take, length - take))
        out.append(part)
    return out


def pack(docs: DataFrame, ranks: bytes, capacity: int = 1024, max_segments: int = 1024, max_loss: int | None = None,
         prompt: str | None = None, end: int = 0, padding: int | None = None) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens; one row per piece.

    docs: ``doc_id`` (integer) and ``text``; ranks: the content of the vocabulary's rank
    file.  ``end`` is the id put after each text.  prompt: a string column whose tokens
    come first and bear no loss (an instruction); without it every token bears loss.
    padding: how many tokens a sequence may lack and still stay whole, by default a
    sixteenth of ``capacity``; the caller pads it.
    Returns ``doc_id``, ``start`` (the text's tokens before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  A null or empty text is its end id alone; rows that
    repeat an identifier are packed each.  Texts of one input batch share sequences.
    """
    def run(batches):
        base, count = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                rows = batch.slice(first, 4096)
                words = vocabulary(ranks)
                quiet = np.zeros(len(rows), np.int64)
                ids, at = encode_texts(*text_bytes(rows["text"]), words)
                if prompt:
                    lead, lead_at = encode_texts(*text_bytes(rows["prompt"]), words)
                    quiet = np.diff(lead_at)
                    ids = np.insert(ids, np.repeat(at[:-1], quiet), lead)
                    at = at + lead_at
                ids = np.insert(ids, at[1:], end)
                at = at + np.arange(len(at))
                size, raw = np.diff(at), ids.astype("<u4").tobytes()
                pieces = []
                for sequence in fill(size, quiet, capacity, max_segments, max_loss or capacity):
                    for part in halve(sequence, capacity, capacity // 16 if padding is None else padding):
                        offset = 0
                        for i, start, length in part:
                            pieces.append((i, start, length, base + count, offset))
                            offset += length
                        count += 1
                i, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
                a = 4 * (at[i] + start)
                yield pa.record_batch({
                    "doc_id": rows["doc_id"].cast(pa.int64()).take(pa.array(i)), "start": pa.array(start), "length": pa.array(length),
                    "ids": pa.array([raw[x:y] for x, y in zip(a.tolist(), (a + 4 * length).tolist())], pa.binary()),
                    "doc_tokens": pa.array(size[i]), "sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    ship_package(docs.sparkSession)
    columns = ["doc_id", "text"] if prompt is None else ["doc_id", "text", docs[prompt].alias("prompt")]
    return docs.select(*columns).mapInArrow(run, _PIECES)
