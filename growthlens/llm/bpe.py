"""Byte-level BPE encoding and decoding of a corpus, each distinct word encoded once.

Texts are split into pieces (words with their leading space, numbers, signs, white
space).  Documents are dealt into blocks; a block sends each distinct piece it holds
to the task that the piece's hash names, which encodes every piece once and sends the
token ids back.  The block then puts the ids in place by position.  Blocks travel
compressed.  Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import sys
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.arrays import BYTE_UNITS, Stretches, text_bytes
from growthlens.session import ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE, _LETTER, _NUMBER, _SIGN = range(4)
_STEP = 1 << 18
_ROWS = 1 << 17


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Of each code point whether it is white space, a letter, a number or a sign."""
    kinds = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    low = "".join(map(chr, range(0xD800)))
    high = "".join(map(chr, range(0xE000, sys.maxunicode + 1)))
    for text, base in ((low, 0), (high, 0xE000)):
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
            for m in regex.finditer(pattern, text):
                kinds[base + m.start():base + m.end()] = kind
    return kinds


def _pieces(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the pieces of some joined texts start: the matches of ``SPLIT``, for all texts at once."""
    place = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(code)
    head = np.zeros(len(data) + 1, bool)
    head[at] = True
    head = head[np.append(place, len(data))]
    kind = np.append(_kinds()[code], _SPACE)
    space = kind == _SPACE
    begins = head.copy()
    begins[1:n] |= ~space[1:n] & (kind[1:n] != kind[:n - 1]) & (code[:-1] != 32)
    begins[1:n] |= space[1:n] & ~space[:n - 1]
    begins[:n] |= space[:n] & ~space[1:] & ~head[1:]
    ticks = np.flatnonzero((code == 39) & begins[:n])
    if len(ticks):
        ahead = np.append(code, [0, 0, 0])
        a, b = ahead[ticks + 1], ahead[ticks + 2]
        one = np.isin(a, [ord(c) for c in "stmd"]) & ~head[ticks + 1]
        two = ((a == 114) & (b == 101) | (a == 118) & (b == 101) | (a == 108) & (b == 108)) & ~head[ticks + 1]
        two[two] &= ~head[ticks[two] + 2]
        begins[ticks[one | two] + 1] = False
        begins[ticks[one] + 2] = True
        begins[ticks[two] + 3] = True
    return place[begins[:n]]


def split_pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all pieces of some joined texts, and a 64-bit name of each piece's bytes.

    Pieces lie end to end, so each ends where the next starts.
    """
    starts, names, i = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + _STEP, "right")) - 1)
        part = data[at[i]:at[j]]
        if len(part):
            start = _pieces(part, at[i:j + 1] - at[i])
            names.append(Stretches(BYTE_UNITS[part]).at(start, np.diff(np.append(start, len(part)))))
            starts.append(start + at[i])
        i = j
    return np.concatenate(starts), np.concatenate(names)


def gather(flat: np.ndarray, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows of a ragged array, joined, and their offsets."""
    size = np.diff(at)[rows]
    out = np.append(0, np.cumsum(size))
    joined = np.empty(out[-1], flat.dtype)
    for i in range(0, len(rows), _ROWS):
        j = min(i + _ROWS, len(rows))
        shift = np.repeat(at[:-1][rows[i:j]] - out[i:j], size[i:j])
        joined[out[i]:out[j]] = flat[shift + np.arange(out[i], out[j])]
    return joined, out


class Vocabulary:
    """A byte-level BPE vocabulary given as the content of a rank file: base64 token and rank per line."""

    def __init__(self, content: bytes):
        self._content = content
        ranks = self._ranks()
        self._zero = ranks[b"\0"]
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.at = np.append(0, np.cumsum([len(t) for t in tokens]))

    def _ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, self._content.splitlines())}

    @cached_property
    def _listed(self) -> tiktoken.Encoding:
        """Merges the words of a list that zero bytes separate."""
        return tiktoken.Encoding("listed", pat_str=r"[^\x00]+|\x00", mergeable_ranks=self._ranks(), special_tokens={})

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        """Merges a text as one word; only for words that hold a zero byte."""
        return tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=self._ranks(), special_tokens={})

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, joined, and their offsets.  A word is merged as one piece."""
        odd = {i: self._whole.encode_ordinary(w.decode()) for i, w in enumerate(words) if b"\0" in w}
        text = b"\0".join([b"" if i in odd else w for i, w in enumerate(words)] if odd else words).decode()
        ids = self._listed.encode_to_numpy(text, disallowed_special=())
        zero = np.flatnonzero(ids == self._zero)
        at = np.append(0, zero - np.arange(len(zero))) if words else np.zeros(0, np.int64)
        ids = np.delete(ids, zero)
        at = np.append(at, len(ids))
        if odd:
            ids = np.insert(ids, np.repeat(at[list(odd)], [len(v) for v in odd.values()]), np.concatenate(list(odd.values())))
            grown = np.zeros(len(words) + 1, np.int64)
            grown[np.array(list(odd)) + 1] = [len(v) for v in odd.values()]
            at = at + np.cumsum(grown)
        return ids, at

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The bytes of each row of a ragged array of ids."""
        flat, place = gather(self.bytes, self.at, ids)
        data, ends = flat.tobytes(), place[at].tolist()
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, built once per process."""
    return Vocabulary(content)


def encode_texts(data: np.ndarray, at: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of some joined texts and each text's offset among them, encoding each distinct piece once."""
    start, name = split_pieces(data, at)
    _, stand, place = np.unique(name, return_index=True, return_inverse=True)
    raw, end = data.tobytes(), np.append(start[1:], len(data))
    ids, ids_at = words.encode([raw[a:b] for a, b in zip(start[stand].tolist(), end[stand].tolist())])
    ids, out = gather(ids, ids_at, place)
    return ids, out[np.searchsorted(start, at)]


_BINARY = pa.binary()


def _pack(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(data)


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _words(data: np.ndarray, at: np.ndarray, parts: int):
    """Distinct pieces of a block by receiving part: first rows, where each part starts, each piece's place, all starts."""
    start, name = split_pieces(data, at)
    names, stand, place = np.unique(name, return_index=True, return_inverse=True)
    part = ((names >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    turned = np.empty(len(order), np.int64)
    turned[order] = np.arange(len(order))
    return stand[order], np.searchsorted(part[order], np.arange(parts + 1)), turned[place], start


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    docs: ``doc_id`` (integer) and ``text``; other columns are ignored.  ranks: the
    content of a rank file.  Strings that look like special tokens are ordinary text.
    A null or empty text has no tokens; rows that repeat an identifier stay apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts, blocks = -(-tasks // 2), 4 * tasks

    def pack(batches):
        for batch in batches:
            block = batch["block"].to_numpy()
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                rows = batch.take(pa.array(order[cuts[b]:cuts[b + 1]]))
                data, at = text_bytes(rows["text"])
                yield pa.record_batch({"block": pa.array([b], pa.int32()), "ids": pa.array([rows["doc_id"].to_numpy().astype(np.int64).tobytes()], _BINARY),
                                       "sizes": pa.array([np.diff(at).astype(np.int64).tobytes()], _BINARY), "texts": pa.array([_pack(data.tobytes())], _BINARY)})

    def unpack(table):
        pa.default_memory_pool().release_unused()
        rows = table.select(["ids", "sizes", "texts"]).to_pylist()
        join = lambda k: np.frombuffer(b"".join(r[k] for r in rows), np.int64)
        return join("ids"), np.frombuffer(b"".join(_unpack(r["texts"]) for r in rows), np.uint8), np.append(0, np.cumsum(join("sizes")))

    def ask(table):
        _, data, at = unpack(table)
        stand, cuts, _, start = _words(data, at, parts)
        raw, end = data.tobytes(), np.append(start[1:], len(data))
        first, last = start[stand].tolist(), end[stand].tolist()
        rows = []
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            words = [raw[a:b] for a, b in zip(first[cuts[p]:cuts[p + 1]], last[cuts[p]:cuts[p + 1]])]
            sizes = np.array([len(w) for w in words], np.uint32)
            rows.append((p, table["block"][0].as_py(), _pack(sizes.tobytes()), _pack(b"".join(words))))
        part, block, sizes, words = zip(*rows) if rows else [()] * 4
        return pa.table({"part": pa.array(part, pa.int32()), "block": pa.array(block, pa.int32()),
                         "sizes": pa.array(sizes, _BINARY), "words": pa.array(words, _BINARY)})

    def answer(table):
        pa.default_memory_pool().release_unused()
        known, asked = {}, []
        for row in table.to_pylist():
            raw, end = _unpack(row["words"]), np.cumsum(np.frombuffer(_unpack(row["sizes"]), np.uint32), dtype=np.int64).tolist()
            asked.append([known.setdefault(raw[a:b], len(known)) for a, b in zip([0, *end[:-1]], end)])
        ids, at = vocabulary(ranks).encode(list(known))
        out = [gather(ids, at, np.array(rows, np.int64)) for rows in asked]
        return pa.table({"block": table["block"], "part": table["part"],
                         "sizes": pa.array([_pack(np.diff(a).astype(np.uint32).tobytes()) for _, a in out], _BINARY),
                         "ids": pa.array([_pack(i.tobytes()) for i, _ in out], _BINARY)})

    def assemble(table, answers):
        doc, data, at = unpack(table)
        _, _, place, start = _words(data, at, parts)
        rows = sorted(answers.select(["part", "sizes", "ids"]).to_pylist(), key=lambda r: r["part"])
        join = lambda k: np.frombuffer(b"".join(_unpack(r[k]) for r in rows), np.uint32)
        ids, out = gather(join("ids"), np.append(0, np.cumsum(join("sizes"), dtype=np.int64)), place)
        ends = out[np.searchsorted(start, at)]
        raw, cut = ids.tobytes(), (4 * ends).tolist()
        return pa.table({"doc_id": pa.array(doc), "n_tokens": pa.array(np.diff(ends)),
                         "ids": pa.array([raw[a:b] for a, b in zip(cut[:-1], cut[1:])], _BINARY)})

    packed = (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
              .mapInArrow(pack, "block int, ids binary, sizes binary, texts binary"))
    answers = (packed.groupBy("block").applyInArrow(ask, "part int, block int, sizes binary, words binary")
               .groupBy("part").applyInArrow(answer, "block int, part int, sizes binary, ids binary"))
    return packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assemble, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Replace ``ids`` (as ``encode`` returns them) by ``decoded``, the bytes they stand for."""
    def run(batches):
        for batch in batches:
            data, at = text_bytes(batch["ids"])
            rows = vocabulary(ranks).decode(np.frombuffer(data.tobytes(), np.uint32), at // 4)
            i = batch.schema.get_field_index("ids")
            yield batch.set_column(i, pa.field("decoded", _BINARY), pa.array(rows, _BINARY))

    ship_package(encoded.sparkSession)
    schema = ", ".join(f"`{c}` {t}" if c != "ids" else "decoded binary" for c, t in encoded.dtypes)
    return encoded.mapInArrow(run, schema)
