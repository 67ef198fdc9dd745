"""Which windows of a corpus occur elsewhere too: the shared search of the two repeat removers.

A window is a fixed number of consecutive units (bytes or words) of one text.
Sending every window through a shuffle would move several times the corpus, so
windows are looked up in three steps, each only for what the last left open:

1. Every window names its *anchor*: of the short strings inside it, the one with
   the least hash.  Equal windows have equal anchors.  Consecutive windows that
   share an anchor form a *stretch* and are looked up together: a stretch whose
   anchor occurs nowhere else holds no repeated window.
2. A stretch that occurs elsewhere as a whole holds repeated windows only.
3. Where stretches share an anchor but differ, one of each kind sends its single
   windows.

Texts are dealt into blocks by their identifier.  A block sends each name once,
however often it holds it, packed into one message per receiving part, so a
passage in a third of all texts costs as much per block as any other.  Answers
come back as one byte per name.  Texts are shuffled once; later steps reuse that
exchange.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.arrays import Stretches
from growthlens.session import ship_package

REPEATED, OPEN = 1, 2
_MASK = np.uint64((1 << 24) - 1)
_STEP = 1 << 20
_MESSAGE = "part int, block int, step int, names binary, wholes binary, weights binary"
_MESSAGE_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("step", pa.int32()),
                            ("names", pa.binary()), ("wholes", pa.binary()), ("weights", pa.binary())])
_ANSWER = "block int, part int, step int, flags binary"
_ANSWER_ARROW = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("step", pa.int32()), ("flags", pa.binary())])


@dataclass(frozen=True)
class Search:
    """What counts as a repeat.

    window: units in a window.  anchor: units in an anchor.  units: gives the unit
    array and offsets of a table's texts.  earlier: a window counts as repeated if a
    text with a smaller identifier holds it; else if it starts at any other place.
    """

    window: int
    anchor: int
    units: Callable
    earlier: bool


def runs(mask: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values, one row each."""
    turns = np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))
    return np.flatnonzero(turns).reshape(-1, 2)


def _stretches(units: np.ndarray, at: np.ndarray, ids: np.ndarray, s: Search) -> dict[str, np.ndarray]:
    """All stretches of a block: text identifier, first window, windows, anchor name and whole name.

    Long texts are cut at multiples of a fixed step from their own start, so the
    result does not depend on the order of the rows.
    """
    found = []
    i = 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + _STEP, "right")) - 1)
        for a in range(int(at[i]), int(at[j]), _STEP if j == i + 1 else max(1, int(at[j] - at[i]))):
            b = min(a + _STEP, int(at[j])) if j == i + 1 else int(at[j])
            end = min(b + s.window - 1, int(at[j]))
            n = end - a - s.window + 1
            if n <= 0:
                continue
            names = Stretches(units[a:end])
            least = (names.every(s.anchor) & ~_MASK) | np.arange(end - a - s.anchor + 1, dtype=np.uint64)
            width, span = s.window - s.anchor + 1, 1
            while 2 * span <= width:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            if width > span:
                least = np.minimum(least[:n], least[width - span:])
            anchor = (least & _MASK).astype(np.int64)
            text = np.repeat(np.arange(i, j), np.minimum(at[i + 1:j + 1], end) - np.maximum(at[i:j], a))[:n]
            valid = np.arange(a, a + n) + s.window <= at[text + 1]
            new = np.ones(n, bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, n))
            keep = valid[first]
            first, count = first[keep], count[keep]
            place = anchor[first]
            whole = names.at(first, count + (s.window - 1))
            whole ^= (place - first).astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
            found.append((ids[text[first]], first + a, count, names.at(place, s.anchor), whole))
        i = j
    columns = zip(*found) if found else [[]] * 5
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
    return {k: np.concatenate([*c, np.zeros(0, t)]).astype(t) for k, c, t in
            zip(("text", "first", "count", "anchor", "whole"), columns, kinds)}


def _once(name: np.ndarray, text: np.ndarray, s: Search) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each distinct name: the row to stand for it, its weight; and each row's place among the names.

    The weight is the smallest text identifier, or the number of rows up to 2.
    """
    order = np.lexsort((text, name)) if s.earlier else np.argsort(name, kind="stable")
    new = np.ones(len(name), bool)
    new[1:] = name[order][1:] != name[order][:-1]
    start = np.flatnonzero(new)
    place = np.empty(len(name), np.int64)
    place[order] = np.cumsum(new) - 1
    stand = order[start]
    count = np.minimum(np.diff(np.append(start, len(name))), 2).astype(np.uint8)
    return stand, text[stand] if s.earlier else count, place


def _by_part(names: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their receiving part, and where each part starts."""
    part = ((names >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _messages(block: int, step: int, parts: int, names, wholes, weights) -> list[dict]:
    order, at = _by_part(names, parts)
    return [{"part": p, "block": block, "step": step, "names": names[o].tobytes(),
             "wholes": None if wholes is None else wholes[o].tobytes(), "weights": weights[o].tobytes()}
            for p in np.flatnonzero(np.diff(at)).tolist() for o in [order[at[p]:at[p + 1]]]]


def _answers(table: pa.Table, step: int, names: np.ndarray, parts: int) -> np.ndarray:
    """The answers to a block's names of one step, in the order of the names."""
    flags = np.zeros(len(names), np.uint8)
    order, at = _by_part(names, parts)
    for row in table.to_pylist():
        if row["step"] == step:
            flags[order[at[row["part"]]:at[row["part"] + 1]]] = np.frombuffer(row["flags"], np.uint8)
    return flags


def _judge(table: pa.Table, s: Search) -> pa.Table:
    """Answer all messages to one part."""
    out, messages = [], table.to_pylist()
    for step in (1, 2):
        rows = [r for r in messages if r["step"] == step]
        if not rows:
            continue
        join = lambda k, t: np.concatenate([np.frombuffer(r[k], t) for r in rows])
        name, weight = join("names", np.uint64), join("weights", np.int64 if s.earlier else np.uint8)
        whole = join("wholes", np.uint64) if step == 1 else name
        cuts = np.cumsum([0] + [len(r["names"]) // 8 for r in rows])
        source = np.repeat([r["block"] for r in rows], np.diff(cuts))  # so that the same block stands for a name each time
        order = np.lexsort((weight if s.earlier else source, whole, name))
        n, w, v = name[order], whole[order], weight[order]
        new_name = np.append(True, n[1:] != n[:-1])
        new_whole = new_name | np.append(True, w[1:] != w[:-1])
        start = np.flatnonzero(new_whole)
        group = np.cumsum(new_whole) - 1
        if s.earlier:
            least = v[start][group]
            repeated, stands = v > least, v == least
        else:
            repeated, stands = np.add.reduceat(v.astype(np.int64), start)[group] > 1, new_whole
        kinds = np.add.reduceat(new_whole.astype(np.int64), np.flatnonzero(new_name))[np.cumsum(new_name) - 1]
        flags = np.empty(len(name), np.uint8)
        flags[order] = repeated * REPEATED + (stands & (kinds > 1)) * OPEN
        out += [{"block": r["block"], "part": r["part"], "step": step, "flags": flags[a:b].tobytes()}
                for r, a, b in zip(rows, cuts[:-1], cuts[1:])]
    return pa.Table.from_pylist(out, _ANSWER_ARROW)


def _single(units: np.ndarray, first: np.ndarray, count: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and names of the single windows of some stretches, which come in order."""
    starts, names, i = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(first, first[i] + _STEP)))
        c = count[i:j]
        at = np.repeat(first[i:j] - np.cumsum(c) + c, c) + np.arange(c.sum())
        starts.append(at)
        names.append(Stretches(units[first[i]:at[-1] + window]).at(at - first[i], window))
        i = j
    return np.concatenate(starts), np.concatenate(names)


def _open_windows(units, runs, flags, place, stand, s: Search):
    """Single windows to look up: those of open stretches that one answer could not settle."""
    open_ = (flags[place] & OPEN) > 0
    if s.earlier:
        open_ &= runs["text"] == runs["text"][stand][place]
    else:
        alone = np.zeros(len(place), bool)
        alone[stand] = True
        open_ &= alone
    first, count, text = (runs[k][open_] for k in ("first", "count", "text"))
    order = np.argsort(first)
    first, count, text = first[order], count[order], text[order]
    return *_single(units, first, count, s.window), np.repeat(text, count)


def repeated_windows(docs: DataFrame, search: Search, finish: Callable, schema: str, carry: list[str] = ()) -> DataFrame:
    """Apply ``finish`` to each block of texts and its repeated windows.

    docs: needs ``doc_id`` (integer, not null) and ``text``; ``carry`` names further
    columns to hand to ``finish``.  finish(table, units, offsets, covered) gets the
    block's rows, its units, and for each unit whether a repeated window covers it;
    it returns a table of the given schema.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = -(-tasks // 4)  # names are far fewer than units: fewer receivers, so fewer and larger messages
    blocks = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(2 * tasks)).cast("int").alias("block"), "doc_id", "text",
                         *[F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)])

    def prepare(table):
        units, at = search.units(table["text"])
        found = _stretches(units, at, table["doc_id"].to_numpy(), search)
        return units, at, found, *_once(found["whole"], found["text"], search)

    def first_step(table: pa.Table) -> pa.Table:
        _, _, found, stand, weight, _ = prepare(table)
        return pa.Table.from_pylist(_messages(table["block"][0].as_py(), 1, parts, found["anchor"][stand],
                                              found["whole"][stand], weight), _MESSAGE_ARROW)

    def second_step(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _MESSAGE_ARROW.empty_table()
        units, _, found, stand, _, place = prepare(table)
        block = table["block"][0].as_py()
        flags = _answers(answers, 1, found["anchor"][stand], parts)
        _, names, text = _open_windows(units, found, flags, place, stand, search)
        stand, weight, _ = _once(names, text, search)
        return pa.Table.from_pylist(_messages(block, 2, parts, names[stand], None, weight), _MESSAGE_ARROW)

    def last_step(table: pa.Table, answers: pa.Table) -> pa.Table:
        units, at, found, stand, weight, place = prepare(table)
        flags = _answers(answers, 1, found["anchor"][stand], parts)
        whole = (flags[place] & REPEATED) > 0
        if search.earlier:
            whole |= found["text"] > weight[place]
        cover = np.zeros(len(units) + 1, np.int32)
        np.add.at(cover, found["first"][whole], 1)
        np.add.at(cover, (found["first"] + found["count"])[whole] + search.window - 1, -1)
        starts, names, text = _open_windows(units, found, flags, place, stand, search)
        stand, weight, place = _once(names, text, search)
        single = (_answers(answers, 2, names[stand], parts)[place] & REPEATED) > 0
        if search.earlier:
            single |= text > weight[place]
        np.add.at(cover, starts[single], 1)
        np.add.at(cover, starts[single] + search.window, -1)
        return finish(table, units, at, np.cumsum(cover[:-1]) > 0)

    judge = lambda table: _judge(table, search)
    one = blocks.groupBy("block").applyInArrow(first_step, _MESSAGE).groupBy("part").applyInArrow(judge, _ANSWER)
    two = (blocks.groupBy("block").cogroup(one.groupBy("block")).applyInArrow(second_step, _MESSAGE)
           .groupBy("part").applyInArrow(judge, _ANSWER))
    return blocks.groupBy("block").cogroup(one.union(two).groupBy("block")).applyInArrow(last_step, schema)
