"""The repeat removers against direct versions that list every window."""

import random
from collections import defaultdict

import pytest

from growthlens.llm.lempel_ziv import remove_repeated_words
from growthlens.llm.suffixes import remove_repeated_bytes


def corpus(seed, n=90):
    """Made-up texts: shared passages of many lengths, copies, periodic and odd texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 4)))
    passages = [" ".join(word() for _ in range(r.randint(5, 60))) for _ in range(8)]
    rows = []
    for i in range(n):
        parts = [" ".join(word() for _ in range(r.randint(0, 40))) for _ in range(r.randint(1, 4))]
        for _ in range(r.randint(0, 3)):
            p = r.choice(passages)
            a = r.randint(0, len(p) // 2)
            parts.insert(r.randint(0, len(parts)), p[a:r.randint(a, len(p))])
        rows.append((i * 7 - 20, r.choice([" ", "\n", "\t ", " "]).join(parts)))
    rows += [(5000, None), (5001, ""), (5002, " \n "), (5003, "a" * 700), (5004, "ab " * 300), (5005, rows[3][1]), (5006, rows[3][1])]
    return rows


def by_words(rows, window):
    first = {}
    split = {d: (t or "").encode().split() for d, t in rows}
    for d in sorted(split):
        w = split[d]
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), d)
    out = {}
    for d, w in split.items():
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone[i:i + window] = [True] * window
        out[d] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    return out


def by_bytes(rows, length):
    count = defaultdict(int)
    raw = [(d, (t or "").encode()) for d, t in rows]
    for _, b in raw:
        for i in range(len(b) - length + 1):
            count[b[i:i + length]] += 1
    out = []
    for d, b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if count[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append((d, len(b), sum(gone), bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_words(spark, seed):
    rows = corpus(seed)
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, block int, part string").repartition(5)
    got = remove_repeated_words(df, window=13, anchor=5).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == by_words(rows, 13)
    assert all(sum(b - a for a, b in r.spans) == r.n_removed for r in got)


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes(spark, seed):
    rows = corpus(seed)
    rows.append(rows[4])
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, block string").repartition(5)
    got = remove_repeated_bytes(df, length=60, prefix=20, carry=("block",)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == by_bytes(rows, 60)
    assert {r.block for r in got} == {"x"}


def test_long_texts_are_cut_into_steps(spark, monkeypatch):
    from growthlens.llm import repeats
    monkeypatch.setattr(repeats, "_STEP", 150)
    rows = corpus(5, 30)
    import numpy as np
    from growthlens.llm.suffixes import _bytes
    import pyarrow as pa
    units, at = _bytes(pa.array([t for _, t in rows]))
    found = repeats._stretches(units, at, np.array([d for d, _ in rows]), repeats.Search(60, 20, _bytes, False))
    assert found["count"].sum() == sum(max(0, b - a - 59) for a, b in zip(at[:-1], at[1:]))


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(df).count() == 0
    assert remove_repeated_bytes(df).count() == 0
