"""Phrase counts and collocations against direct versions over small made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from growthlens.llm.collocations import _chunks
from growthlens.llm.queries import phrase_collocations
from growthlens.llm.transducers import Transducer, summed


def direct(rows):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            counts.update((lang, *w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    out = {}
    frequent = {k: a for k, a in counts.items() if a >= 10}
    for (lang, *p), a in frequent.items():
        if len(p) == 1 or len(p) == 2 and any(len(q) == 4 and q[0] == lang and p in ([*q[1:3]], [*q[2:]]) and 100 * b >= 50 * a for q, b in frequent.items()):
            continue
        cuts = [(1000000 * a * a // (counts[(lang, *p[:k])] * counts[(lang, *p[k:])]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[(lang, *p[:k])], counts[(lang, *p[k:])]))
    return [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:2000])]


def test_collocations_equal_a_direct_version(spark, scratch):
    """Made-up texts: a very common pair, phrases over breaks, odd white space, nulls, repeated rows, letters outside ASCII."""
    r = random.Random(4)
    common = ["New", "york", "ñu", "Ñu", "the", "of", " x", "a-b", "(c)"]
    def text():
        w = [r.choice(common + ["hot pair", "New York City", "w%d" % r.randrange(60)]) for _ in range(r.randrange(60))]
        return "".join(x + r.choice([" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", ";", "!"]) for x in w)
    rows = [(text(), r.choice(["en", "de", "en", None])) for _ in range(400)]
    rows += [(None, "en"), ("", "en"), ("hot pair " * 20000, "en"), ("a " * 30, ""), ("und word " * 11, "und"), *rows[:40]]
    data = [(i, *x, "x", 1) for i, x in enumerate(rows)]
    spark.createDataFrame(data, "doc_id long, text string, lang string, word string, n int").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = phrase_collocations(spark, scratch)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    got, expected = sorted(map(tuple, got.collect())), sorted(direct(rows))
    assert got == expected and len(got) > 300


def test_no_texts(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    assert phrase_collocations(spark, scratch).collect() == []


def test_chunks_do_not_change_the_words():
    import pyarrow as pa
    texts = ["One two. three\tfour", None, "", "É, two two!" * 9, "last"]
    batch = pa.record_batch({"text": pa.array(texts), "lang": pa.array(["a", "a", "b", None, "b"])})
    whole = [list(x) for x in _chunks([batch])]
    small = [list(x) for x in _chunks([batch], size=5)]
    assert len(small) > 5 and np.array_equal(whole[0][0], np.concatenate([x[0] for x in small]))


def test_automata_keep_sum_and_find_counts():
    r = np.random.default_rng(1)
    for n in (1, 2, 3):
        make = lambda size: summed([r.integers(0, 9, size).astype(np.uint64) for _ in range(n)], np.ones(size, np.int64))
        parts = [make(s) for s in (0, 1, 50, 400)]
        automata = [Transducer.from_bytes(Transducer.build(*p).to_bytes()) for p in parts]
        total = Counter()
        for (words, counts), t in zip(parts, automata):
            again, c = t.phrases()
            assert all(np.array_equal(a, b) for a, b in zip(words, again)) and np.array_equal(c, counts)
            total.update(dict(zip(zip(*[w.tolist() for w in words]), counts.tolist())))
        whole = Transducer.union(automata, least=2)
        asked = [r.integers(0, 10, 300).astype(np.uint64) for _ in range(n)]
        assert whole.compose(asked).tolist() == [c if (c := total[k]) >= 2 else 0 for k in zip(*[w.tolist() for w in asked])]
        assert sum(len(x[0]) for x in Transducer.build(*parts[3]).levels) <= sum(9 ** i for i in range(1, n + 1))
