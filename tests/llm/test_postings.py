"""Phrase and proximity search against direct versions over small made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from growthlens.llm.postings import Index
from growthlens.llm.queries import benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


def direct(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, seen = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    seen |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), len(seen), hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest(), bool(hit)))
    return out


def test_passages_equal_a_direct_version(spark, scratch):
    """Made-up texts: planted passages, very common words, one-word items, nulls, repeated rows, identifiers and words."""
    r = random.Random(5)
    text = lambda n: " ".join(r.choice(["the", "of", "a", "Ñu", "x1", "Rare%d" % r.randrange(40)]) for _ in range(n))
    items = [(i, text(r.randrange(8, 40))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "...!"), (33, "solo"), (34, "the solo"), (3, "the " * 12), (35, items[0][1]), (100, "a b c d e f g h i")]
    docs = [(i, text(r.randrange(0, 120))) for i in range(80)]
    for i in range(60):
        w = r.choice(items)[1] or ""
        docs.append((200 + i, f"{text(r.randrange(9))}; {w.upper()} --- {text(r.randrange(9))}"))
    docs += [(1, "Solo"), (1, "the"), (None, "solo THE solo"), (None, None), (5, None), (6, ""), (7, "the " * 3000), docs[100], docs[100]]
    rows = [(d, t, "x", 1) for d, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, word string, at int").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = benchmark_passages(spark, scratch)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(direct(docs, items), key=str)


def test_empty_tables(spark, scratch):
    docs, items = "doc_id long, text string", "item_id long, text string"
    spark.createDataFrame([(1, "Some words")], docs).write.parquet(f"{scratch}/a/documents.parquet")
    spark.createDataFrame([], items).write.parquet(f"{scratch}/a/benchmark.parquet")
    spark.createDataFrame([], docs).write.parquet(f"{scratch}/b/documents.parquet")
    spark.createDataFrame([(1, "Some words")], items).write.parquet(f"{scratch}/b/benchmark.parquet")
    assert [tuple(r)[:4] for r in benchmark_passages(spark, f"{scratch}/a").collect()] == [(1, 2, 0, 0)]
    assert benchmark_passages(spark, f"{scratch}/b").collect() == []


def test_words_near_each_other(spark):
    """Made-up words; the rarest one is the centre."""
    r = random.Random(2)
    docs = [(i, " ".join(r.choice("aaaabbbccd") for _ in range(60))) for i in range(12)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    phrases = spark.createDataFrame([(0, ["b", "d", "c"]), (1, ["a", "a"]), (2, ["d", "missing"])], "phrase int, words array<string>")
    got = Index(df, phrases).near(span=4).select("phrase", F.col("doc.doc_id"), "at").collect()
    expected = []
    for phrase, centre, others in ((0, "d", "bc"), (1, "a", "")):
        for d, t in docs:
            w = t.split()
            expected += [(phrase, d, i) for i, x in enumerate(w) if x == centre and all(o in w[max(0, i - 4):i + 5] for o in others)]
    assert sorted(map(tuple, got)) == sorted(expected)
