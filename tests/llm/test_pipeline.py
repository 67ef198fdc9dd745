"""The whole pipeline on a small made-up corpus with a planted case for each stage."""

import os
import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    r = random.Random(4)
    text = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))
    shared = text(80)
    clean = {i: text(r.randint(60, 200)) for i in range(300)}
    clean[10] = clean[10] + " " + shared + " " + text(60)
    clean[11] = text(60) + " " + shared
    poor = {i: " ".join(w.upper() + "!!" for w in text(60).split()) for i in range(300, 500)}
    rows = {**clean, **poor, 600: clean[20], 601: clean[21].replace(" ", "\n"), 602: None, 603: ""}
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 300), 0) for i in rows if i < 500], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(scratch, "labels.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint()
        kept.append({x.doc_id: x for x in docs.collect()})
    good, single, far, cut = kept
    assert not set(poor) & set(good) and len(set(clean) - set(good)) <= 3
    assert 20 not in single and 600 in single and not {602, 603} <= set(single)
    assert 601 not in far and 21 in far
    assert set(cut) == set(far) and shared not in cut[10].text and shared not in cut[11].text
    assert all(x.n_chars == len(x.text) for x in cut.values()) and cut[30].text == clean[30]
    out = corpus_pipeline.run(spark, scratch)
    assert {x.doc_id for x in out.select("doc_id").distinct().collect()} == set(cut)


def test_one_row_of_each_group_of_copies_stays(spark, scratch):
    """Made-up rows that repeat whole, share an identifier or have none."""
    r = random.Random(5)
    a, b, c, d, e, f = (" ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(90)) for _ in range(6))
    rows = [(1, a), (1, a), (1, a), (2, b), (2, c), (3, c), (None, d), (4, d), (None, e), (None, e), (None, f), (5, f.replace(" ", "\n")), (6, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    far = {(1, a), (2, b), (3, c), (4, d), (None, e), rows[11]}
    single = corpus_pipeline.drop_exact_copies(spark, docs, scratch).checkpoint()
    assert {tuple(x) for x in single.collect() if x.doc_id != 6} == far | {(None, f)} and single.count() == 8
    apart = corpus_pipeline.drop_near_copies(spark, single.union(single), scratch).checkpoint()
    assert {tuple(x) for x in apart.collect() if x.doc_id != 6} == far and apart.count() == 7
    cut = corpus_pipeline.cut_repeated_passages(spark, apart, scratch)
    assert {tuple(x) for x in cut.collect() if x.doc_id != 6} == far and cut.count() == 7


def test_any_further_columns_pass_through(spark, scratch):
    """Made-up rows with columns named like those the stages use; a table without rows keeps its columns too."""
    r = random.Random(6)
    text = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(80))
    names = ["score", "row_key", "given_id", "kept", "n_bytes", "n_removed", "spans", "others", "digest", "component_id", "block", "part", "n_chars", "no column"]
    rows = [(i, *range(i, i + len(names)), text()) for i in range(30)]
    schema = ", ".join(["doc_id long", *[f"`{n}` int" for n in names], "text string"])
    for data in (rows, []):
        folder = f"{scratch}/{len(data)}"
        docs = spark.createDataFrame(data, schema)
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, 1) for i in range(len(data))], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, folder)
            assert out.columns == docs.columns and out.dtypes == docs.dtypes
            got = {x.doc_id: tuple(x) for x in out.collect()}
            assert len(got) == len(data) and all(g[:13] == w[:13] and g[14:] == w[14:] for w in data for g in [got[w[0]]])
        assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == len(data)
