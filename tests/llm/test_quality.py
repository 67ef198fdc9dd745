"""The quality classifier on made-up texts: held-out accuracy, repeatability and odd rows."""

import random
import zlib

import numpy as np

from growthlens.llm.quality import CHUNK, Network, held_out, score, train


def texts(n, seed=1):
    """Made-up texts; poor ones hold a run of shouted words somewhere."""
    r = random.Random(seed)
    for i in range(n):
        words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(r.randint(20, 400))]
        good = r.random() < 0.6
        if not good:
            a = r.randrange(len(words) - 15)
            words[a:a + 15] = [w.upper() + "!!" for w in words[a:a + 15]]
        yield i, " ".join(words), int(good)


def test_accuracy_on_held_out_rows(spark):
    rows = [*texts(900), (9001, None, 1), (9002, "", 0), (9003, "x" * 300_000, None), (9004, "y", 7)]
    docs = spark.createDataFrame([(i, t, "?") for i, t, _ in rows], "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    network = train(docs, labels, rows=600)
    got = {r.doc_id: r for r in score(docs, network).withColumn("held", held_out()).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    held = [(got[i].score, q) for i, _, q in rows[:900] if got[i].held]
    assert all(got[i].held == (zlib.crc32(str(i).encode()) % 4 == 2) for i, _, _ in rows)
    assert np.mean([(s >= 0.5) == q for s, q in held]) > 0.95


def test_score_does_not_depend_on_neighbours_or_steps():
    network = Network()
    rows = [t.encode() for _, t, _ in texts(40, 3)] + [b"", b"a", b"q" * CHUNK, bytes(range(256)) * 60]
    data, at = np.frombuffer(b"".join(rows), np.uint8), np.append(0, np.cumsum([len(x) for x in rows]))
    alone = [network.score(np.frombuffer(x, np.uint8), np.array([0, len(x)]))[0] for x in rows]
    np.testing.assert_allclose(network.score(data, at), alone, rtol=1e-4)
    np.testing.assert_allclose(network.score(data, at, step=4096), alone, rtol=1e-4)


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    network = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score(docs, network).count() == 0
