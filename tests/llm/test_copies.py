"""Exact and near de-duplication against direct versions over small made-up texts."""

import hashlib
import random

import numpy as np
import xxhash

from growthlens.llm.components import components
from growthlens.llm.exact import exact_groups, merge_runs, merged
from growthlens.llm.simhash import fingerprint, near_groups, tree_of_block

TEXTS = ["One two three four five", "one TWO three four five", "Éa b c", "éa b c", None, "", " ", "x", "x",
         "a b c d e f g h i j", "\tx\n", "word " * 5000]


def rows(spark, texts):
    data = [(i * 3 - 5, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id long, text string, digest string").repartition(7), data


def lowered(t):
    return (t or "").encode().lower()


def test_exact_groups(spark):
    df, data = rows(spark, TEXTS * 3 + ["hot"] * 400)
    for keep, best in (("largest", max), ("smallest", min)):
        groups = {}
        for d, t, _ in data:
            groups.setdefault(lowered(t), []).append(d)
        got = exact_groups(df, keep).collect()
        assert len(got) == len(data)
        texts = {d: lowered(t) for d, t, _ in data}
        for r in got:
            g = groups[texts[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (best(g), len(g), r.doc_id == best(g))
            assert bytes(r.proof) == hashlib.sha256(texts[r.doc_id]).digest()


def test_runs_merge_over_several_rounds(spark):
    """Also for identifiers of two parts, some of them null, and more ranges than texts."""
    texts = [str(i % 700) for i in range(3000)] + ["hot"] * 1500
    ids = [(i % 5 - 2, None if i % 9 == 0 else -i) for i in range(len(texts))]
    df = spark.createDataFrame(list(zip(ids, texts)), "doc_id struct<a: int, b: long>, text string").repartition(23)
    order = lambda sign: lambda x: (sign * x[0], x[1] is None, sign * (x[1] or 0))
    for keep, sign in (("smallest", 1), ("largest", -1)):
        got = merge_runs(df, keep, partitions=100).collect()
        found = {bytes(r.proof): (tuple(r.keep_id), r.group_size) for r in got}
        groups = {}
        for i, t in zip(ids, texts):
            groups.setdefault(hashlib.sha256(t.encode()).digest(), []).append(i)
        assert found == {p: (min(g, key=order(sign)), len(g)) for p, g in groups.items()} and len(got) == 701


def test_digests_that_share_a_beginning_stay_apart():
    entry = lambda last, i, size: [7] * 31 + [last] + [0] * 7 + [i] + [size] + [0] * 7
    runs = np.array([entry(0, 3, 1), entry(2, 0, 2), entry(0, 1, 5), entry(1, 4, 1)], np.uint8)
    assert merged(runs).tolist() == [entry(0, 1, 6), entry(1, 4, 1), entry(2, 0, 2)]


def direct_print(text, k=4):
    w = lowered(text).split()
    s = [b" ".join(w[i:i + k]) for i in range(max(1, len(w) - k + 1))] if w else []
    h = [xxhash.xxh64_intdigest(x, 42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0


def direct_groups(prints, bits):
    """Components by comparing all pairs."""
    root = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for d, p in prints:
            for e, q in prints:
                if (p ^ q).bit_count() <= bits and root[d] < root[e]:
                    root[e], changed = root[d], True
    return root


def test_near_groups(spark):
    r = random.Random(3)
    base = [" ".join(r.choice("abcdefghij") * r.randint(1, 3) for _ in range(300)) for _ in range(6)]
    near = []
    for b in base:
        for _ in range(9):
            w = b.split()
            w[r.randrange(300)] = "changed"
            near.append(" ".join(w))
    df, data = rows(spark, TEXTS + base + near)
    assert all(fingerprint(t) == direct_print(t) for _, t, _ in data)
    expected = direct_groups([(d, direct_print(t)) for d, t, _ in data], 4)
    got = near_groups(df, shingle=4, max_bits=4).collect()
    assert {x.doc_id: x.component_id for x in got} == expected and len(got) == len(data)
    assert len(set(expected.values())) < len(data) - 20


def test_links_of_a_block_reach_everything_within_steps():
    r = random.Random(1)
    prints = {r.getrandbits(64) for _ in range(5)}
    for p in list(prints) * 30:
        prints.add(p ^ sum(1 << b for b in r.sample(range(20), r.randint(1, 5))))
    a, b = tree_of_block(np.array(sorted(prints), np.uint64), 4)
    assert len(b) == len(set(b.tolist())) and (np.bitwise_count(a ^ b) <= 4).all()
    direct = direct_groups([(p, p) for p in prints], 4)
    root = {p: p for p in prints}
    for x, y in zip(a.tolist(), b.tolist()):
        root[y] = root[x]
    assert len({root[p] for p in prints}) == len(set(direct.values()))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100} and len(got) == 63


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert exact_groups(df).count() == 0
    assert near_groups(df).count() == 0
