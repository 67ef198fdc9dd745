"""The Merkle manifest against a direct version over small made-up tables."""

import hashlib
import zlib

import pytest

from growthlens.llm.queries import signed_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, tree string, slot0 string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(r, text):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], text)])


def climb(nodes):
    """The root of a list of digests and each one's siblings per level, as (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            lo = p // 16 * 16
            paths[i].append(("".join(nodes[lo:p]), "".join(nodes[p + 1:lo + 16])))
        nodes, at = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [p // 16 for p in at]
    return nodes[0], paths


def direct(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[3], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in names:
        members = sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        trees.append((members, *climb([leaf(r, r[1]) for r in members])))
    root, tops = climb([t[1] for t in trees])
    out = []
    for (members, subroot, paths), top in zip(trees, tops):
        for r, path in zip(members, paths):
            text = r[1]
            if text is not None and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0:
                text = text.encode().lower().decode()
            node = leaf(r, text)
            for a, b in path + top:
                node = h(a, node, b)
            out.append((r[0], leaf(r, r[1]), subroot, root, h(*[a + b for a, b in path + top]), node, node == root))
    return out


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_entries_equal_a_direct_version(spark, scratch, sources):
    """Made-up rows: a hot source, sources of one row, nulls, repeated rows and identifiers, letters outside ASCII."""
    rows = [(i * 7 - 50, f"Text É {i} ABC", "de", f"s{min(i % 97, sources)}é" if i % 5 else "hot", i, "x", "y", "z") for i in range(700)]
    rows += [(5, None, None, None, None, None, None, None), (None, "No Key", "en", "hot", 3, "", "", ""), (None, "", "en", "", 0, "", "", "")]
    rows += [rows[3], rows[3], (rows[3][0], "Another", *rows[3][2:]), (1 << 60, "A" * 100_000, "en", "Z", 100_000, "", "", "")]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = signed_documents(spark, scratch)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(direct(rows), key=key)


@pytest.mark.parametrize("rows", [[], [(1, "Alone", "en", "s", 5, "", "", "")]])
def test_no_row_and_one_row(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert [tuple(r) for r in signed_documents(spark, scratch).collect()] == (direct(rows) if rows else [])
