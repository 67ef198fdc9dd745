"""Packing: every token once, no limit broken, ids as the tokenizer library gives them."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from growthlens.llm.packing import fill, halve, pack

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb").read()
TEXTS = [None, "", " ", "it's fine\n\n", "word " * 900, "été <|endoftext|> !", "a b c d e"] * 40


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 90), st.integers(0, 100)), max_size=40), st.integers(1, 9), st.integers(3, 32))
def test_limits_hold_and_nothing_is_lost(texts, segments, loss):
    tokens = np.array([a for a, _ in texts], np.int64)
    silent = np.array([min(a, b) for a, b in texts], np.int64)
    seen = defaultdict(int)
    for sequence in fill(tokens, silent, 32, segments, loss):
        assert sum(n for _, _, n in sequence) <= 32 and len(sequence) <= segments
        assert sum(max(0, s + n - max(s, silent[i])) for i, s, n in sequence) <= loss
        halves = halve(sequence, 32)
        assert all((sum(p[2] for p in h) & (sum(p[2] for p in h) - 1)) == 0 for h in halves)
        for i, s, n in (p for h in halves for p in h):
            assert n > 0
            for t in range(s, s + n):
                seen[i, t] += 1
    assert seen == {(i, t): 1 for i, n in enumerate(tokens.tolist()) for t in range(n)}


def test_short_texts_are_spread_before_their_number_is_the_limit():
    """Texts of 2 and of 30 tokens, at most three to a sequence of 64: filled in turn they would need padding."""
    tokens = np.array([2] * 20 + [30] * 40)
    sequences = fill(tokens, np.zeros(60, np.int64), 64, 3, 64)
    assert len(sequences) == 20 and all(sorted(n for _, _, n in s) == [2, 30, 30] for s in sequences)
    assert all(halve(s, 64, padding=4) == [s] for s in sequences)
    assert [sum(n for _, _, n in part) for part in halve(sequences[0], 64, padding=1)] == [32, 16, 8, 4, 2]


@pytest.mark.parametrize("segments", [1024, 3])
def test_pieces_join_to_the_texts(spark, segments):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int").repartition(3)
    direct = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    direct.encode_special_tokens = True
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in pack(df, RANKS, max_segments=segments).collect():
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length
        texts[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(TEXTS):
        pieces = sorted(texts[i])
        ids = [x for _, part, _ in pieces for x in part]
        assert ids == direct.encode(t or "", add_special_tokens=False).ids + [0]
        assert [s for s, _, _ in pieces] == np.cumsum([0] + [len(p) for _, p, _ in pieces])[:-1].tolist() and pieces[0][2] == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist() and sum(n for _, n in parts) <= 1024
        assert len(parts) <= segments


def test_prompts_bear_no_loss(spark):
    """Made-up instruction rows: at most 8 answer tokens may share a sequence."""
    df = spark.createDataFrame([(i, " yes" * 4, "say" + " yes" * 4) for i in range(20)], "doc_id long, text string, ask string")
    loss = defaultdict(int)
    for r in pack(df, RANKS, capacity=64, max_loss=8, prompt="ask").collect():
        loss[r.sequence_id] += max(0, r.start + r.length - max(r.start, 5))
    assert sum(loss.values()) == 100 and max(loss.values()) <= 8


def test_no_rows(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
