"""Encoding and decoding against the tokenizer library, text by text."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from growthlens.llm.arrays import text_bytes
from growthlens.llm.bpe import SPLIT, Vocabulary, decode, encode, split_pieces

CONTENT = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()
RANKS = {base64.b64decode(a): int(b) for a, b in map(bytes.split, CONTENT.splitlines())}
DIRECT = tiktoken.Encoding("direct", pat_str=SPLIT, mergeable_ranks=RANKS, special_tokens={})
ODD = ["", None, " ", "  a", "it's they'll we're I'VE 'sabc ''s 's", "a\n\n b\t\tc  d", "x" * 3000, "<|endoftext|>",
       "\0a\0\0 b", "12½١ 5", "中文 \U0001f600\U0001f600!", "end  ", "'", "'l", "'re", "a'", "  　x"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs", "Cn"]), st.sampled_from(" '\n\tstrevmld1a!é"))), max_size=5))
def test_pieces_are_the_matches_of_the_pattern(texts):
    data, at = text_bytes(pa.array(texts, pa.string()))
    start, _ = split_pieces(data, at)
    raw, end = data.tobytes(), np.append(start[1:], len(data))
    assert [raw[a:b].decode() for a, b in zip(start, end)] == [p for t in texts for p in regex.findall(SPLIT, t)]


def test_words_with_and_without_zero_bytes():
    words = [b"abc", b"\0", b" d", b"a\0b\0", b"\0\0", b"the"]
    ids, at = Vocabulary(CONTENT).encode(words)
    whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=RANKS, special_tokens={})
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [whole.encode_ordinary(w.decode()) for w in words]


def test_corpus_round_trip(spark):
    r = random.Random(2)
    texts = ODD + ["".join(r.choice([" ", "'s", "the", "été", "9", "!", "\n", "q"]) for _ in range(r.randint(1, 200))) for _ in range(120)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(6)
    coded = encode(df, CONTENT)
    got = {x.doc_id: x for x in coded.collect()}
    for i, t in enumerate(texts):
        expected = DIRECT.encode_ordinary(t or "")
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == expected and got[i].n_tokens == len(expected)
    assert {x.doc_id: bytes(x.decoded) for x in decode(coded, CONTENT).collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_no_rows(spark):
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"), CONTENT), CONTENT).count() == 0
