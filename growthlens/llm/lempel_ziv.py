"""Removal of word passages that an earlier document already holds.

The reference of a document is every document with a smaller identifier.  It is
indexed by stretches of text whose ends depend on content only, so copies have equal
stretches (see ``repeats``).  Each document looks up its stretches there; where a match
ends, single windows are looked up too, so that a passage running over that place is
found.  The result is that of looking up every window of ``window`` words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from growthlens.llm.arrays import text_bytes, word_units
from growthlens.llm.repeats import Search, repeated_windows, runs


def _words(column) -> tuple[np.ndarray, np.ndarray]:
    return word_units(*text_bytes(column))


def remove_repeated_words(docs: DataFrame, window: int = 13, anchor: int = 5) -> DataFrame:
    """Remove each word that lies in a run of ``window`` words which also starts in an earlier document.

    docs: ``doc_id`` (integer, not null) and ``text``; other columns are ignored.
    Words are separated by ASCII white space and compared unchanged.  All runs are
    judged on the input texts.  Returns per row ``doc_id``, ``kept`` (the kept words
    joined by one space), ``n_words``, ``n_removed`` and ``spans`` (first word and
    end of each removed run).  A null or blank text has no words and keeps an empty
    text.  Rows that share an identifier are one document's texts: none is earlier
    than the other.
    """
    def finish(table, units, at, covered):
        rows = []
        for text, a, b in zip(table["text"].to_pylist(), at[:-1], at[1:]):
            words, gone = (text or "").encode().split(), covered[a:b]
            if gone.any():
                words = list(compress(words, ~gone))
            rows.append((b" ".join(words), b - a, int(gone.sum()), runs(gone).tolist()))
        kept, n, removed, spans = zip(*rows) if rows else [()] * 4
        return pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.list_(pa.int64())))})

    return repeated_windows(docs, Search(window, anchor, _words, earlier=True), finish,
                            "doc_id long, kept string, n_words long, n_removed long, spans array<array<long>>")
