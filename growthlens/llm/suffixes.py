"""Removal of long byte strings that occur more than once.

Strings are compared by 64-bit hashes in two steps: first one position for each run of
windows, named by the ``prefix`` bytes there together with the whole run (see ``repeats``);
then, where these leave it open, single windows of the full threshold length.  The result
is that of looking up every window; no suffixes are sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from growthlens.llm.arrays import BYTE_UNITS, text_bytes
from growthlens.llm.repeats import Search, repeated_windows, runs


def _bytes(column) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(column)
    return BYTE_UNITS[data], at


def remove_repeated_bytes(docs: DataFrame, length: int = 200, prefix: int = 72, carry: tuple[str, ...] = (),
                          text: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    docs: ``doc_id`` (integer, not null) and ``text``, taken as UTF-8; ``carry`` names
    further columns to hand through.  Strings do not cross texts, may overlap, and are
    judged on the input, so no copy of a repeated passage stays.  Returns per row
    ``doc_id``, ``kept`` (binary, as a cut can split a character; with ``text`` a string
    without the split characters), ``n_bytes``,
    ``n_removed``, ``spans`` (start and end of each removed run) and the carried
    columns.  A null text counts as empty.  Equal rows are two places, so both lose
    their text if it is long enough.
    """
    def finish(table, units, at, covered):
        data, _ = text_bytes(table["text"])
        gone = [covered[a:b] for a, b in zip(at[:-1], at[1:])]
        kept = [data[a:b][~g].tobytes() for a, b, g in zip(at[:-1], at[1:], gone)]
        columns = {"doc_id": table["doc_id"].cast(pa.int64()), "kept": pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if text else pa.array(kept, pa.binary()),
                   "n_bytes": pa.array(np.diff(at), pa.int64()),
                   "n_removed": pa.array([int(g.sum()) for g in gone], pa.int64()),
                   "spans": pa.array([runs(g).tolist() for g in gone], pa.list_(pa.list_(pa.int64())))}
        return pa.table(columns | {f"carried_{i}": table[f"carried_{i}"] for i in range(len(carry))})

    types = dict(docs.select(*carry).dtypes) if carry else {}
    schema = ", ".join([f"doc_id long, kept {'string' if text else 'binary'}, n_bytes long, n_removed long, spans array<array<long>>",
                        *(f"carried_{i} {types[c]}" for i, c in enumerate(carry))])
    out = repeated_windows(docs, Search(length, prefix, _bytes, earlier=False), finish, schema, carry)
    return out.withColumnsRenamed({f"carried_{i}": c for i, c in enumerate(carry)})
