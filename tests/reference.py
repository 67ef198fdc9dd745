"""Helpers comparing a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("persons", "scans", "measurements", "artifacts", "artifact_results", "captures", "skeletons",
          "survey_responses", "growth_standards", "devices", "training_history")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return v.tolist()
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, list) or isinstance(b, list):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    import datetime as _dt
    if isinstance(a, _dt.date) and isinstance(b, _dt.datetime) and not isinstance(a, _dt.datetime):
        b = b.date()
    if isinstance(b, _dt.date) and isinstance(a, _dt.datetime) and not isinstance(b, _dt.datetime):
        a = a.date()
    na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if na or nb:
        return na and nb
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    expected = expected[cols]
    assert len(got) == len(expected), f"{len(got)} rows against {len(expected)}"
    if not keys:
        keys = cols
    got = got.sort_values(keys, kind="stable").reset_index(drop=True)
    expected = expected.sort_values(keys, kind="stable").reset_index(drop=True)
    g = got.astype(object).where(got.notna(), None)
    e = expected.astype(object).where(expected.notna(), None)
    for i in range(len(g)):
        for c in cols:
            a, b = g.at[i, c], e.at[i, c]
            if hasattr(a, "item") and getattr(a, "ndim", 0) == 0:
                a = a.item()
            if hasattr(b, "item") and getattr(b, "ndim", 0) == 0:
                b = b.item()
            assert _same(a, b, tol), f"row {i} column {c}: {a!r} != {b!r} (keys {[g.at[i, k] for k in keys]})"
