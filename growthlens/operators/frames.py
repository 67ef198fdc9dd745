"""Helpers for running per-frame NumPy kernels inside ``mapInArrow``.

Frames travel as Arrow list columns; these helpers turn a list cell into a
NumPy view without copying through Python lists, and build list columns back
from NumPy arrays.  Rows are unpacked one at a time and output is emitted in small
record batches, so a task holds only a few frames however many it is given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

ROWS_PER_OUTPUT_BATCH = 16
BYTES_PER_OUTPUT_BATCH = 8 << 20
POINTS_PER_OUTPUT_BATCH = 1 << 16


def list_cell(col: pa.Array, i: int, dtype=np.float64) -> np.ndarray | None:
    """Row ``i`` of an Arrow list column as a NumPy array (None for NULL)."""
    if col.null_count and not col[i].is_valid:
        return None
    offsets = col.offsets
    start, stop = offsets[i].as_py(), offsets[i + 1].as_py()
    return col.values.slice(start, stop - start).to_numpy(zero_copy_only=False).astype(dtype, copy=False)


def list_column(values: list, value_type: pa.DataType) -> pa.Array:
    """An Arrow list column from NumPy arrays or None."""
    lengths = [0 if v is None else len(v) for v in values]
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [np.asarray(v) for v in values if v is not None]
    flat = np.concatenate(parts) if parts else np.zeros(0)
    mask = pa.array([v is None for v in values], type=pa.bool_())
    arr = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()),
                                   pa.array(flat, type=value_type), mask=mask)
    return arr


def column_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow record batch from output rows (dicts), list columns built from NumPy arrays."""
    cols = []
    for field in schema:
        vals = [r.get(field.name) for r in rows]
        if pa.types.is_list(field.type) and not pa.types.is_struct(field.type.value_type):
            cols.append(list_column([None if v is None else np.asarray(v) for v in vals], field.type.value_type))
        else:
            cols.append(pa.array(vals, type=field.type))
    return pa.RecordBatch.from_arrays(cols, schema=schema)


def frame_rows(batches: Iterator[pa.RecordBatch], array_columns: dict[str, object]) -> Iterator[dict]:
    """The rows of Arrow batches, each unpacked only when its turn comes.

    ``array_columns`` names the list columns to hand out as NumPy arrays (with their
    dtype); other columns become Python values.
    """
    for batch in batches:
        columns = list(zip(batch.schema.names, batch.columns))
        for i in range(batch.num_rows):
            yield {n: list_cell(c, i, array_columns[n]) if n in array_columns else c[i].as_py() for n, c in columns}


def _size(row: dict) -> int:
    """About how many bytes the arrays and texts of an output row take."""
    return sum(v.nbytes if isinstance(v, np.ndarray) else len(v) if isinstance(v, (bytes, str)) else 0 for v in row.values())


def frame_mapper(kernel: Callable[[dict], list[dict]], schema: pa.Schema,
                 array_columns: dict[str, object]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap ``kernel(row) -> output rows`` for ``mapInArrow``; rows are those of :func:`frame_rows`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for row in frame_rows(batches, array_columns):
            for out in kernel(row):
                pending.append(out)
                size += _size(out)
                if len(pending) >= ROWS_PER_OUTPUT_BATCH or size >= BYTES_PER_OUTPUT_BATCH:
                    full, pending, size = column_batch(pending, schema), [], 0
                    yield full
        if pending:
            yield column_batch(pending, schema)

    return run


def point_mapper(kernel: Callable[[dict], dict | None], key: str, schema: pa.Schema,
                 array_columns: dict[str, object]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap ``kernel(row) -> one array per column`` for ``mapInArrow``: one output row per element, with the frame's ``key`` first.

    A frame can give far more elements than it has pixels, so they leave in batches of bounded
    length.  The kernel returns None for a frame without elements.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in frame_rows(batches, array_columns):
            columns = kernel(row) or {schema.names[1]: ()}
            n = len(columns[schema.names[1]])
            for start in range(0, n, POINTS_PER_OUTPUT_BATCH):
                stop = min(n, start + POINTS_PER_OUTPUT_BATCH)
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(row[key], schema.types[0]), stop - start),
                                                  *[pa.array(columns[f.name][start:stop], f.type) for f in list(schema)[1:]]], schema=schema)

    return run


def spark_to_arrow_schema(ddl_fields: list[tuple[str, pa.DataType]]) -> pa.Schema:
    """An Arrow schema from (name, type) pairs."""
    return pa.schema(ddl_fields)


def map_in_arrow(df, fn, schema):
    """``df.mapInArrow(fn, schema)`` after making this package importable on the workers."""
    from growthlens.session import ship_package
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def map_frames(df, kernel: Callable[[dict], list[dict]], keep: tuple[str, ...], fields: list[tuple[str, str]],
               arrays: dict[str, object] | None = None):
    """Run ``kernel(row) -> output rows`` over frame rows: the result has the columns ``keep`` of ``df`` and ``fields``.

    fields: (name, Spark type) of the new columns.  arrays: list columns that the kernel gets as
    NumPy arrays, with their dtype; ``depth`` unless given.  The sensor's ``confidence``, as large
    as a frame's depth, is only handed over if it is among them.
    """
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = T.StructType([*[df.schema[k] for k in keep], *T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in fields))])
    arrays = arrays or {"depth": np.float64}
    given = df if "confidence" in (*arrays, *keep) else df.drop("confidence")
    return map_in_arrow(given, frame_mapper(kernel, to_arrow_schema(schema), arrays), schema)
