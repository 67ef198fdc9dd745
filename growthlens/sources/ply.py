"""Point clouds in text PLY files, read by what each file's own header says.

A header names elements with their number of items, and each element's properties in the
order of the values on its lines.  ``read_clouds`` takes files from any storage that Spark
reads, as a batch or as a stream; ``cloud_points`` and ``cloud_rejects`` parse them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators.frames import map_frames
from growthlens.sources import tables as t

#: Property in the file, column of the point table and its type.
PROPERTIES = [*[(c, c, "double") for c in ("x", "y", "z", "nx", "ny", "nz")], *[(c, c, "int") for c in ("red", "green", "blue")], ("c", "confidence", "double")]


def _vertex_lines(lines: list[str]) -> tuple[list[list[str]], list[str] | None, bool]:
    """The properties of the element ``vertex`` (as their words), its lines, and whether all promised lines are there."""
    elements, at = [], 0
    for at, line in enumerate(lines):
        words = line.split()
        if words[:1] == ["end_header"]:
            break
        if words[:1] == ["element"]:
            elements.append((words[1] if len(words) > 1 else "", int(words[2]) if len(words) > 2 and words[2].isdigit() else None, []))
        elif words[:1] == ["property"] and elements:
            elements[-1][2].append(words[1:])
    properties, found, start = [], None, at + 1
    for name, count, declared in elements:
        if name == "vertex" and found is None:
            properties, found = declared, lines[start:start + (count or 0)]
        start += count or 0
    return properties, found, start <= len(lines) and all(count is not None for _, count, _ in elements)


def _values(line: str, properties: list[list[str]]) -> list[str]:
    """A line's values, one per property; the values of a list property are passed over."""
    words, at, out = line.split(), 0, []
    for p in properties:
        if p[:1] == ["list"]:
            at += 1 + int(words[at])
            out.append("0")
        else:
            out.append(words[at])
            at += 1
    return out


def parse_ply(content: str | None) -> tuple[dict[str, np.ndarray] | None, str | None]:
    """The points of a PLY text by column, or the reason why it has none."""
    if not (content or "").strip():
        return None, "empty"
    lines = [line.removesuffix("\r") for line in content.removesuffix("\n").split("\n")]
    if lines[0].strip() != "ply":
        return None, "not_ply"
    lines = [line for line in lines[1:] if not line.startswith("comment")]
    if next((line.split() for line in lines if line.startswith("format")), None) != ["format", "ascii", "1.0"]:
        return None, "not_ascii"
    properties, found, whole = _vertex_lines(lines)
    names = [p[-1] if p else "" for p in properties]
    if found is None or not {"x", "y", "z"} <= set(names):
        return None, "no_coordinates"
    if not whole:
        return None, "short"
    try:
        values = np.array([_values(line, properties) for line in found], dtype=object).astype(np.float64).reshape(len(found), len(names))
    except (ValueError, IndexError):
        return None, "bad_number"
    if not np.isfinite(values).all():
        return None, "bad_number"
    return {column: values[:, names.index(name)] for name, column, _ in PROPERTIES if name in names}, None


def ply_document(columns: dict[str, np.ndarray]) -> str:
    """A PLY text of points; whole numbers are written as bytes, others so that they read back to the same value."""
    whole = {name: all(isinstance(v, int) for v in values) and name not in ("x", "y", "z") for name, values in columns.items()}
    header = ["ply", "format ascii 1.0", f"element vertex {len(next(iter(columns.values())))}",
              *[f"property {'uchar' if whole[name] else 'double'} {name}" for name in columns], "end_header"]
    return "\n".join([*header, *[" ".join(map(repr, point)) for point in zip(*columns.values())]])


def read_clouds(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """PLY files below ``path`` as ``file_path`` and ``content``."""
    reader = spark.readStream.schema("value string") if stream else spark.read
    files = reader.format("text").option("wholetext", True).option("recursiveFileLookup", True).load(path)
    return files.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def _parsed(files: DataFrame) -> DataFrame:
    def run(row):
        columns, reason = parse_ply(row["content"])
        n = 0 if columns is None else len(columns["x"])
        cast = {column: np.int32 if kind == "int" else np.float64 for _, column, kind in PROPERTIES}
        return [{"file_path": row["file_path"], "reason": reason, "point_index": np.arange(n, dtype=np.int32),
                 **{c: v.astype(cast[c]) for c, v in (columns or {}).items()}}]
    return map_frames(files.select("file_path", "content"), run, ("file_path",),
                      [("reason", "string"), ("point_index", "array<int>"), *[(c, f"array<{k}>") for _, c, k in PROPERTIES]], {"none": None})


def cloud_points(files: DataFrame) -> DataFrame:
    """One row per point of every file (``file_path``, ``content``) that can be read; undeclared properties are null."""
    columns = ["point_index", *[c for _, c, _ in PROPERTIES]]
    return _parsed(files).filter("reason is null").select("file_path", F.inline(F.arrays_zip(
        *[F.coalesce(c, F.array().cast(f"array<{k}>")).alias(c) for c, k in [("point_index", "int"), *[(c, k) for _, c, k in PROPERTIES]]]))).select("file_path", *columns)


def cloud_rejects(files: DataFrame) -> DataFrame:
    """The files without points and the reason: empty, not_ply, not_ascii, no_coordinates, short or bad_number."""
    return _parsed(files).filter("reason is not null").select("file_path", "reason")


def ingest_cloud_files(spark: SparkSession, root: str) -> DataFrame:
    """The points of all clouds from other tools, in one table."""
    return cloud_points(t.read_table(spark, root, "cloud_files"))


def write_cloud_files(files: DataFrame, path: str) -> None:
    """Write the point table and, beside it, the rejected files with their reasons."""
    cloud_points(files).write.mode("errorifexists").parquet(f"{path}/points")
    cloud_rejects(files).write.mode("errorifexists").parquet(f"{path}/rejects")
