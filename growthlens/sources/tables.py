"""Catalog tables and their cleaned views.

Every table is one Parquet file ``<root>/<name>.parquet``.  The helpers here give
the de-duplicated views used by the jobs: upload retries repeat an artifact row,
and some measurement rows are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEPTH_FORMATS = ("depth", "application/zip")
COLOUR_FORMATS = ("rgb", "image/jpeg")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog table from ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Artifacts with upload retries removed (rows equal in artifact_id are copies)."""
    return read_table(spark, root, "artifacts").dropDuplicates(["artifact_id"])


def depth_artifacts(spark: SparkSession, root: str, processed_only: bool = False) -> DataFrame:
    """Depth-capture artifacts (optionally only processed ones), upload retries removed."""
    df = read_table(spark, root, "artifacts").filter(F.col("format").isin(*DEPTH_FORMATS))
    if processed_only:
        df = df.filter(F.col("status") == 204)
    return df.dropDuplicates(["artifact_id"])


def colour_artifacts(spark: SparkSession, root: str, processed_only: bool = False) -> DataFrame:
    """Colour-image artifacts (optionally only processed ones), upload retries removed."""
    df = read_table(spark, root, "artifacts").filter(F.col("format").isin(*COLOUR_FORMATS))
    if processed_only:
        df = df.filter(F.col("status") == 204)
    return df.dropDuplicates(["artifact_id"])


def measurements(spark: SparkSession, root: str) -> DataFrame:
    """Measurements with exact repeats removed (rows equal in measurement_id are copies)."""
    return read_table(spark, root, "measurements").dropDuplicates(["measurement_id"])


def manual_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Manual (ground-truth) measurements, exact repeats removed."""
    return (read_table(spark, root, "measurements")
            .filter(F.col("type") == "manual")
            .dropDuplicates(["measurement_id"]))


def results(spark: SparkSession, root: str, model_prefix: str | None = None,
            model_id: str | None = None, valid_only: bool = False) -> DataFrame:
    """Model results, optionally of one model or a model family, optionally only finite values."""
    df = read_table(spark, root, "artifact_results")
    if model_prefix is not None:
        df = df.filter(F.col("model_id").startswith(model_prefix))
    if model_id is not None:
        df = df.filter(F.col("model_id") == model_id)
    if valid_only:
        df = df.filter(F.col("float_value").isNotNull() & ~F.isnan("float_value"))
    return df
