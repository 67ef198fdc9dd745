"""Readers for catalog exports and file trees: filtered tables, label CSVs, artifact folders,
measure documents, growth-standard files and published training datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.sources.tables import read_table

# Column order of the positional (header-less) scan metadata export.
METADATA_COLUMNS = ("scan_id", "order", "artifact_id", "depthmap", "rgb", "manual_height", "manual_weight",
                    "manual_muac", "scan_version", "scan_type", "manual_date", "scan_date")
METADATA_SCHEMA = ("scan_id string, order int, artifact_id string, depthmap string, rgb string, "
                   "manual_height double, manual_weight double, manual_muac double, scan_version string, "
                   "scan_type int, manual_date timestamp_ntz, scan_date timestamp_ntz")


def read_catalog(spark: SparkSession, root: str, table: str, where: dict | None = None) -> DataFrame:
    """A catalog table filtered by equality (``{col: value}``) or LIKE (values containing ``%``).

    The filters are column predicates, so they reach the Parquet scan.
    """
    df = read_table(spark, root, table)
    for col, value in (where or {}).items():
        if isinstance(value, str) and "%" in value:
            df = df.filter(F.col(col).like(value))
        elif value is None:
            df = df.filter(F.col(col).isNull())
        else:
            df = df.filter(F.col(col) == F.lit(value))
    return df


def read_metadata(spark: SparkSession, path: str, layout: str = "header", schema: str | None = None) -> DataFrame:
    """Label or result CSVs: with a header row, or in the 12-column positional scan layout.

    Quotes around values are stripped by the CSV reader; string columns are trimmed.
    """
    if layout == "positional":
        df = spark.read.schema(schema or METADATA_SCHEMA).option("header", False).option("quote", '"').csv(path)
    elif layout == "header":
        reader = spark.read.option("header", True).option("quote", '"')
        df = reader.schema(schema).csv(path) if schema else reader.option("inferSchema", True).csv(path)
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return df.select(*[F.trim(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
                       else F.col(f.name) for f in df.schema.fields])


def index_artifacts(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """An artifact table from a file tree ``scans/<person>/<scan_type>/<file>`` (contents not read).

    Only the listing columns of the binary-file source are selected, so file
    contents are pruned and never loaded.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob)
             .load(root).select("path", "modificationTime", "length"))
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    return files.select(F.col("path").alias("file_path"), F.element_at(parts, n - 2).alias("qr_code"),
                        F.element_at(parts, n - 1).try_cast("int").alias("scan_type"),
                        F.element_at(parts, n).alias("file_name"),
                        F.col("modificationTime").alias("modified_at"), F.col("length").alias("file_size"))


def read_measure_documents(spark: SparkSession, measures_path: str, persons_path: str) -> DataFrame:
    """Manual measure JSON documents (``{field: {"value": v}}``) joined to their person documents.

    The person is identified by the folder holding the measure document
    (``.../<qr_code>/measure/...``); only documents with type 'manual' are kept.
    """
    reader = spark.read.option("multiLine", True).option("recursiveFileLookup", True)
    m = reader.json(measures_path).withColumn("__path", F.col("_metadata.file_path"))
    p = reader.json(persons_path)

    def val(df, c):
        return F.col(f"{c}.value") if c in df.columns else F.lit(None)

    measures = m.select(F.regexp_extract("__path", r"/([^/]+)/measure/", 1).alias("qr_code"),
                        val(m, "type").cast("string").alias("type"), val(m, "height").cast("double").alias("height"),
                        val(m, "weight").cast("double").alias("weight"), val(m, "muac").cast("double").alias("muac"),
                        val(m, "timestamp").cast("long").alias("timestamp_ms")).filter(F.col("type") == "manual")
    persons = p.select(val(p, "qrcode").cast("string").alias("qr_code"), val(p, "sex").cast("string").alias("sex"),
                       val(p, "birthday").cast("long").alias("birthday_ms"))
    return measures.join(persons, "qr_code", "left")


def read_label_files(spark: SparkSession, root: str, order: Sequence[str] = ("height", "weight")) -> DataFrame:
    """The labels kept beside samples below ``root``: one row per folder that has a ``targets.json`` or ``target.txt``.

    ``targets.json`` is an object of ``height``, ``weight``, ``muac``, ``age`` and ``sex``; ``target.txt``
    holds numbers separated by commas, named by ``order``.  Where a folder has both, the object's values
    count first.  A value that is missing or no number is null; so are all of an unreadable file.
    """
    files = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).option("pathGlobFilter", "target{s.json,.txt}")
             .text(root).select("value", F.col("_metadata.file_path").alias("path")))
    fields = ("height", "weight", "muac", "age", "sex")
    named = F.from_json("value", ", ".join(f"{c} string" for c in fields))
    listed = F.split("value", ",")
    is_object = F.endswith("path", F.lit(".json"))
    cast = lambda c, name: F.trim(c) if name == "sex" else F.trim(c).try_cast("double")
    return files.groupBy(F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder")).agg(*[
        F.coalesce(F.max(F.when(is_object, cast(named[c], c))),
                   F.max(F.when(~is_object, cast(F.get(listed, F.lit(order.index(c))), c))) if c in order else F.lit(None)).alias(c)
        for c in fields])


def load_growth_standards(spark: SparkSession, files: dict[tuple[str, str], str], key: str | None = None) -> DataFrame:
    """Unite LMS tables into the (chart, sex, key, l, m, s) dimension.

    ``files`` maps (chart, sex) to a tab-separated file with a header, or to a ``.json``
    file with an array of objects.  Either holds the key column (``Day``, ``Length`` or
    ``Height``; lengths and heights in cm become millimetres) and ``L``, ``M``, ``S``.
    """
    out = None
    for (chart, sex), path in files.items():
        df = (spark.read.option("multiLine", True).json(path) if path.endswith(".json")
              else spark.read.option("header", True).option("sep", "\t").option("inferSchema", True).csv(path))
        cols = {c.lower(): c for c in df.columns}
        k = key or next(c for c in ("day", "age", "length", "height") if c in cols)
        kcol = F.col(cols[k]).cast("double")
        kcol = F.round(kcol * 10).cast("int") if k in ("length", "height") else kcol.cast("int")
        part = df.select(F.lit(chart).alias("chart"), F.lit(sex).alias("sex"), kcol.alias("key"),
                         F.col(cols["l"]).cast("double").alias("l"), F.col(cols["m"]).cast("double").alias("m"),
                         F.col(cols["s"]).cast("double").alias("s"))
        out = part if out is None else out.unionByName(part)
    return out


def read_training_dataset(spark: SparkSession, root: str, version: str | None = None,
                          targets: Sequence[str] = ("height",), scan_types: Sequence[int] | None = None) -> DataFrame:
    """Samples of a published dataset with the chosen targets; the default version is the last finished one by name.

    A scan-type choice prunes the ``scan_type=`` partitions at listing time.
    """
    if version is None:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(root)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        written = [st.getPath() for st in fs.listStatus(path) if st.isDirectory()]
        version = max(p.getName() for p in written if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "manifest")))
    df = spark.read.parquet(f"{root.rstrip('/')}/{version}/samples")
    if scan_types is not None:
        df = df.filter(F.col("scan_type").isin(*scan_types))
    keys = [c for c in ("artifact_id", "person_id", "scan_id", "scan_type", "order_number") if c in df.columns]
    return df.select(*keys, *targets, "shape", "values")
