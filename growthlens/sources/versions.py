"""Tables kept as numbered versions: readers see the last one that was written whole.

A table is a folder of ``version=<n>``.  A new version always takes a fresh number, so a
write that died half-way is redone beside its leftovers and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str, last: str) -> tuple[list[int], list[int]]:
    """Numbers of the versions there are, and of those whose part ``last`` (written last) is committed."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    taken = [int(name.split("=", 1)[1]) for name in names if name.startswith("version=")]
    marker = f"{last}/_SUCCESS" if last else "_SUCCESS"
    return taken, [n for n in taken if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/version={n}/{marker}"))]


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for a new version."""
    return f"{path}/version={max(_versions(spark, path, '')[0], default=0) + 1}"


def latest_version(spark: SparkSession, path: str, last: str = "") -> str | None:
    """The folder of the newest whole version, None if there is none."""
    done = _versions(spark, path, last)[1]
    return f"{path}/version={max(done)}" if done else None


def publish(df: DataFrame, path: str) -> None:
    """Write ``df`` as the table's new version."""
    df.write.mode("errorifexists").parquet(next_version(df.sparkSession, path))


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version's rows; none before the first version."""
    folder = latest_version(spark, path)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)
