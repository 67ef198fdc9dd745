"""Session helpers shared by the command line and the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder, which
    on a cluster must be shared storage visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """``df`` written below the checkpoint folder and read again: computed once, and safe from lost executors."""
    path = f"{checkpoint_root(df.sparkSession)}/written-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session (once per context).

    Jobs that run Python on executors (frame decoding and kernels) pickle
    functions of this package by reference; the workers import it from a zip
    that Spark distributes with the job, as ``--py-files`` would.  The zip is
    written below the shared checkpoint folder, named by its content hash.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_growthlens_shipped", False):
        return
    import growthlens

    pkg = os.path.dirname(os.path.abspath(growthlens.__file__))
    base = os.path.dirname(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in sorted(os.walk(pkg)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, base), date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        z.writestr(info, fh.read())
    data = buf.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/pyfiles/growthlens-{digest}.zip")
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, False)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(path.toString())
    sc._growthlens_shipped = True
