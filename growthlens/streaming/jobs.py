"""Structured Streaming jobs over files arriving in the catalog folder.

Each job reads a table of the catalog folder as a file stream and keeps its
offsets (and any de-duplication state) in a checkpoint below
``spark.checkpoint.dir``.  Append-only results go to Spark's file sink, which
commits every micro-batch exactly once through its metadata log, so a job that
is stopped, or loses executors, and is started again neither loses nor repeats
rows, and never deletes anything.  ``run``-style functions process what is
available and return the sink table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.session import checkpoint_root
from growthlens.sources import pose as ps
from growthlens.sources.versions import publish as publish_version
from growthlens.sources.versions import read_latest


def _paths(spark: SparkSession, root: str, job: str, output: str | None) -> tuple[str, str]:
    key = hashlib.sha1("\n".join([root.rstrip("/"), *([output] if output else [])]).encode()).hexdigest()[:12]
    base = f"{checkpoint_root(spark)}/{job}/{key}"
    return f"{base}/checkpoint", (output or f"{base}/output")


def table_stream(spark: SparkSession, root: str, name: str, bytes_per_trigger: int = 4 << 30) -> DataFrame:
    """A table of the catalog read as a file stream with the table's own schema.

    Files that wait are taken together, ``bytes_per_trigger`` at a time: every micro-batch commits
    all state and reads the tables at rest again, whatever the number and size of its files.

    A table stored as a folder is watched itself, for new part files.  A table stored as one
    file is watched through the catalog folder, for later ``<name>-<part>.parquet`` files.
    """
    table = f"{root.rstrip('/')}/{name}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(table).schema).option("maxBytesPerTrigger", bytes_per_trigger)
    path, fs = _fs(spark, table)
    if fs.getFileStatus(path).isDirectory():
        return stream.parquet(table)
    return stream.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                 "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}


def _run(spark: SparkSession, writer, path: str | None = None) -> None:
    """Process what is available, with the state on the executors' disks, as ids and children seen grow without end.

    A query takes the session's settings over as it starts, so they are only changed for that
    moment.  A checkpoint keeps the kind of state it began with.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    for k, v in STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        query = writer.trigger(availableNow=True).start(path)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _to_files(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to Parquet files at ``path`` through the exactly-once file sink."""
    _run(df.sparkSession, df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint), path)


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_artifact_catalog(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Ingest artifact uploads into a catalog table: upload retries dropped, late uploads kept.

    Streaming de-duplication on artifact_id keeps the ids seen so far in the state
    store (no watermark, so a retry is caught however late it comes).
    """
    checkpoint, out = _paths(spark, root, "stream_artifact_catalog", output)
    stream = table_stream(spark, root, "artifacts")
    _to_files(stream.dropDuplicates(["artifact_id"]), f"{out}/catalog", checkpoint)
    return _read_sink(spark, f"{out}/catalog", stream.schema)


LAG_SCHEMA = "capture_date date, format string, n_frames bigint, n_late bigint, max_lag_hours double"


def stream_upload_lag(spark: SparkSession, root: str, output: str | None = None,
                      late_hours: float = 24.0) -> DataFrame:
    """Frames received and late uploads per capture day and format, counted once per artifact.

    Streaming de-duplication keeps the seen artifact ids in the state store and
    the grouped counts are emitted in complete mode.  Each micro-batch writes the
    whole report to a fresh attempt folder and marks it committed; the report is
    the latest committed batch, so a re-run batch only adds a folder.
    """
    checkpoint, out = _paths(spark, root, "stream_upload_lag", output)
    report = f"{out}/report"
    lag_h = F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("uploaded_at")) / 3.6e9
    s = (table_stream(spark, root, "artifacts").dropDuplicates(["artifact_id"])
         .select(F.to_date("captured_at").alias("capture_date"), "format", lag_h.alias("lag_hours")))
    agg = s.groupBy("capture_date", "format").agg(F.count(F.lit(1)).alias("n_frames"),
                                                  F.count_if(F.col("lag_hours") > late_hours).alias("n_late"),
                                                  F.max("lag_hours").alias("max_lag_hours"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{report}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")

    _run(spark, agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint))
    return _latest_committed(spark, report, LAG_SCHEMA)


def _latest_committed(spark: SparkSession, report: str, schema: str) -> DataFrame:
    """The newest batch folder holding a committed attempt (a ``_SUCCESS`` marker)."""
    if not _exists(spark, report):
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    _, fs = _fs(spark, report)
    batches = sorted((st.getPath() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(report))
                      if st.getPath().getName().startswith("batch=")), key=lambda p: p.getName(), reverse=True)
    for b in batches:
        for st in fs.listStatus(b):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                return spark.read.schema(schema).parquet(st.getPath().toString())
    return spark.createDataFrame([], schema)


KEYPOINT_SCHEMA = ("result_id bigint, artifact_id bigint, person_index int, joint int, joint_name string, x double, "
                   "y double, score double, body_pose_score double, bbox_confidence double, n_persons int")
QUARANTINE_SCHEMA = "result_id bigint, reason string"


def stream_pose_results(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Flatten pose results into joint rows as they are written; unparsable documents go to quarantine.

    Two file-sink queries share the source: keypoint rows and quarantined
    documents, each with its own checkpoint.
    """
    checkpoint, out = _paths(spark, root, "stream_pose_results", output)
    parsed = ps.parse_pose(table_stream(spark, root, "artifact_results").filter(F.col("model_id") == "pose_hr_v1"))
    _to_files(ps.keypoint_rows(parsed), f"{out}/keypoints", f"{checkpoint}/keypoints")
    _to_files(parsed.filter(~F.col("parsed")).select("result_id", F.col("reject_reason").alias("reason")),
              f"{out}/quarantine", f"{checkpoint}/quarantine")
    return _read_sink(spark, f"{out}/keypoints", KEYPOINT_SCHEMA)


def pose_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The quarantined pose documents written by :func:`stream_pose_results`."""
    _, out = _paths(spark, root, "stream_pose_results", output)
    return _read_sink(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)


HEIGHT_SCHEMA = "file_path string, floor double, height_cm double, reject_reason string, pitch double, heading double"


def stream_frame_heights(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Decode capture files as they arrive and emit each frame's geometric height and camera angles.

    Decoding and one geometry kernel (which also passes rejected files through
    with their reason) run inside the stream; the catalog side is a stream-static
    join, and results go to the exactly-once file sink.
    """
    from growthlens.plans import depth as pdp
    from growthlens.sources import captures as cp
    checkpoint, out = _paths(spark, root, "stream_frame_heights", output)
    files = table_stream(spark, root, "captures").select("file_path", "content").join(cp.frame_catalog(spark, root), "file_path", "left")
    frames = cp.with_pixel_intrinsics(cp.decode_captures(files))
    _to_files(pdp.frame_heights(frames), f"{out}/heights", checkpoint)
    return _read_sink(spark, f"{out}/heights", HEIGHT_SCHEMA)


ALERT_SCHEMA = "person_id bigint, measurement_id bigint, measured_at timestamp_ntz, acute string"


def stream_malnutrition_alerts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Children whose latest manual measurement shows acute malnutrition, kept as measurements arrive.

    The state holds each child's latest classed measurement (one row a child, no watermark), so
    the order of arrival, late rows and repeats do not matter.  Each micro-batch appends the
    children it changed; the latest row of a child is its present one, which also makes a batch
    that ran twice harmless.  The present alerts are then published as a new version of the
    table ``alerts``, which ``current_alerts`` reads.
    """
    from growthlens.functions.columns import sex_code
    from growthlens.operators import growth as gr
    from growthlens.sources import tables as t
    checkpoint, out = _paths(spark, root, "stream_malnutrition_alerts", output)
    persons = t.read_table(spark, root, "persons").select("person_id", sex_code("sex").alias("sex_code"))
    m = (table_stream(spark, root, "measurements").filter(F.col("type") == "manual")
         .withColumn("weight", F.when(F.col("weight") > 0, F.col("weight"))).join(persons, "person_id", "left"))
    scored = gr.score_growth(m, t.read_table(spark, root, "growth_standards"), indicators=("wfs",))
    classed = scored.select("person_id", F.struct("measured_at", "measurement_id", gr.acute_class("z_wfs", "muac").alias("acute")).alias("m"))
    latest = classed.filter("m.acute is not null").groupBy("person_id").agg(F.max("m").alias("m"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("person_id", "m.measurement_id", "m.measured_at", "m.acute").write.mode("append").parquet(f"{out}/latest")

    _run(spark, latest.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint))
    rows = _read_sink(spark, f"{out}/latest", ALERT_SCHEMA)
    present = rows.groupBy("person_id").agg(F.max(F.struct("measured_at", "measurement_id", "acute")).alias("m"))
    publish_version(present.filter(F.col("m.acute").isin("SAM", "MAM"))
                    .select("person_id", "m.measurement_id", "m.measured_at", "m.acute"), f"{out}/alerts")
    return current_alerts(spark, root, output)


def current_alerts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The alerts as :func:`stream_malnutrition_alerts` last left them."""
    return read_latest(spark, f"{_paths(spark, root, 'stream_malnutrition_alerts', output)[1]}/alerts", ALERT_SCHEMA)


ERROR_SCHEMA = "model_id string, month date, n_results bigint, mae double, bias double"
_DAY_SCHEMA = "person_id bigint, scan_date date, model_id string, month date, n bigint, off double, bias double, batch bigint"


def stream_height_errors(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every height model's error per month, kept while model results and manual measurements arrive in any order.

    The state holds, per child and day, the accepted results and the day's earliest manual
    height, so either may come first, however late, and an earlier measurement replaces the truth
    of results already counted.  Each micro-batch appends the sums of the days it changed; the
    last batch of a day counts, which makes a batch that ran twice harmless.  The errors are then
    published as a new version of the table ``errors``, which ``current_height_errors`` reads.
    """
    from growthlens.functions.columns import height_reject_reason
    from growthlens.sources import tables as t
    checkpoint, out = _paths(spark, root, "stream_height_errors", output)
    scans = t.read_table(spark, root, "scans").select("scan_id", "person_id", "scan_type", "started_at")
    frames = t.artifacts(spark, root).select("artifact_id", "scan_id").join(scans, "scan_id")
    value = F.col("float_value")
    result = F.struct("result_id", "model_id", F.trunc("started_at", "month").alias("month"), value.alias("value"))
    results = (table_stream(spark, root, "artifact_results").filter(F.col("model_id").startswith("height")).join(frames, "artifact_id")
               .filter(height_reject_reason("float_value", "scan_type").isNull())
               .select("person_id", F.to_date("started_at").alias("scan_date"), result.alias("result"), F.lit(None).cast("struct<at:timestamp_ntz,id:bigint,height:double>").alias("truth")))
    measured = F.struct(F.col("measured_at").cast("timestamp_ntz").alias("at"), F.col("measurement_id").alias("id"), "height")
    truths = (table_stream(spark, root, "measurements").filter("type = 'manual' and height is not null")
              .select("person_id", F.to_date("measured_at").alias("scan_date"), F.lit(None).cast(results.schema["result"].dataType).alias("result"), measured.alias("truth")))
    days = results.union(truths).groupBy("person_id", "scan_date").agg(F.collect_set("result").alias("results"), F.min("truth").alias("truth"))

    def add(batch: DataFrame, batch_id: int) -> None:
        off = F.col("r.value") - F.col("truth.height")
        (batch.filter("truth is not null").select("person_id", "scan_date", "truth", F.explode("results").alias("r"))
         .groupBy("person_id", "scan_date", "r.model_id", "r.month").agg(F.count("*").alias("n"), F.sum(F.abs(off)).alias("off"), F.sum(off).alias("bias"))
         .withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out}/days"))

    _run(spark, days.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint))
    last = (_read_sink(spark, f"{out}/days", _DAY_SCHEMA).groupBy("person_id", "scan_date", "model_id", "month")
            .agg(F.max_by(F.struct("n", "off", "bias"), "batch").alias("s")))
    publish_version(last.groupBy("model_id", "month").agg(F.sum("s.n").alias("n_results"), (F.sum("s.off") / F.sum("s.n")).alias("mae"),
                                                          (F.sum("s.bias") / F.sum("s.n")).alias("bias")), f"{out}/errors")
    return current_height_errors(spark, root, output)


def current_height_errors(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The errors as :func:`stream_height_errors` last left them."""
    return read_latest(spark, f"{_paths(spark, root, 'stream_height_errors', output)[1]}/errors", ERROR_SCHEMA)
