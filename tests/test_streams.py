"""Streams over tables stored as one file and as a folder of part files."""

import glob
import json
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from growthlens.plans import catalog, quality
from growthlens.sources import tables as t
from growthlens.streaming import jobs

STREAMS = {jobs.stream_artifact_catalog: "artifacts", jobs.stream_upload_lag: "artifacts", jobs.stream_pose_results: "artifact_results",
           jobs.stream_frame_heights: "captures", jobs.stream_malnutrition_alerts: "measurements", jobs.stream_height_errors: "artifact_results"}


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_folder_tables_stream_as_files_do(spark, sf, scratch, job):
    """Half of the table arrives as part files after the first run."""
    name = STREAMS[job]
    for file in glob.glob(f"{sf}/*.parquet"):
        if os.path.basename(file) != f"{name}.parquet":
            os.symlink(file, f"{scratch}/{os.path.basename(file)}")
    spark.read.parquet(f"{sf}/{name}.parquet").repartition(4).write.parquet(f"{scratch}/parts")
    parts = sorted(glob.glob(f"{scratch}/parts/*.parquet"))
    os.mkdir(f"{scratch}/{name}.parquet")
    for part in parts[:2]:
        shutil.copy(part, f"{scratch}/{name}.parquet")
    first = job(spark, scratch).count()
    for part in parts[2:]:
        shutil.copy(part, f"{scratch}/{name}.parquet")
    rounded = lambda df: sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())
    both = rounded(job(spark, scratch))
    assert both == rounded(job(spark, sf, f"{scratch}/whole")) and len(both) > 0 and first > 0


@pytest.mark.parametrize("job", [jobs.stream_upload_lag, jobs.stream_height_errors, jobs.stream_malnutrition_alerts, jobs.stream_frame_heights, jobs.stream_artifact_catalog], ids=lambda j: j.__name__)
def test_waiting_files_are_taken_together(spark, sf, scratch, job):
    """Every micro-batch costs a commit of all state, so many small files must not mean many of them."""
    name = STREAMS[job]
    for file in glob.glob(f"{sf}/*.parquet"):
        if os.path.basename(file) != f"{name}.parquet":
            os.symlink(file, f"{scratch}/{os.path.basename(file)}")
    spark.read.parquet(f"{sf}/{name}.parquet").repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    job(spark, scratch)
    checkpoint, _ = jobs._paths(spark, scratch, job.__name__, None)
    read = [json.loads(line)["batchId"] for log in glob.glob(f"{checkpoint}/sources/0/[0-9]*") for line in open(log) if line.startswith("{")]
    assert len(read) == 5 and set(read) == {0}


def test_height_errors_equal_those_of_the_whole_tables(spark, sf, scratch):
    accepted = quality.gate_height_results(spark, sf).filter("accepted").select("artifact_id", "model_id", "float_value", "result_id")
    scans = t.read_table(spark, sf, "scans").withColumn("day", F.to_date("started_at"))
    truth = (t.manual_measurements(spark, sf).filter("height is not null").groupBy("person_id", F.to_date("measured_at").alias("day"))
             .agg(F.min_by("height", F.struct("measured_at", "measurement_id")).alias("truth")))
    rows = accepted.join(t.artifacts(spark, sf).select("artifact_id", "scan_id"), "artifact_id").join(scans, "scan_id").join(truth, ["person_id", "day"])
    off = F.col("float_value") - F.col("truth")
    expected = {(r[0], r[1]): tuple(r)[2:] for r in rows.groupBy("model_id", F.trunc("day", "month")).agg(F.count("*"), F.avg(F.abs(off)), F.avg(off)).collect()}
    got = {(r.model_id, r.month): (r.n_results, r.mae, r.bias) for r in jobs.stream_height_errors(spark, sf, f"{scratch}/out").collect()}
    assert set(got) == set(expected) and all(got[k] == pytest.approx(expected[k]) for k in expected)
    again = jobs.stream_height_errors(spark, sf, f"{scratch}/out")
    assert again.agg(F.sum("n_results")).first()[0] == sum(v[0] for v in expected.values())


def test_a_release_names_nobody(spark, mini, scratch):
    frames = catalog.release_anonymous_frames(spark, mini, "made-up secret")
    rows = frames.collect()
    assert len({r.frame_key for r in rows}) == len(rows) == 27 and frames.columns == list(catalog.RELEASED)
    catalog.write_release(spark, mini, "made-up secret", f"{scratch}/release", f"{scratch}/keys")
    keys = {r.artifact_id: r for r in spark.read.parquet(f"{scratch}/keys").collect()}
    # Children 2 and 3 of the test share a sticker code, so they are one child.
    assert keys[1200].child_key == keys[1300].child_key != keys[1000].child_key and keys[1000].scan_key == keys[1001].scan_key
    assert sorted(r.frame_key for r in rows) == sorted(k.frame_key for k in keys.values())
    label = next(r for r in rows if r.frame_key == keys[1000].frame_key)
    assert (label.height, label.sex, label.age_days) == (80.0, "female", 882)
    assert label.file_path == f"scans/{label.child_key}/100/{label.frame_key}.depth"
    assert not any(re.search(r"q-\d|162\d{10}|2021", str(v)) for r in rows for v in r if isinstance(v, str) and not re.fullmatch("[0-9a-f]{64}", v) and "/" not in v)
    assert not any("q-" in r.file_path or "_" in r.file_path for r in rows)
    other = catalog.release_anonymous_frames(spark, mini, "another secret").collect()
    assert not {r.frame_key for r in rows} & {r.frame_key for r in other}
    with pytest.raises(ValueError):
        catalog.release_anonymous_frames(spark, mini, "")
