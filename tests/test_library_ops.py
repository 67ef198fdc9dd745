"""Readers and helper operators on files and rows built by the test (values made up for the tests)."""

import json
import math
import os

import numpy as np
import pytest

from growthlens.operators import catalog as cat
from growthlens.operators import cleaning as cl
from growthlens.operators import masks as mk
from growthlens.operators import models as mo
from growthlens.plans import catalog as pc
from growthlens.sources import files as fs
from tests.reference import duckdb_result


def test_read_catalog_filters(spark, sf):
    got = fs.read_catalog(spark, sf, "artifacts", {"format": "depth", "file_path": "scans/%/100/%"}).count()
    exp = duckdb_result(sf, "SELECT count(*) AS n FROM artifacts WHERE format = 'depth' AND file_path LIKE 'scans/%/100/%'")
    assert got == int(exp.n[0]) and got > 0


def test_read_metadata_positional(spark, scratch):
    path = os.path.join(scratch, "meta.csv")
    with open(path, "w") as fh:
        fh.write('"s1",1," a1 ","d.depth","r.jpg",90.5,12.0,14.1,"v0.9.1",100,2021-01-01 10:00:00,2021-01-01 11:00:00\n')
    r = fs.read_metadata(spark, path, layout="positional").first()
    assert (r.scan_id, r.order, r.artifact_id, r.manual_height, r.scan_type) == ("s1", 1, "a1", 90.5, 100)


def test_index_artifacts_from_a_tree(spark, scratch):
    for name in ("depth_q1_100_001.depth", "rgb_q1_100_001.jpg"):
        d = os.path.join(scratch, "scans", "q1", "100")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(b"x" * 10)
    rows = fs.index_artifacts(spark, os.path.join(scratch, "scans"), "*.depth").collect()
    assert len(rows) == 1 and rows[0].qr_code == "q1" and rows[0].scan_type == 100 and rows[0].file_size == 10


def test_measure_documents(spark, scratch):
    mdir = os.path.join(scratch, "docs", "q7", "measure", "m1")
    os.makedirs(mdir)
    with open(os.path.join(mdir, "measure.json"), "w") as fh:
        json.dump({"type": {"value": "manual"}, "height": {"value": 88.2}, "weight": {"value": 12.5},
                   "muac": {"value": 14.0}, "timestamp": {"value": 1600000000000}}, fh)
    pdir = os.path.join(scratch, "persons")
    os.makedirs(pdir)
    with open(os.path.join(pdir, "p.json"), "w") as fh:
        json.dump({"qrcode": {"value": "q7"}, "sex": {"value": "female"}, "birthday": {"value": 1500000000000}}, fh)
    r = fs.read_measure_documents(spark, os.path.join(scratch, "docs"), pdir).first()
    assert (r.qr_code, r.height, r.sex) == ("q7", 88.2, "female")


def test_growth_standard_files(spark, scratch):
    a = os.path.join(scratch, "wfa_boys.txt")
    with open(a, "w") as fh:
        fh.write("Day\tL\tM\tS\n0\t0.35\t3.3\t0.146\n1\t0.34\t3.32\t0.145\n")
    b = os.path.join(scratch, "wfl_girls.txt")
    with open(b, "w") as fh:
        fh.write("Length\tL\tM\tS\n45.0\t-0.38\t2.46\t0.09\n45.1\t-0.38\t2.48\t0.09\n")
    rows = {(r.chart, r.sex, r.key) for r in fs.load_growth_standards(spark, {("wfa", "M"): a, ("wfl", "F"): b}).collect()}
    assert rows == {("wfa", "M", 0), ("wfa", "M", 1), ("wfl", "F", 450), ("wfl", "F", 451)}


def test_growth_standards_from_json(spark, scratch):
    path = os.path.join(scratch, "wfh.json")
    with open(path, "w") as fh:
        json.dump([{"Height": "65.0", "L": "-0.35", "M": "7.4327", "S": "0.08217"}, {"Height": "65.1", "L": "-0.35", "M": "7.4563", "S": "0.08216"}], fh, indent=4)
    rows = [tuple(r) for r in fs.load_growth_standards(spark, {("wfh", "M"): path}).orderBy("key").collect()]
    assert rows == [("wfh", "M", 650, -0.35, 7.4327, 0.08217), ("wfh", "M", 651, -0.35, 7.4563, 0.08216)]


def test_label_files_beside_samples(spark, scratch):
    """Made-up labels: as an object, as numbers, as both, and broken."""
    files = {"a/targets.json": '{"height": 88.5, "weight": "12", "muac": null, "age": 700, "sex": "female"}', "b/target.txt": "90.1, 13.5\n",
             "c/target.txt": "1,2", "c/targets.json": '{"height": 70}', "d/target.txt": "x", "e/targets.json": "{", "f/other.txt": "1,2"}
    for name, text in files.items():
        os.makedirs(os.path.join(scratch, "labels", os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(scratch, "labels", name), "w") as fh:
            fh.write(text)
    got = {r.folder[-1]: tuple(r)[1:] for r in fs.read_label_files(spark, os.path.join(scratch, "labels")).collect()}
    assert got == {"a": (88.5, 12.0, None, 700.0, "female"), "b": (90.1, 13.5, None, None, None), "c": (70.0, 2.0, None, None, None),
                   "d": (None,) * 5, "e": (None,) * 5}


def test_paths_move_only_with_their_prefix(spark):
    df = spark.createDataFrame([("/old.d/x/old.d/y",), ("/olded/x",), ("z/old.d/",), (None,)], "p string")
    got = [r[0] for r in df.select(cat.moved_path(df.p, "/old.d/", "s3://new/")).collect()]
    assert got == ["s3://new/x/old.d/y", "/olded/x", "z/old.d/", None]


def test_cohort_labels_and_dedupe(spark):
    df = spark.createDataFrame(
        [(1, 500, 100, "good", " Male", 80.0, 10.0, None), (2, 100, 100, "good", "f", 80.0, 10.0, "Train"),
         (3, 600, 201, "odd", "F", 70.0, 9.0, None), (4, 700, 102, "bad", None, None, 9.0, "Test")],
        "id long, age_days int, scan_type int, tag string, sex string, height double, weight double, data_category string")
    c = cl.select_cohort(df, scan_types=[100, 201, 102], group="Train")
    assert sorted(r.id for r in c.collect()) == [1, 3]
    lab = {r.id: r for r in cl.clean_labels(df).collect()}
    assert set(lab) == {1, 2} and lab[1].sex_code == 1 and lab[2].sex_code == 0 and lab[1].standing == 1
    filled = cl.clean_labels(df, defaults={"height": 0.0})
    assert 4 in {r.id for r in filled.collect()}
    d = spark.createDataFrame([(1, 3, "b"), (1, 2, "a"), (2, 5, "c")], "k long, t long, v string")
    assert {(r.k, r.v) for r in cl.dedupe(d, ["k"], ["t"]).collect()} == {(1, "a"), (2, "c")}


def test_pair_by_name_and_time_fields(spark):
    files = spark.createDataFrame([("s/q/100/depth_q_1_001.depth",), ("s/q/100/rgb_q_1_001.jpg",),
                                   ("s/q/100/rgb_q_1_002.jpg",), ("s/q/101/depth_q_1_001.depth",)], "file_path string")
    pairs = cat.pair_by_name(files).collect()
    assert len(pairs) == 1 and pairs[0].rgb_path.endswith("_001.jpg")
    df = spark.createDataFrame([(1600000000000, "rgb_x_12.345.jpg", 800)], "ms long, name string, age int")
    r = cat.time_fields(df, epoch_ms="ms", image_name="name", time_col="epoch_time", age_col="age").first()
    assert r.device_seconds == 12.345 and r.age_years == 2 and r.epoch_time.year == 2020


def test_artifact_catalog_labels(spark, mini):
    rows = pc.artifact_catalog(spark, mini, category="Train").collect()
    assert rows and {r.person_id for r in rows} == {1}
    assert all(r.height == 80.0 for r in rows if r.scan_id == 10)


def test_batch_scoring_with_a_supplied_model(spark):
    df = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(50)], "id long, features array<double>")

    def linear():
        w = np.array([3.0, 0.5])
        return lambda x: x @ w + 1.0

    got = {r.id: r.predicted for r in mo.score_artifacts(df, "features", {"lin": linear}, batch_size=16,
                                                        input_shape=[2]).collect()}
    assert all(got[i] == pytest.approx(3.0 * i + 2.0) for i in range(50))


def test_reconstruction_scores(spark):
    x, z = [0.0, 1.0, 1.0], [-2.0, 0.5, 3.0]
    df = spark.createDataFrame([("a", x, z)], "dataset string, values array<double>, logits array<double>")
    expected = sum(-(xi * math.log(1 / (1 + math.exp(-zi))) + (1 - xi) * math.log(1 - 1 / (1 + math.exp(-zi))))
                   for xi, zi in zip(x, z))
    assert mo.reconstruction_scores(df).first().mean_anomaly_score == pytest.approx(expected)


def test_mask_measures(spark):
    frames = spark.createDataFrame([("f1", 1, [0.0, 0.05, 1.0, 1.2]), ("f2", 1, [0.0, 0.0, 0.0, 0.0])],
                                   "file_path string, scan_id long, depth array<double>")
    masks = spark.createDataFrame([("f1", [1.0, 1.0, 1.0, 0.0]), ("f2", [0.0, 0.0, 0.0, 0.0])],
                                  "file_path string, mask array<double>")
    assert mk.sensor_validity(frames, masks).first().validity == pytest.approx(1 / 3)
    det = spark.createDataFrame([(1, 0, "person", 0.9, [0.6, 0.4, 0.9, 0.1]), (1, 1, "person", 0.5, [1.0, 1.0, 1.0, 1.0])],
                                "image_id long, detection_index int, label string, score double, mask array<double>")
    rows = mk.mask_coverage(det).collect()
    assert len(rows) == 1 and rows[0].area == 2 and rows[0].percent == 50.0
