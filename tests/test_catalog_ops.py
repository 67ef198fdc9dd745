"""Joins, cleaning and parsing on rows built by the test (with odd rows)."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.functions.ordering import global_position, seeded_hash
from growthlens.operators import catalog as cat
from growthlens.operators import evaluation as ev
from growthlens.operators.models import auc
from growthlens.plans import catalog as pc
from growthlens.plans import growth as pg
from growthlens.plans import pose as ppo
from growthlens.plans import quality as pq


def test_nearest_in_time_tie_goes_to_later_colour(spark):
    depth = spark.createDataFrame([(1, 10, 5.0), (2, 10, 9.0), (3, 11, 1.0)], "artifact_id long, scan_id long, device_seconds double")
    colour = spark.createDataFrame([(7, 10, 4.5), (8, 10, 5.5), (9, 10, 9.0), (10, 10, 9.0)],
                                   "artifact_id long, scan_id long, device_seconds double")
    got = {r.depth_artifact_id: (r.rgb_artifact_id, r.gap_seconds) for r in cat.nearest_in_time(depth, colour).collect()}
    assert got[1] == (8, 0.5)            # equal distance: the later frame
    assert got[2] == (10, 0.0)           # same time twice: the larger id
    assert 3 not in got                  # no colour frame in that scan


def test_interval_join_boundaries(spark):
    t0 = datetime(2021, 1, 1, 23, 0)
    left = spark.createDataFrame([(1, 5, t0)], "artifact_id long, person_id long, captured_at timestamp_ntz")
    right = spark.createDataFrame(
        [(10, 5, t0 + timedelta(hours=24)), (11, 5, t0 - timedelta(hours=24)),
         (12, 5, t0 + timedelta(hours=24, microseconds=1)), (13, 6, t0)],
        "measurement_id long, person_id long, measured_at timestamp_ntz")
    ids = sorted(r.measurement_id for r in cat.within_interval(left, right, "person_id", "captured_at",
                                                                "measured_at").collect())
    assert ids == [10, 11]


def test_same_day_truth_takes_the_earliest(spark, mini):
    from growthlens.sources import tables as t
    truth = ev.same_day_truth(t.manual_measurements(spark, mini)).filter("person_id = 1").collect()
    assert len(truth) == 1 and truth[0].measurement_id == 100 and truth[0].height == 80.0


def test_inconsistent_children(spark, mini):
    got = {r.person_id: r for r in pq.inconsistent_persons(spark, mini).collect()}
    assert set(got) == {1, 2}
    assert got[1].max_same_day_diff == pytest.approx(3.0) and got[1].n_days == 1
    assert got[2].max_day_drift == pytest.approx(6.0)
    kept = pq.exclude_inconsistent_persons(spark, mini).select("person_id").distinct().collect()
    assert {r.person_id for r in kept} == {3}


def test_gate_reasons(spark, mini):
    got = {r.result_id: r.reject_reason for r in pq.gate_height_results(spark, mini).collect()}
    assert got[1] is None and got[3] == "not_a_number" and got[4] == "not_a_number"
    assert got[5] == "lying_too_large" and got[6] == "too_small"


def test_pose_documents(spark, mini):
    rejects = {r.result_id: r.reason for r in ppo.pose_rejects(spark, mini).collect()}
    assert rejects == {13: "invalid_json", 15: "missing_pose_result"}
    rows = ppo.ingest_pose_results(spark, mini).collect()
    assert {r.result_id for r in rows} == {12} and len(rows) == 17
    assert rows[0].joint_name == "nose" or {r.joint_name for r in rows} >= {"nose", "right_ankle"}
    wide = {r.result_id: r for r in ppo.joint_scores_wide(spark, mini).collect()}
    assert wide[13].score_nose == 0.0 and wide[14].score_nose == 0.0 and wide[12].score_right_ankle == pytest.approx(0.66)
    summary = ppo.summarize_poses(spark, mini).collect()
    assert len(summary) == 1 and summary[0].missing_pairs == ["15-13"] and summary[0].n_pairs_found == 18
    report = {r.pair: r for r in ppo.missing_keypoint_report(spark, mini).collect()}
    assert report["15-13"].misses == 2 and report["0-1"].misses == 1   # the empty document misses every pair
    assert report["15-13"].images == 2 and report["15-13"].images_with_missing == 2


def test_skeleton_files(spark, mini):
    rejects = {r.file_path: r.reason for r in ppo.skeleton_rejects(spark, mini).collect()}
    assert rejects == {"skeletons/10/2001.obj": "joint_count", "skeletons/10/2002.obj": "bad_line"}
    joints = ppo.ingest_skeletons(spark, mini)
    assert joints.count() == 34                                        # repeats once, nan kept
    assert joints.filter(F.isnan("x")).count() == 1
    h = {r.artifact_id: r for r in ppo.measure_height_from_pose(spark, mini).collect()}
    # The built skeleton stands: nose at y = 1.0 m.
    assert h[2000].standing and h[2000].height == pytest.approx(1.0 * 100 + 10.7)
    feats = ppo.bone_features(spark, mini).filter("artifact_id = 2000").first().features
    assert len(feats) == 46


def test_classify_boundaries(spark):
    from growthlens.operators.growth import classify_nutrition
    rows = spark.createDataFrame([(1, 1, -2.0, -3.0, -2.0, None), (2, 1, -3.01, None, None, 11.4),
                                  (3, 1, None, None, None, None), (4, 1, 0.0, 0.0, -2.5, 13.0)],
                                 "measurement_id long, person_id long, z_wfa double, z_lhfa double, z_wfs double, muac double")
    got = {r.measurement_id: r for r in classify_nutrition(rows).collect()}
    assert (got[1].underweight, got[1].stunting, got[1].acute) == ("healthy", "moderate", "healthy")
    assert (got[2].underweight, got[2].stunting, got[2].acute) == ("severe", None, "SAM")
    assert got[3].acute is None and got[4].acute == "MAM"


def test_zscore_is_zero_at_the_median_and_extends_linearly(spark, mini):
    z = {r.measurement_id: r for r in pg.growth_zscores(spark, mini).collect()}
    assert z[105].z_wfa is None                                       # NULL age
    assert z[100].sex == "F" and z[103].sex == "M"
    from growthlens.functions.growth import lms_zscore
    df = spark.createDataFrame([(9.0, 0.1, 9.0, 0.11), (30.0, 0.1, 9.0, 0.11)], "y double, l double, m double, s double")
    vals = [r.z for r in df.select(lms_zscore(F.col("y"), F.col("l"), F.col("m"), F.col("s")).alias("z")).collect()]
    assert vals[0] == 0.0
    sd = lambda k: 9.0 * (1 + 0.1 * 0.11 * k) ** (1 / 0.1)
    assert vals[1] == pytest.approx(round(3 + (30.0 - sd(3)) / (sd(3) - sd(2)), 2))


def test_global_position_is_exact_and_repeatable(spark):
    df = spark.range(5000).withColumn("h", seeded_hash(7, "id"))
    a = global_position(df, ["h", "id"], bits=4, total="n").toPandas().sort_values("id")
    b = global_position(df.repartition(13), ["h", "id"], bits=4, total="n").toPandas().sort_values("id")
    assert sorted(a["position"]) == list(range(5000)) and (a["n"] == 5000).all()
    assert list(a["position"]) == list(b["position"])
    expected = a.sort_values(["h", "id"])["id"].tolist()
    assert a.sort_values("position")["id"].tolist() == expected


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(1)
    scores = np.round(rng.random(300), 2)
    labels = rng.random(300) < 0.4
    df = spark.createDataFrame([(bool(l), float(s)) for l, s in zip(labels, scores)], "actual boolean, score double")
    pos, neg = scores[labels], scores[~labels]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc(df, bits=3).first().auc == pytest.approx(brute)


def test_filter_supported_scans_versions(spark, mini):
    got = {r.scan_id: r.scan_version for r in pc.filter_supported_scans(spark, mini).collect()}
    assert set(got) == {10, 12} and got[12] == "v0.9.1"              # v0.8 and NULL versions dropped


def test_pending_pose_artifacts(spark, mini, scratch):
    first = {r.artifact_id for r in pc.pending_pose_artifacts(spark, mini).collect()}
    assert first == set()                                             # every colour frame has a pose result
    done = f"{scratch}/done"
    pc.record_processed(spark.createDataFrame([(2000,)], "artifact_id long"), done)
    assert pc.pending_pose_artifacts(spark, mini, done).count() == 0


def test_curated_merge_is_idempotent(spark, mini, scratch):
    table = f"{scratch}/curated"
    updates = pq.curate_measurements(spark, mini)
    v1 = pq.merge_curated(spark, updates, table)
    v2 = pq.merge_curated(spark, updates, table)
    a = spark.read.parquet(v1).orderBy("measurement_id").collect()
    b = spark.read.parquet(v2).orderBy("measurement_id").collect()
    assert a == b and len({r.measurement_id for r in a}) == len(a)
    reasons = {r.measurement_id: r.reason for r in pq.measurement_quarantine(spark, mini).collect()}
    assert reasons[103] == "missing_weight"
