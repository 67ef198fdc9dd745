"""Sampling laws, model quality bars and streaming restarts."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from growthlens.plans import sampling as ps
from growthlens.streaming import jobs as sj


def test_systematic_samples_example(spark, mini):
    rows = ps.systematic_samples(spark, mini, n=5).collect()
    assert len(rows) == 1
    # 20 frames 1000..1019 in capture order: positions 2, 6, 10, 14, 18.
    assert rows[0].artifact_ids == [1002, 1006, 1010, 1014, 1018]


def test_sliding_samples_count(spark, mini):
    rows = ps.sliding_samples(spark, mini, n=5).collect()
    assert len(rows) == 16 and sorted(r.start for r in rows) == list(range(16))
    assert all(len(r.artifact_ids) == 5 for r in rows)


def test_split_by_person_laws(spark, sf):
    a = ps.split_by_person(spark, sf, seed=3).toPandas()
    b = ps.split_by_person(spark, sf, seed=3).toPandas()
    per = a.groupby("person_id")["split"].nunique()
    assert (per == 1).all()
    n = a["person_id"].nunique()
    assert a.loc[a.split == "train", "person_id"].nunique() == math.floor(0.8 * n)
    assert a.sort_values("artifact_id")["split"].tolist() == b.sort_values("artifact_id")["split"].tolist()


def test_three_way_split_sizes(spark, sf):
    s = ps.split_scans_three_way(spark, sf, seed=1).toPandas()
    n = len(s)
    n_test = math.floor(0.1 * n)
    assert (s.split == "test").sum() == n_test
    assert (s.split == "validation").sum() == math.floor(0.1 * (n - n_test))


def test_shuffle_positions_cover_everything(spark, sf):
    s = ps.shuffle_into_batches(spark, sf, repeats=2, batch_size=100, seed=5).toPandas()
    assert sorted(s.position) == list(range(len(s)))
    sizes = s.groupby("batch").size()
    assert (sizes.iloc[:-1] == 100).all()


def test_assignments_are_stable_and_balanced(spark, sf, scratch):
    path = os.path.join(scratch, "assignments")
    first = ps.assign_new_persons(spark, sf, path, seed=2)
    ps.append_assignments(first, path)
    again = ps.assign_new_persons(spark, sf, path, seed=2)
    assert again.filter("is_new").count() == 0
    assert {(r.person_id, r.data_category) for r in first.collect()} == \
        {(r.person_id, r.data_category) for r in again.collect()}
    big = spark.range(20000).select(F.col("id").alias("person_id"))
    from growthlens.functions.ordering import unit_uniform
    share = big.select((unit_uniform(2, "person_id") < 0.25).cast("int").alias("t")).agg(F.avg("t")).first()[0]
    assert 0.23 <= share <= 0.27


def test_artifact_catalog_stream_restarts_without_repeats(spark, mini, scratch):
    out = os.path.join(scratch, "catalog-out")
    a = sj.stream_artifact_catalog(spark, mini, out).collect()
    b = sj.stream_artifact_catalog(spark, mini, out).collect()
    ids = [r.artifact_id for r in a]
    assert len(ids) == len(set(ids)) == 27 and sorted(a) == sorted(b)


def test_upload_lag_counts_each_artifact_once(spark, mini, scratch):
    rows = sj.stream_upload_lag(spark, mini, os.path.join(scratch, "lag-out")).collect()
    assert sum(r.n_frames for r in rows) == 27
    rgb = [r for r in rows if r.format == "rgb"][0]
    assert rgb.n_late == 3
