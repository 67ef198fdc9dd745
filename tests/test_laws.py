"""Laws of the randomised and approximate jobs, checked against exact computations on sf0.01."""

import math

import numpy as np

from growthlens.plans import catalog as pc
from growthlens.plans import profiling as ppr
from growthlens.plans import sampling as ps
from growthlens.sources import tables as t
from tests.reference import duckdb_result


def test_approx_children_within_five_percent(spark, sf):
    got = ppr.approx_children_per_device_month(spark, sf).toPandas()
    exact = duckdb_result(sf, """SELECT d.model, CAST(date_trunc('month', s.started_at) AS DATE) AS month,
        count(*) AS n, count(DISTINCT s.person_id) AS c FROM scans s LEFT JOIN devices d USING (device_id)
        GROUP BY ALL""")
    got["month"] = got["month"].astype(str)
    exact["month"] = exact["month"].astype(str).str[:10]
    m = got.merge(exact, on=["model", "month"], how="outer")
    assert len(m) == len(got) == len(exact)
    assert (m.n_scans == m.n).all() and (m.children >= 1).all()
    assert ((m.children - m.c).abs() <= np.maximum(0.05 * m.c, 1)).mean() >= 0.95


def test_sample_per_scan(spark, sf):
    a = ps.sample_per_scan(spark, sf, k=2, seed=9).toPandas()
    b = ps.sample_per_scan(spark, sf, k=2, seed=9).toPandas()
    assert sorted(a.artifact_id) == sorted(b.artifact_id) and a.artifact_id.is_unique
    sizes = duckdb_result(sf, """SELECT scan_id, least(2, count(DISTINCT artifact_id)) AS k FROM artifacts
        WHERE format IN ('depth', 'application/zip') AND status = 204 GROUP BY scan_id""")
    got = a.groupby("scan_id").size().rename("g").reset_index().merge(sizes, on="scan_id", how="outer")
    assert (got.g == got.k).all()


def test_balanced_posture_sample_sizes(spark, sf):
    n = ps.balanced_posture_sample(spark, sf, start=10, end=600, seed=1).groupBy("label").count().toPandas()
    totals = duckdb_result(sf, """SELECT CASE CAST(floor(s.scan_type / 100) AS INTEGER) WHEN 1 THEN 'standing'
        WHEN 2 THEN 'lying' END AS label, count(DISTINCT a.artifact_id) AS total FROM artifacts a JOIN scans s USING (scan_id)
        WHERE a.format IN ('rgb', 'image/jpeg') GROUP BY 1 HAVING label IS NOT NULL""")
    m = n.merge(totals, on="label")
    assert (m["count"] == np.maximum(0, np.minimum(600, m.total) - 10)).all()


def test_top_up_and_subsets(spark, sf):
    cohort = ps.top_up_cohort(spark, sf, category="Test", size=60, seed=3).toPandas()
    members = t.read_table(spark, sf, "persons").filter("data_category = 'Test'").count()
    assert len(cohort) == max(60, members) and cohort.person_id.is_unique
    assert cohort.is_member.sum() == members
    tasks = ps.subset_tasks(spark, sf, seed=2).toPandas()
    n = t.read_table(spark, sf, "persons").count()
    for f, g in tasks.groupby("fraction"):
        assert len(g) == math.floor(n * f) and (g.split == "train").sum() == math.floor(0.8 * len(g))


def test_training_draws_are_eligible_and_repeatable(spark, sf):
    d = ps.draw_training_samples(spark, sf, size=200, sequence_length=3, seed=5)
    a, b = d.toPandas(), ps.draw_training_samples(spark, sf, size=200, sequence_length=3, seed=5).toPandas()
    assert sorted(a.draw_index) == list(range(200))
    assert a.sort_values("draw_index").artifact_ids.map(list).tolist() == \
        b.sort_values("draw_index").artifact_ids.map(list).tolist()
    within = pc.measures_within_day(spark, sf).select("artifact_id", "measurement_id", "person_id").toPandas()
    ok = set(map(tuple, within[["artifact_id", "measurement_id", "person_id"]].to_numpy()))
    for r in a.itertuples():
        assert len(r.artifact_ids) == 3
        assert all((x, r.measurement_id, r.person_id) in ok for x in r.artifact_ids)


def test_filter_impact_invariants(spark, sf):
    f = pc.filter_impact(spark, sf).toPandas()
    assert (f.n_dropped <= f.n_artifacts).all()
    assert (f.emptied == (f.n_dropped == f.n_artifacts)).all()
    assert f.error_after.isna().equals(f.emptied)
