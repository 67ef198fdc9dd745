"""Outputs that must hold for every row: whole order numbers, no face left open, full grids, clouds that stay visible."""

import datetime

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from growthlens.operators.catalog import sample_path
from growthlens.operators.depth import anonymize
from growthlens.plans import depth, growth
from growthlens.streaming import jobs


def test_long_order_numbers_are_kept(spark):
    df = spark.createDataFrame([(7, 1234), (7, 5)], "scan_id long, n int")
    path = sample_path(F.lit("qr"), F.lit(100), F.col("scan_id"), F.lit(datetime.datetime(2020, 1, 2)), F.col("n"))
    assert sorted(r[0].rsplit("_", 1)[1] for r in df.select(path).collect()) == ["005", "1234"]


def test_frames_without_a_head_are_withheld(spark, sf):
    empty = anonymize(np.zeros((24, 18)), (1.0, 1.0, 0.5, 0.5), None)
    assert empty[1] == 0
    frames = depth.hidden_faces(spark, sf).select("file_path", "n_hidden", F.col("depth").isNull().alias("closed")).collect()
    assert frames and all(r.closed == (r.n_hidden == 0) for r in frames)
    assert depth.anonymize_frames(spark, sf).count() == sum(r.n_hidden > 0 for r in frames)


def test_the_study_grid_is_complete(spark, sf):
    rows = growth.nutrition_kpi_study(spark, sf).collect()
    assert len(rows) == len({(r.view, r.cohort, r["filter"]) for r in rows}) == 4 * 3 * 11
    assert all(r.tp is not None for r in rows)


def test_quality_cohort_accepts_or_rejects_every_candidate(spark, data_dir, tmp_path):
    from growthlens.plans import catalog
    root = f"{data_dir}/sf0.001"
    catalog.write_quality_cohort(spark, root, str(tmp_path / "cohort"))
    accepted, rejects = (spark.read.parquet(str(tmp_path / "cohort" / n)) for n in ("accepted", "rejects"))
    ids = [r.artifact_id for r in accepted.select("artifact_id").union(rejects.select("artifact_id")).collect()]
    assert len(ids) == len(set(ids)) == catalog.reviewed_frames(spark, root).count() > 0
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {"tag", "scan_type", "sex", "label"}


def test_a_late_measurement_never_replaces_a_later_one(spark, sf, scratch):
    """Made-up measurements of one child: ill, then well, then an older row that arrives last."""
    root = f"{scratch}/catalog"
    for name in ("persons", "growth_standards"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    schema = spark.read.parquet(f"{sf}/measurements.parquet").schema
    day = lambda d: datetime.datetime(2021, 5, d)

    def arrive(name, *rows):
        full = [tuple({"type": "manual", "recorded_at": r["measured_at"], **r}.get(f.name) for f in schema) for r in rows]
        pq.write_table(spark.createDataFrame(full, schema).toArrow(), f"{root}/{name}.parquet")

    row = lambda i, person, d, muac: {"measurement_id": i, "person_id": person, "measured_at": day(d), "muac": muac}
    alerts = lambda: {(r.person_id, r.measurement_id, r.acute) for r in jobs.stream_malnutrition_alerts(spark, root).collect()}
    arrive("measurements", row(1, 1, 3, 11.0), row(2, 2, 3, 12.0))
    assert alerts() == {(1, 1, "SAM"), (2, 2, "MAM")}
    arrive("measurements-2", row(3, 1, 9, 15.0), row(2, 2, 3, 12.0))
    assert alerts() == {(2, 2, "MAM")}
    arrive("measurements-3", row(4, 1, 5, 11.0))
    assert alerts() == {(2, 2, "MAM")} == alerts()
