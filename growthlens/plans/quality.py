"""Data-quality jobs: plausibility rules, inconsistent children, result gates and curation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.columns import height_reject_reason, posture_of
from growthlens.sources import pose as ps
from growthlens.sources import tables as t
from growthlens.sources.versions import latest_version, next_version

# Plausibility rules on manual measurements: (rule, column, comparison, limit).
OUTLIER_RULES = (("age_too_young", "age_days", "<", 182.5), ("age_too_old", "age_days", ">", 2190.0),
                 ("weight_too_low", "weight", "<", 5.0), ("weight_too_high", "weight", ">", 30.0),
                 ("height_too_low", "height", "<", 40.0), ("height_too_high", "height", ">", 150.0))


def find_outlier_persons(spark: SparkSession, root: str, rules=OUTLIER_RULES) -> DataFrame:
    """Distinct children breaking each plausibility rule; NULL values break no rule."""
    m = t.manual_measurements(spark, root)
    broken = [F.when((F.col(c) < lim) if op == "<" else (F.col(c) > lim), F.lit(name)) for name, c, op, lim in rules]
    return (m.select("person_id", F.explode(F.filter(F.array(*broken), lambda x: x.isNotNull())).alias("rule"))
            .distinct().select("rule", "person_id"))


def inconsistent_persons(spark: SparkSession, root: str, same_day_cm: float = 2.0,
                         drift_cm: float = 5.0) -> DataFrame:
    """Children whose manual heights disagree within a day or drift from the first day.

    Everything is a grouped aggregate: per (child, day) the first height and the
    extremes, then per child the first day's first height and the extremes of the
    day firsts; a hot child is reduced map-side.
    """
    m = t.manual_measurements(spark, root).filter(F.col("height").isNotNull())
    key = F.struct("measured_at", "measurement_id")
    days = (m.groupBy("person_id", F.to_date("measured_at").alias("day"))
            .agg(F.min_by("height", key).alias("first"), F.max("height").alias("hi"), F.min("height").alias("lo"),
                 F.min(key).alias("__k")))
    days = days.withColumn("same_day", F.greatest(F.col("hi") - F.col("first"), F.col("first") - F.col("lo")))
    per = (days.groupBy("person_id")
           .agg(F.count(F.lit(1)).alias("n_days"), F.max("same_day").alias("max_same_day_diff"),
                F.min_by("first", "__k").alias("__f0"), F.max("first").alias("__hi"), F.min("first").alias("__lo")))
    per = per.withColumn("max_day_drift", F.greatest(F.col("__hi") - F.col("__f0"), F.col("__f0") - F.col("__lo")))
    return (per.filter((F.col("max_same_day_diff") > same_day_cm) | (F.col("max_day_drift") > drift_cm))
            .select("person_id", "n_days", "max_same_day_diff", "max_day_drift"))


def exclude_inconsistent_persons(spark: SparkSession, root: str) -> DataFrame:
    """The artifact catalog without any artifact of an inconsistent child (an anti-join)."""
    bad = inconsistent_persons(spark, root).select("person_id")
    return (t.artifacts(spark, root).select("artifact_id", "person_id", "scan_id", "format")
            .join(bad, "person_id", "left_anti").select("artifact_id", "person_id", "scan_id", "format"))


def validated_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Measurements with ``type_norm`` and the first failed check in ``reason`` (NULL when valid)."""
    m = t.measurements(spark, root)
    manual = F.col("type") == "manual"
    h, w = F.col("height"), F.col("weight")
    reason = (F.when(h.isNull(), F.lit("missing_height"))
              .when(manual & ~h.between(40, 150), F.lit("height_range"))
              .when(manual & w.isNull(), F.lit("missing_weight"))
              .when(manual & ~w.between(5, 30), F.lit("weight_range")))
    return m.withColumn("type_norm", F.lower(F.trim("type"))).withColumn("reason", reason)


CURATED_COLUMNS = ("measurement_id", "person_id", "type", "type_norm", "measured_at", "age_days", "height",
                   "weight", "muac", "latitude", "longitude", "recorded_at")


def curate_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Valid measurements, one per measurement_id, ready to be merged into the curated table."""
    return validated_measurements(spark, root).filter(F.col("reason").isNull()).select(*CURATED_COLUMNS)


def measurement_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Measurements failing validation, with the first failed check."""
    return validated_measurements(spark, root).filter(F.col("reason").isNotNull()).select("measurement_id", "reason")


def merge_curated(spark: SparkSession, updates: DataFrame, table_path: str) -> str:
    """Upsert ``updates`` into the curated table by measurement_id and return the new version's path.

    The table is a folder of versions ``version=<n>``; a merge writes version n+1
    as the old rows without an update plus the updates, so readers of version n are
    never disturbed and merging the same input again gives the same content.  Only
    versions whose write committed (a ``_SUCCESS`` marker) are read, and a new
    version always takes a fresh number, so a merge that died half-way is redone
    beside its leftovers without deleting anything.
    """
    latest = latest_version(spark, table_path)
    merged = updates.select(*CURATED_COLUMNS)
    if latest is not None:
        old = spark.read.parquet(latest)
        merged = old.join(updates.select("measurement_id"), "measurement_id", "left_anti") \
            .select(*CURATED_COLUMNS).unionByName(merged)
    target = next_version(spark, table_path)
    merged.repartition("measurement_id").write.mode("errorifexists").parquet(target)
    return target


def gate_height_results(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each height result with the first reason that applies."""
    res = t.results(spark, root, model_prefix="height").select("result_id", "artifact_id", "model_id", "float_value")
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type")
    arts = t.artifacts(spark, root).select("artifact_id", "scan_id")
    reason = height_reject_reason("float_value", "scan_type")
    return (res.join(arts, "artifact_id", "left").join(scans, "scan_id", "left")
            .select("result_id", "artifact_id", "model_id", "scan_type", "float_value",
                    reason.isNull().alias("accepted"), reason.alias("reject_reason")))


def gate_detections(spark: SparkSession, root: str) -> DataFrame:
    """Colour artifacts pass when front scans show one face and pose found one person."""
    res = t.read_table(spark, root, "artifact_results").filter(F.col("model_id").isin("face_detect_v1", "pose_hr_v1"))
    parsed = ps.parse_pose(res)
    per = (parsed.groupBy("artifact_id")
           .agg(F.max(F.when((F.col("model_id") == "face_detect_v1") & ~F.isnan("float_value"), F.col("float_value"))).alias("faces"),
                F.max(F.when((F.col("model_id") == "pose_hr_v1") & F.col("parsed"), F.col("n_persons"))).alias("persons")))
    arts = t.colour_artifacts(spark, root).select("artifact_id", "scan_id")
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type")
    front = F.col("scan_type").isin(100, 200)
    reason = (F.when(front & ~F.coalesce(F.col("faces") == 1, F.lit(False)), F.lit("face_count"))
              .when(~F.coalesce(F.col("persons") == 1, F.lit(False)), F.lit("person_count")))
    return (per.join(arts, "artifact_id").join(scans, "scan_id", "left")
            .select("artifact_id", "scan_type", "faces", "persons", reason.isNull().alias("accepted"),
                    reason.alias("reject_reason")))


def posture_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the standing score with the scan's posture and whether it passes 0.9 and 0.98."""
    res = t.results(spark, root, model_id="standing_laying_v2", valid_only=True)
    arts = t.artifacts(spark, root).select("artifact_id", "scan_id")
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type")
    s = F.col("float_value")
    agreement = F.when(posture_of("scan_type") == "standing", s).when(posture_of("scan_type") == "lying", F.lit(1.0) - s)
    return (res.join(arts, "artifact_id").join(scans, "scan_id")
            .select("result_id", "artifact_id", "scan_type", s.alias("score"), agreement.alias("agreement"))
            .withColumn("pass_090", F.coalesce(F.col("agreement") > 0.9, F.lit(False)))
            .withColumn("pass_098", F.coalesce(F.col("agreement") > 0.98, F.lit(False))))
