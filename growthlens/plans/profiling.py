"""Descriptive statistics and distribution reports over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import is_valid_number, posture_of
from growthlens.plans.evaluation import height_predictions
from growthlens.sources import tables as t

PROFILE_COLUMNS = ("height", "weight", "muac", "age_days")


def profile_measurements(spark: SparkSession, root: str, columns=PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles, max and children per measurement column."""
    m = t.manual_measurements(spark, root)
    long = m.select("person_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])))
    long = long.filter(is_valid_number("v"))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.percentile("v", [0.25, 0.5, 0.75]).alias("__q"), F.max("v").alias("max"),
        F.count_distinct("person_id").alias("n_persons"))
    stats = stats.select("column_name", "n", "mean", F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
                         "min", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                         F.col("__q")[2].alias("q3"), "max", "n_persons")
    catalog = m.agg(F.lit("catalog").alias("column_name"), F.count(F.lit(1)).alias("n"),
                    F.count_distinct("person_id").alias("n_persons"))
    return stats.unionByName(catalog, allowMissingColumns=True).select(
        "column_name", "n", "mean", "stddev", "min", "q1", "median", "q3", "max", "n_persons")


def _scan_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Number of artifacts per scan and child, with what is known of the scan, the child and the device."""
    arts = (t.artifacts(spark, root).groupBy("scan_id", "person_id").agg(F.count(F.lit(1)).alias("n_artifacts")))
    scans = t.read_table(spark, root, "scans").select(
        "scan_id", "scan_type", "scan_version", "device_id", F.to_date("started_at").alias("scan_date"))
    persons = t.read_table(spark, root, "persons").select("person_id", "sex", "birth_date")
    devices = F.broadcast(t.read_table(spark, root, "devices").select("device_id", "model"))
    return (arts.join(scans, "scan_id", "left").join(persons, "person_id", "left")
            .join(devices, "device_id", "left"))


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Counts per attribute value at artifact, scan and person level."""
    a = _scan_attributes(spark, root)
    years = F.floor(F.datediff("scan_date", "birth_date") / 365)
    attrs = [("age_years", years), ("sex", F.col("sex")), ("device", F.col("model")),
             ("version", F.col("scan_version")), ("scan_type", F.col("scan_type"))]
    long = a.select("scan_id", "person_id", "n_artifacts", F.inline(F.array(*[
        F.struct(F.lit(n).alias("attribute"), c.cast("string").alias("value")) for n, c in attrs])))
    g = long.groupBy("attribute", "value").agg(F.sum("n_artifacts").alias("artifact"),
                                               F.count_distinct("scan_id").alias("scan"),
                                               F.count_distinct("person_id").alias("person"))
    return g.select(F.inline(F.array(*[F.struct(F.lit(lv).alias("level"), F.col("attribute"), F.col("value"),
                                                F.col(lv).alias("count")) for lv in ("artifact", "scan", "person")])))


def scan_type_age_table(spark: SparkSession, root: str, years=5) -> DataFrame:
    """Artifact counts by scan type and whole years of age 0 to 4, zero-filled."""
    a = _scan_attributes(spark, root).filter(F.col("birth_date").isNotNull())
    y = F.floor(F.datediff("scan_date", "birth_date") / 365)
    a = a.withColumn("__y", y).filter(F.col("__y").between(0, years - 1))
    return a.groupBy("scan_type").agg(*[F.sum(F.when(F.col("__y") == i, F.col("n_artifacts")).otherwise(0)).alias(f"y{i}")
                                        for i in range(years)])


def approx_error_quantiles(spark: SparkSession, root: str, quantiles=(0.5, 0.9, 0.95, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of absolute height error per model (rank error at most 1/accuracy)."""
    p = height_predictions(spark, root)
    g = p.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("abs_error", list(quantiles), accuracy).alias("__v"))
    return g.select("model_id", F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                                                      F.col("__v").alias("value"))), "n") \
        .select("model_id", "q", "n", "value")


def approx_children_per_device_month(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Scans and approximately counted distinct children per device model and month."""
    scans = t.read_table(spark, root, "scans").select("person_id", "device_id", "started_at")
    devices = F.broadcast(t.read_table(spark, root, "devices").select("device_id", "model"))
    s = scans.join(devices, "device_id", "left")
    return (s.groupBy("model", F.trunc(F.to_date("started_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_scans"), F.approx_count_distinct("person_id", rsd).alias("children")))


def training_history_summary(spark: SparkSession, root: str, start: int = 0, end: int = 10) -> DataFrame:
    """Mean of each metric per training run over epochs [start, end); NaN values propagate."""
    h = t.read_table(spark, root, "training_history").filter((F.col("epoch") >= start) & (F.col("epoch") < end))
    return h.groupBy("run_id", "metric").agg(F.first("model_id").alias("model_id"),
                                             F.count(F.lit(1)).alias("n_epochs"), F.avg("value").alias("mean_value"))


def _posture_labels(spark: SparkSession, root: str) -> DataFrame:
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type")
    return (t.colour_artifacts(spark, root).select("artifact_id", "scan_id").join(scans, "scan_id")
            .withColumn("label", posture_of("scan_type")).filter(F.col("label").isNotNull()))


def posture_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weights N / (classes * N_class) of the standing and lying colour artifacts."""
    g = _posture_labels(spark, root).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()  # over the class rows only
    return g.select("label", "n", (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("weight"))


def posture_classifier_report(spark: SparkSession, root: str, cut: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and ROC AUC of the standing/lying classifier."""
    from growthlens.operators.models import binary_report
    res = t.results(spark, root, model_id="standing_laying_v2", valid_only=True).select("artifact_id", "float_value")
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type")
    arts = t.artifacts(spark, root).select("artifact_id", "scan_id")
    rows = (res.join(arts, "artifact_id").join(scans, "scan_id")
            .withColumn("label", posture_of("scan_type")).filter(F.col("label").isNotNull())
            .select((F.col("label") == "standing").alias("actual"), F.col("float_value").alias("score")))
    return binary_report(rows, cut)
