"""Catalog jobs: labelling artifacts with measures, pairing frames, paths, incremental runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions import columns as colfn
from growthlens.functions.columns import is_valid_number, norm_version, posture_of
from growthlens.operators import catalog as cat
from growthlens.operators import evaluation as ev
from growthlens.session import written
from growthlens.sources import tables as t


def same_day_measures(spark: SparkSession, root: str) -> DataFrame:
    """Each depth artifact with every manual measure of its scan's child taken on the scan's date."""
    arts = t.depth_artifacts(spark, root).select("artifact_id", "scan_id", "file_path")
    scans = ev.scan_keys(t.read_table(spark, root, "scans")).select("scan_id", "person_id", "scan_date")
    m = (t.manual_measurements(spark, root)
         .select("measurement_id", "person_id", F.to_date("measured_at").alias("scan_date"),
                 "height", "weight", "muac"))
    return (arts.join(scans, "scan_id").join(m, ["person_id", "scan_date"])
            .select("artifact_id", "measurement_id", "scan_id", "person_id", "height", "weight", "muac",
                    "file_path"))


def measures_within_day(spark: SparkSession, root: str, max_hours: float = 24.0) -> DataFrame:
    """Interval join of artifacts with manual measures of the same child within ``max_hours``."""
    arts = t.artifacts(spark, root).select("artifact_id", "person_id", "captured_at")
    m = t.manual_measurements(spark, root).select("measurement_id", "person_id", "measured_at", "height", "weight")
    pairs = cat.within_interval(arts, m, "person_id", "captured_at", "measured_at", max_hours * 3600)
    return pairs.select("artifact_id", "measurement_id", "person_id",
                        cat.seconds_between("captured_at", "measured_at").alias("gap_seconds"),
                        "height", "weight")


def enrich_cohort(spark: SparkSession, root: str, category: str = "Test") -> DataFrame:
    """Children of a cohort left-joined to their artifacts and those artifacts' standing scores."""
    persons = (t.read_table(spark, root, "persons").filter(F.col("data_category") == category)
               .select("person_id", "qr_code"))
    arts = t.artifacts(spark, root).select("artifact_id", "person_id", "format")
    scores = (t.results(spark, root, model_id="standing_laying_v2")
              .select("result_id", "artifact_id", F.col("float_value").alias("score")))
    return (persons.join(arts, "person_id", "left").join(scores, "artifact_id", "left")
            .select("person_id", "qr_code", "artifact_id", "format", "result_id", "score"))


def pending_pose_artifacts(spark: SparkSession, root: str, done_path: str | None = None) -> DataFrame:
    """Colour artifacts of current app versions that still lack a pose result.

    ``done_path`` is the job's own table of processed artifact ids (see
    :func:`record_processed`); a restarted run skips what it lists.
    """
    arts = t.colour_artifacts(spark, root, processed_only=True).select("artifact_id", "scan_id", "file_path")
    scans = t.read_table(spark, root, "scans").select(
        "scan_id", F.coalesce(norm_version("scan_version").startswith("v0.8"), F.lit(False)).alias("__legacy"))
    done = t.results(spark, root, model_id="pose_hr_v1").select("artifact_id")
    out = arts.join(scans.filter(~F.col("__legacy")), "scan_id").join(done, "artifact_id", "left_anti")
    if done_path is not None:
        try:
            own = spark.read.parquet(done_path).select("artifact_id")
            out = out.join(own, "artifact_id", "left_anti")
        except Exception as exc:  # no run has recorded anything yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return out.select("artifact_id", "scan_id", "file_path")


def record_processed(processed: DataFrame, done_path: str) -> None:
    """Append processed artifact ids to the done table of an incremental run."""
    processed.select("artifact_id").write.mode("append").parquet(done_path)


def reconcile_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Counts of depth catalog paths and stored capture paths, in both and in only one."""
    cat_paths = t.read_table(spark, root, "artifacts").filter(F.col("format").isin(*t.DEPTH_FORMATS)) \
        .select("file_path").distinct().withColumn("__c", F.lit(1))
    store = t.read_table(spark, root, "captures").select("file_path").distinct().withColumn("__s", F.lit(1))
    j = cat_paths.join(store, "file_path", "full_outer")
    return j.agg(F.count("__c").alias("n_catalog"), F.count("__s").alias("n_storage"),
                 F.count_if(F.col("__c").isNotNull() & F.col("__s").isNotNull()).alias("n_both"),
                 F.count_if(F.col("__s").isNull()).alias("n_catalog_only"),
                 F.count_if(F.col("__c").isNull()).alias("n_storage_only"))


def catalog_rows_with_files(spark: SparkSession, root: str) -> DataFrame:
    """Depth catalog rows whose capture file exists (a semi-join)."""
    store = t.read_table(spark, root, "captures").select("file_path")
    return t.depth_artifacts(spark, root).join(store, "file_path", "left_semi")


def pair_frames_nearest_time(spark: SparkSession, root: str) -> DataFrame:
    """Each depth frame with the colour frame of its scan nearest on the device clock."""
    arts = t.artifacts(spark, root)
    depth = arts.filter(F.col("format").isin(*t.DEPTH_FORMATS, "pcd"))
    colour = arts.filter(F.col("format").isin(*t.COLOUR_FORMATS))
    return cat.nearest_in_time(depth, colour).select("depth_artifact_id", "rgb_artifact_id", "scan_id",
                                                     "gap_seconds")


def build_sample_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each depth artifact's training-sample path from child code, scan type, capture time and order."""
    arts = t.depth_artifacts(spark, root).filter(F.col("order_number").isNotNull())
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type")
    persons = t.read_table(spark, root, "persons").select("person_id", "qr_code")
    return (arts.join(scans, "scan_id").join(persons, "person_id")
            .select("artifact_id", cat.sample_path(F.col("qr_code"), F.col("scan_type"), F.col("scan_id"),
                                                   F.col("captured_at"), F.col("order_number")).alias("sample_path")))


def parse_artifact_paths(spark: SparkSession, root: str) -> DataFrame:
    """Root, kind, child code, epoch, scan type and frame index parsed from every artifact path."""
    return t.artifacts(spark, root).select("artifact_id", *cat.path_fields(F.col("file_path")))


def scan_type_fields(spark: SparkSession, root: str) -> DataFrame:
    """Posture, view, readable name and legacy flag of every scan's type code."""
    return t.read_table(spark, root, "scans").select("scan_id", "scan_type", *colfn.scan_type_fields(F.col("scan_type")))


def filter_supported_scans(spark: SparkSession, root: str, posture: str | None = None,
                           first_only: bool = False) -> DataFrame:
    """Depth artifacts of scans from supported app versions (not v0.x before v0.9) and scan types."""
    v = F.trim(F.col("scan_version"))
    scans = (t.read_table(spark, root, "scans")
             .filter(v.isNotNull() & (~v.startswith("v0.") | v.startswith("v0.9")))
             .select("scan_id", "scan_type", v.alias("scan_version")))
    ranges = {"standing": (100, 109), "lying": (200, 209)}
    wanted = [ranges[posture]] if posture else list(ranges.values())
    cond = None
    for lo, hi in wanted:
        c = F.col("scan_type").between(lo, hi)
        cond = c if cond is None else cond | c
    scans = scans.filter(cond)
    arts = t.depth_artifacts(spark, root).select("artifact_id", "scan_id", "order_number")
    if first_only:
        arts = arts.filter(F.col("order_number") == 1)
    return arts.join(scans, "scan_id").select("artifact_id", "scan_id", "scan_type", "scan_version", "order_number")


def limit_children(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """All artifacts of the ``n`` children with the smallest person ids (a trial slice)."""
    arts = t.artifacts(spark, root).select("artifact_id", "person_id", "scan_id")
    first = arts.select("person_id").distinct().orderBy("person_id").limit(n)
    return arts.join(F.broadcast(first), "person_id", "left_semi").select("artifact_id", "person_id", "scan_id")


def height_error_by_region(spark: SparkSession, root: str, lon_bounds=(67.0, 90.0), splits=(75.0, 79.0)) -> DataFrame:
    """Manual against app heights per app version and longitude band of the manual measure.

    Every manual measure of a child is paired with every app measure of that
    child.  Instead of forming those row pairs, each side is first reduced to its
    distinct heights with counts per child, and distinct values are paired with
    the product of their counts as a weight.  The number of value pairs of a child
    is bounded by the number of distinct heights, not by its number of rows; the
    count, mean and exact median (``percentile`` with frequencies) are the same
    as over all row pairs.
    """
    m = t.measurements(spark, root).filter(F.col("height").isNotNull())
    lo, hi = splits
    band = (F.when(F.col("longitude") < lo, F.lit("below_75")).when(F.col("longitude") <= hi, F.lit("75_to_79"))
            .otherwise(F.lit("above_79")))
    manual = (m.filter((F.col("type") == "manual") & F.col("longitude").isNotNull())
              .filter((F.col("longitude") > lon_bounds[0]) & (F.col("longitude") < lon_bounds[1]))
              .groupBy("person_id", band.alias("band"), F.col("height").alias("manual_height"))
              .agg(F.count(F.lit(1)).alias("__cm")))
    app = (m.filter((F.col("type") != "manual") & F.col("latitude").isNotNull())
           .groupBy("person_id", F.trim("type").alias("app_type"), F.col("height").alias("app_height"))
           .agg(F.count(F.lit(1)).alias("__ca")))
    pairs = manual.join(app, "person_id").select(
        "app_type", "band", F.abs(F.col("manual_height") - F.col("app_height")).alias("e"),
        (F.col("__cm") * F.col("__ca")).alias("w"))
    return pairs.groupBy("app_type", "band").agg(
        F.sum("w").alias("n_pairs"), (F.sum(F.col("e") * F.col("w")) / F.sum("w")).alias("mean_error"),
        F.percentile("e", 0.5, F.col("w")).alias("median_error"))


def height_error_by_region_nearest(spark: SparkSession, root: str, lon_bounds=(67.0, 90.0), splits=(75.0, 79.0)) -> DataFrame:
    """Height error per app version and longitude band, each app measure against the manual one nearest in time."""
    m = t.measurements(spark, root).filter(is_valid_number("height"))
    manual = m.filter((F.col("type") == "manual") & is_valid_number("longitude"))
    app = m.filter((F.col("type") != "manual") & is_valid_number("latitude"))
    columns = ("person_id", "measured_at", "measurement_id", "height")
    pairs = cat.nearest_measure(app.select(*columns, F.trim("type").alias("app_type")), manual.select(*columns, "longitude"),
                                "person_id", "measured_at", "measurement_id")
    lon = F.col("nearest.longitude")
    band = F.when(lon < splits[0], F.lit("below_75")).when(lon <= splits[1], F.lit("75_to_79")).otherwise(F.lit("above_79"))
    pairs = pairs.filter((lon > lon_bounds[0]) & (lon < lon_bounds[1])).select(
        "app_type", band.alias("band"), F.abs(F.col("nearest.height") - F.col("height")).alias("e"))
    return pairs.groupBy("app_type", "band").agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("e").alias("mean_error"),
                                                 F.median("e").alias("median_error"))


JOINTS = ("nose", "left_eye", "right_eye", "left_ear", "right_ear", "left_shoulder", "right_shoulder",
          "left_elbow", "right_elbow", "left_wrist", "right_wrist", "left_hip", "right_hip",
          "left_knee", "right_knee", "left_ankle", "right_ankle")


def height_error_with_pose_scores(spark: SparkSession, root: str) -> DataFrame:
    """Depth height errors beside the joint scores of the colour frame taken at the same device time."""
    from growthlens.sources.pose import parse_pose, person_joint_scores
    depth = t.depth_artifacts(spark, root, processed_only=True).select(
        "artifact_id", "scan_id", F.round("device_seconds", 2).alias("__t"))
    colour = t.colour_artifacts(spark, root, processed_only=True).select(
        F.col("artifact_id").alias("colour_id"), "scan_id", F.round("device_seconds", 2).alias("__t"))
    preds = ev.labelled_predictions(t.results(spark, root, model_prefix="height", valid_only=True),
                                    t.artifacts(spark, root), t.read_table(spark, root, "scans"),
                                    t.manual_measurements(spark, root))
    pose = parse_pose(t.results(spark, root, model_id="pose_hr_v1")).filter(F.col("parsed"))
    pose = pose.select(F.col("result_id").alias("pose_result_id"), F.col("artifact_id").alias("colour_id"),
                       "n_persons", F.get(F.col("pose.pose_result"), 0).alias("p0"))
    scores = person_joint_scores(F.col("p0"))
    return (preds.select(F.col("result_id").alias("depth_result_id"), "artifact_id", "model_id", "abs_error")
            .join(depth, "artifact_id").join(colour, ["scan_id", "__t"]).join(pose, "colour_id")
            .select("depth_result_id", "pose_result_id", "model_id", "abs_error", "n_persons",
                    F.col("p0.body_pose_score").alias("body_pose_score"),
                    *[scores[j].alias(f"score_{j}") for j in JOINTS]))


def filter_impact(spark: SparkSession, root: str, threshold: float = 0.9, model_id: str = "height_depth_a") -> DataFrame:
    """Per scan: height error before and after dropping frames whose posture agreement fails ``threshold``."""
    from growthlens.plans.growth import colour_partner_scores
    scans = t.read_table(spark, root, "scans")
    res = t.results(spark, root, model_id=model_id, valid_only=True).select("artifact_id", "float_value")
    partner = colour_partner_scores(spark, root).select("artifact_id", "scan_id", "standing_score")
    truth = ev.same_day_truth(t.manual_measurements(spark, root), required=("height",))
    agreement = (F.when(posture_of("scan_type") == "standing", F.col("standing_score"))
                 .when(posture_of("scan_type") == "lying", F.lit(1.0) - F.col("standing_score")))
    rows = (res.join(partner, "artifact_id").join(ev.scan_keys(scans), "scan_id")
            .join(truth.select("person_id", "scan_date", F.col("height").alias("truth")), ["person_id", "scan_date"])
            .withColumn("__drop", F.coalesce(agreement <= threshold, F.lit(False))))
    g = (rows.groupBy("scan_id", "scan_type")
         .agg(F.first("truth").alias("truth"), F.count_distinct("artifact_id").alias("n_artifacts"),
              F.count_distinct(F.when(F.col("__drop"), F.col("artifact_id"))).alias("n_dropped"),
              F.avg("float_value").alias("__before"),
              F.avg(F.when(~F.col("__drop"), F.col("float_value"))).alias("__after")))
    return g.select("scan_id", "scan_type", "n_artifacts", "n_dropped",
                    F.abs(F.col("truth") - F.col("__before")).alias("error_before"),
                    F.abs(F.col("truth") - F.col("__after")).alias("error_after"),
                    F.col("__after").isNull().alias("emptied"))


def filter_impact_summary(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Totals of the posture-filter run of :func:`filter_impact`."""
    return filter_impact_totals(filter_impact(spark, root, threshold))


def filter_impact_totals(impact: DataFrame) -> DataFrame:
    """Totals of a filter run: scans, emptied scans, artifacts, dropped artifacts and drops per scan."""
    return impact.agg(F.count(F.lit(1)).alias("n_scans"), F.count_if("emptied").alias("n_emptied"),
                      F.sum("n_artifacts").alias("n_artifacts"), F.sum("n_dropped").alias("n_dropped"),
                      (F.sum("n_dropped") / F.count(F.lit(1))).alias("dropped_per_scan"))


def artifact_catalog(spark: SparkSession, root: str, category: str | None = "Train", device_model: str | None = None,
                     kind: str = "depth") -> DataFrame:
    """The labelled artifact catalog: artifacts with scan, child, device and same-day manual labels.

    ``kind='depth'`` keeps depth captures; ``kind='rgbd'`` keeps frames with an
    order number (pairable with colour frames); ``category`` and ``device_model``
    filter by the child's Train/Test group and the phone model.  Labels are the
    earliest manual measurement of the child on the scan's date.
    """
    arts = t.artifacts(spark, root)
    if kind == "depth":
        arts = arts.filter(F.col("format").isin(*t.DEPTH_FORMATS))
    elif kind == "rgbd":
        arts = arts.filter(F.col("order_number").isNotNull())
    scans = (t.read_table(spark, root, "scans")
             .select("scan_id", F.col("person_id").alias("scan_person_id"), "scan_type", "scan_version", "device_id",
                     F.to_date("started_at").alias("scan_date")))
    persons = t.read_table(spark, root, "persons").select(F.col("person_id").alias("scan_person_id"), "qr_code", "sex",
                                                         "data_category")
    if category is not None:
        persons = persons.filter(F.col("data_category") == category)
    devices = F.broadcast(t.read_table(spark, root, "devices").select("device_id", F.trim("model").alias("device_model")))
    truth = ev.same_day_truth(t.manual_measurements(spark, root), required=())
    out = (arts.join(scans, "scan_id").join(persons, "scan_person_id").join(devices, "device_id", "left")
           .join(truth.withColumnRenamed("person_id", "scan_person_id"), ["scan_person_id", "scan_date"]))
    if device_model is not None:
        out = out.filter(F.col("device_model") == device_model)
    return out.select("artifact_id", "scan_id", F.col("scan_person_id").alias("person_id"), "scan_type",
                      "scan_version", "order_number", "format", "file_path", "captured_at", "device_model",
                      "age_days", "sex", "height", "weight", "muac", "tag", "qr_code", "data_category")


def order_pairs(spark: SparkSession, root: str, tolerance: int = 1) -> DataFrame:
    """Each depth frame with the colour frame of its scan at the nearest order number, or with none.

    Every order number within ``tolerance`` is looked up by equality.  Ties go to the
    lower order number, then the lower artifact id.  ``same_person`` tells pairs whose
    frames name different children from good ones; it is null without a partner.
    """
    depth = (t.depth_artifacts(spark, root).filter(F.col("order_number").isNotNull())
             .select(F.col("artifact_id").alias("depth_artifact_id"), "scan_id", F.col("order_number").alias("__at"),
                     F.col("person_id").alias("__child"), F.col("file_path").alias("depth_path")))
    colour = (t.colour_artifacts(spark, root).filter(F.col("order_number").isNotNull())
              .groupBy("scan_id", F.col("order_number").alias("__order"))
              .agg(F.min(F.struct("artifact_id", "person_id", "file_path")).alias("__frame")))
    near = depth.withColumn("__order", F.explode(F.sequence(F.col("__at") - tolerance, F.col("__at") + tolerance)))
    found = near.join(colour, ["scan_id", "__order"]).groupBy("depth_artifact_id").agg(
        F.min(F.struct(F.abs(F.col("__order") - F.col("__at")).alias("far"), F.col("__order"), F.col("__frame"))).alias("__best"))
    return depth.join(found, "depth_artifact_id", "left").select(
        "depth_artifact_id", F.col("__best.__frame.artifact_id").alias("rgb_artifact_id"), "scan_id",
        (F.col("__best.__order") - F.col("__at")).cast("int").alias("order_gap"), "depth_path",
        F.col("__best.__frame.file_path").alias("rgb_path"), (F.col("__best.__frame.person_id") == F.col("__child")).alias("same_person"))


def pair_frames_nearest_order(spark: SparkSession, root: str, tolerance: int = 1) -> DataFrame:
    """Each depth frame with the colour frame of its scan at the nearest order number within a tolerance."""
    return order_pairs(spark, root, tolerance).filter("same_person").drop("same_person")


def write_order_pairs(spark: SparkSession, root: str, path: str, tolerance: int = 1) -> int:
    """Write pairs and pairs of different children under ``path``; return the number of depth frames without a partner."""
    pairs = order_pairs(spark, root, tolerance)
    for name, keep in (("pairs", "same_person"), ("rejects", "not same_person")):
        pairs.filter(keep).drop("same_person").write.mode("errorifexists").parquet(f"{path}/{name}")
    return pairs.filter("rgb_artifact_id is null").count()


def artifacts_with_files(spark: SparkSession, root: str) -> DataFrame:
    """Catalog artifacts whose depth capture or skeleton file exists, with the path of that file."""
    arts = t.artifacts(spark, root).select("artifact_id", "scan_id", "person_id", "file_path")
    captures = t.read_table(spark, root, "captures").select("file_path").distinct()
    skeletons = t.read_table(spark, root, "skeletons").select(F.col("file_path").alias("stored_path")).distinct()
    named = skeletons.withColumn("artifact_id", F.regexp_extract("stored_path", r"([^/]+)\.obj$", 1).try_cast("long"))
    columns = ["artifact_id", "stored_path", "kind", "scan_id", "person_id"]
    with_capture = arts.join(captures, "file_path").withColumn("stored_path", F.col("file_path")).withColumn("kind", F.lit("capture"))
    with_skeleton = arts.join(named, "artifact_id").withColumn("kind", F.lit("skeleton"))
    return with_capture.select(*columns).union(with_skeleton.select(*columns))


def merge_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Give children registered more than once under one sticker code one id and one Train/Test group.

    A child with any registration in Test is held out with all of them.  Blank codes
    identify nobody, so such registrations stay children of their own.
    """
    persons = (t.read_table(spark, root, "persons").dropDuplicates(["person_id"])
               .select("person_id", F.when(F.col("qr_code").rlike(r"\S"), F.col("qr_code")).alias("code"), F.col("data_category").alias("own")))
    known = F.when(F.col("own").isin("Train", "Test"), F.col("own"))
    shared = (persons.filter("code is not null").groupBy("code")
              .agg(F.min("person_id").alias("first"), F.count(F.lit(1)).alias("n"), F.min(known).alias("group")))
    category = F.when(F.col("code").isNull(), known).otherwise(F.col("group"))  # 'Test' sorts before 'Train'
    return persons.join(shared, "code", "left").select(
        "person_id", F.coalesce("first", "person_id").alias("child_id"), F.coalesce("n", F.lit(1)).cast("long").alias("n_registrations"),
        category.alias("data_category"), (~category.eqNullSafe(F.col("own"))).alias("moved"))


def reviewed_frames(spark: SparkSession, root: str, category: str = "Train") -> DataFrame:
    """Depth frames of a Train/Test group with encoded labels and the ``reason`` why one is unfit for training, if any."""
    m = t.manual_measurements(spark, root).filter(
        F.col("age_days").between(182.5, 1825) & F.col("weight").isNotNull() & ~F.isnan("weight") & ~F.isnan("height"))
    truth = ev.same_day_truth(m, columns=("measurement_id", "age_days", "height", "weight", "muac"))
    persons = t.read_table(spark, root, "persons").filter(F.col("data_category") == category).select(
        "person_id", colfn.sex_code("sex").alias("sex"))
    scans = (t.read_table(spark, root, "scans").select("scan_id", "person_id", "scan_type", F.to_date("started_at").alias("scan_date"))
             .join(persons, "person_id").join(truth, ["person_id", "scan_date"], "left"))
    reason = (F.when(~F.coalesce(F.col("tag").isin("good", "bad"), F.lit(False)), "tag")
              .when(~F.coalesce(F.col("scan_type").isin(100, 101, 102, 200, 201, 202), F.lit(False)), "scan_type")
              .when(F.col("sex").isNull(), "sex").when(F.col("measurement_id").isNull(), "label"))
    return t.depth_artifacts(spark, root).select("artifact_id", "scan_id", "tag").join(scans, "scan_id").select(
        "artifact_id", "scan_id", "person_id", "scan_type", F.col("scan_type").isin(100, 101, 102).alias("standing"),
        (F.col("tag") == "good").cast("int").alias("quality"), (F.col("sex") == "M").cast("int").alias("sex_code"),
        "age_days", "height", "weight", "muac", reason.alias("reason"))


def select_quality_cohort(spark: SparkSession, root: str, category: str = "Train") -> DataFrame:
    """Reviewed depth frames fit for training a quality model: tagged good or bad, with a same-day measurement."""
    return reviewed_frames(spark, root, category).filter("reason is null").drop("reason")


def write_quality_cohort(spark: SparkSession, root: str, path: str, category: str = "Train") -> None:
    """Write the accepted frames, and the others with the first reason against each, under ``path``."""
    frames = reviewed_frames(spark, root, category)
    frames.filter("reason is null").drop("reason").write.mode("errorifexists").parquet(f"{path}/accepted")
    frames.filter("reason is not null").select("artifact_id", "reason").write.mode("errorifexists").parquet(f"{path}/rejects")


def _secret_key(secret: str, kind: str, value: str) -> Column:
    """A key for an identifier that only the holder of the secret can work out or test."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), F.col(value).cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def keyed_frames(spark: SparkSession, root: str, secret: str) -> DataFrame:
    """The labelled frame catalog with old identifiers (``artifact_id``, ``scan_id``, ``child_id``) beside the keys that replace them."""
    if not secret:
        raise ValueError("a release needs a secret")
    children = merge_registrations(spark, root).select("person_id", "child_id")
    sex = t.read_table(spark, root, "persons").dropDuplicates(["person_id"]).select("person_id", colfn.clean_sex("sex").alias("sex"))
    labels = ev.same_day_truth(t.manual_measurements(spark, root), required=(), columns=("height", "weight", "muac", "age_days"))
    scans = (ev.scan_keys(t.read_table(spark, root, "scans")).join(children, "person_id").join(sex, "person_id")
             .join(labels, ["person_id", "scan_date"], "left"))
    frames = t.artifacts(spark, root).select("artifact_id", "scan_id", "order_number", "format", "file_path").join(scans, "scan_id")
    keyed = frames.withColumns({"frame_key": _secret_key(secret, "frame", "artifact_id"), "scan_key": _secret_key(secret, "scan", "scan_id"),
                                "child_key": _secret_key(secret, "child", "child_id")})
    ending = F.regexp_extract("file_path", r"(\.[A-Za-z0-9]+)$", 1)
    path = F.concat(F.lit("scans/"), "child_key", F.lit("/"), F.coalesce(F.col("scan_type").cast("string"), F.lit("none")), F.lit("/"), "frame_key", ending)
    return keyed.withColumn("file_path", path)


RELEASED = ("frame_key", "scan_key", "child_key", "scan_type", "order_number", "format", "age_days", "sex", "height", "weight", "muac", "file_path")


def release_anonymous_frames(spark: SparkSession, root: str, secret: str) -> DataFrame:
    """The labelled frame catalog without anything that names a child: new keys and paths, no codes, times or places.

    The same secret gives the same keys on every run, so later releases fit earlier ones.  The
    secret appears in Spark's plans: keep the event log of such a run as safe as the secret.
    """
    return keyed_frames(spark, root, secret).select(*RELEASED)


def write_release(spark: SparkSession, root: str, secret: str, path: str, keys_path: str) -> None:
    """Write the release to ``path`` and the list of old identifiers and new keys to ``keys_path``.

    Frames are written in the order of their keys, which tells nothing about when they were taken.
    """
    frames = written(keyed_frames(spark, root, secret))
    frames.select(*RELEASED).repartitionByRange("frame_key").sortWithinPartitions("frame_key").write.mode("errorifexists").parquet(path)
    frames.select("artifact_id", "frame_key", "scan_id", "scan_key", "child_id", "child_key").write.mode("errorifexists").parquet(keys_path)
