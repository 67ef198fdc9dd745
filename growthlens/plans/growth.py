"""Growth scoring jobs: z-scores, nutrition classes, diagnostic confusion and KPI studies."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import height_reject_reason, posture_of, sex_code
from growthlens.operators import evaluation as ev
from growthlens.operators import growth as gr
from growthlens.plans.evaluation import height_predictions
from growthlens.session import written
from growthlens.sources import tables as t
from growthlens.sources.versions import latest_version, next_version


def _persons_sex(spark: SparkSession, root: str) -> DataFrame:
    return t.read_table(spark, root, "persons").select("person_id", sex_code("sex").alias("sex_code"))


def scored_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Manual measurements with the person's sex code and all three z-scores."""
    m = t.manual_measurements(spark, root).join(_persons_sex(spark, root), "person_id", "left")
    return gr.score_growth(m, t.read_table(spark, root, "growth_standards"))


def growth_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Weight-for-age, height-for-age and weight-for-length/height z-scores of every manual measurement."""
    return scored_measurements(spark, root).select(
        "measurement_id", "person_id", "age_days", F.col("sex_code").alias("sex"),
        "z_wfa", "z_lhfa", "z_wfs", "wfs_chart")


def unscorable_measurements(spark: SparkSession, root: str) -> DataFrame:
    """How many manual measurements could not be scored, per indicator and reason."""
    return gr.unscorable_reasons(scored_measurements(spark, root))


def classify_nutrition(spark: SparkSession, root: str) -> DataFrame:
    """Underweight, stunting and acute-malnutrition classes of every scored manual measurement."""
    return gr.classify_nutrition(scored_measurements(spark, root))


def _scan_values(spark: SparkSession, root: str, height_model: str, weight_model: str) -> DataFrame:
    """Per scan with results of either model: mean accepted height and weight, and the number of heights."""
    res = t.results(spark, root).filter(F.col("model_id").isin(height_model, weight_model)).select("artifact_id", "model_id", "float_value")
    arts = t.artifacts(spark, root).select("artifact_id", "scan_id")
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type", "person_id", F.to_date("started_at").alias("scan_date"))
    v = F.col("float_value")
    height = F.when((F.col("model_id") == height_model) & height_reject_reason(v, "scan_type").isNull(), v)
    weight = F.when((F.col("model_id") == weight_model) & ~F.isnan(v) & (v > 0), v)
    return (res.join(arts, "artifact_id").join(scans, "scan_id").groupBy("scan_id", "person_id", "scan_date")
            .agg(F.count(height).alias("n_heights"), F.round(F.avg(height), 9).alias("height"), F.round(F.avg(weight), 9).alias("weight")))


def diagnose_scans(spark: SparkSession, root: str, height_model: str = "height_depth_a",
                   weight_model: str = "weight_depth_a") -> DataFrame:
    """Height, weight, z-scores and acute malnutrition of every scan from its accepted model results."""
    scans = _scan_values(spark, root, height_model, weight_model).filter("n_heights > 0")
    persons = t.read_table(spark, root, "persons").select("person_id", "birth_date", sex_code("sex").alias("sex_code"))
    age = F.datediff("scan_date", "birth_date")
    scans = scans.join(persons, "person_id", "left").withColumn("age_days", F.when(age >= 0, age))
    scored = gr.score_growth(scans, t.read_table(spark, root, "growth_standards"))
    return scored.select("scan_id", "person_id", "age_days", "n_heights", "height", "weight", "z_wfa", "z_lhfa", "z_wfs",
                         gr.acute_class("z_wfs").alias("acute"))


def write_diagnoses(spark: SparkSession, root: str, path: str) -> str:
    """Write all diagnoses, and the scans without an accepted height, as a new version of the table at ``path``; returns its folder."""
    target = next_version(spark, path)
    diagnoses = written(diagnose_scans(spark, root))
    (t.read_table(spark, root, "scans").select("scan_id", "person_id").join(diagnoses.select("scan_id"), "scan_id", "left_anti")
     .withColumn("reason", F.lit("no accepted height")).write.mode("errorifexists").parquet(f"{target}/rejects"))
    diagnoses.write.mode("errorifexists").parquet(f"{target}/diagnoses")
    return target


def read_diagnoses(spark: SparkSession, path: str, part: str = "diagnoses") -> DataFrame:
    """The ``diagnoses`` or the ``rejects`` of the latest finished run, each scan once."""
    folder = latest_version(spark, path, last="diagnoses")
    if folder is None:
        raise ValueError(f"{path} holds no finished diagnoses")
    return spark.read.parquet(f"{folder}/{part}")


def stunting_confusion(spark: SparkSession, root: str, max_age_days: int = 1856,
                       size_limits=(45.0, 120.0)) -> DataFrame:
    """Artifact-level matrix of true against predicted stunting class per height model."""
    lo, hi = size_limits
    std = t.read_table(spark, root, "growth_standards")
    p = height_predictions(spark, root).join(_persons_sex(spark, root), "person_id", "left")
    ok_age = F.col("age_days") <= max_age_days

    def lhfa(df: DataFrame, col: str, out: str) -> DataFrame:
        s = df.withColumn("__h", F.when(ok_age & (F.col(col) > lo) & (F.col(col) <= hi), F.col(col)))
        return gr.score_growth(s, std, height="__h", indicators=("lhfa",)).withColumnRenamed("z_lhfa", out).drop("__h")

    z = lhfa(lhfa(p, "truth", "z_true"), "prediction", "z_pred")
    rows = (z.filter(F.col("z_true").isNotNull() & F.col("z_pred").isNotNull())
            .select("model_id", gr.stunting_class_eval(F.col("z_true")).alias("actual_class"),
                    gr.stunting_class_eval(F.col("z_pred")).alias("predicted_class")))
    return gr.diagnosis_confusion(rows)


def _scan_means(spark: SparkSession, root: str, height_model: str, weight_model: str) -> DataFrame:
    res = t.results(spark, root, valid_only=True).filter(F.col("model_id").isin(height_model, weight_model))
    arts = t.artifacts(spark, root).select("artifact_id", "scan_id")
    return (res.join(arts, "artifact_id").groupBy("scan_id")
            .agg(F.avg(F.when(F.col("model_id") == height_model, F.col("float_value"))).alias("scan_height"),
                 F.avg(F.when(F.col("model_id") == weight_model, F.col("float_value"))).alias("scan_weight")))


def _acute_positive(z):
    return z < -2


def medical_kpis(spark: SparkSession, root: str, height_model: str = "height_depth_a",
                 weight_model: str = "weight_depth_a") -> DataFrame:
    """Diagnostic KPIs of scan-based acute malnutrition (weight-for-size z alone) against the manual one."""
    std = t.read_table(spark, root, "growth_standards")
    truth = ev.same_day_truth(t.manual_measurements(spark, root), required=())
    scans = ev.scan_keys(t.read_table(spark, root, "scans"))
    df = (_scan_means(spark, root, height_model, weight_model).join(scans, "scan_id")
          .join(truth, ["person_id", "scan_date"]).join(_persons_sex(spark, root), "person_id", "left"))
    df = gr.score_growth(df, std, indicators=("wfs",), suffix="_manual")
    df = gr.score_growth(df, std, height="scan_height", weight="scan_weight", indicators=("wfs",), suffix="_scan")
    df = (df.filter(F.col("z_wfs_manual").isNotNull() & F.col("z_wfs_scan").isNotNull())
          .select(_acute_positive(F.col("z_wfs_manual")).alias("actual_pos"),
                  _acute_positive(F.col("z_wfs_scan")).alias("predicted_pos")))
    return gr.diagnostic_kpis(df)


# Artifact filters of the KPI study: (name, kind, threshold).  "pose" is the
# body pose score of the paired colour frame, "posture" the standing/lying
# agreement, "one_person"/"one_face" the detector counts, "none" keeps all.
STUDY_FILTERS = (("pose_gt_0.81", "pose", 0.81), ("pose_gt_0.86", "pose", 0.86),
                 ("pose_gt_0.91", "pose", 0.91), ("pose_gt_0.94", "pose", 0.94),
                 ("posture_gt_0.81", "posture", 0.81), ("posture_gt_0.86", "posture", 0.86),
                 ("posture_gt_0.91", "posture", 0.91), ("posture_gt_0.94", "posture", 0.94),
                 ("one_person", "one_person", None), ("one_face", "one_face", None), ("none", "none", None))
STUDY_VIEWS = (("front", (100, 200)), ("back", (102, 202)), ("360", (101, 201)))


def colour_partner_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per depth artifact: scores of the colour frame of the same scan and order (lowest artifact_id).

    Gives the posture agreement, body pose score, detected persons and faces of
    that colour frame; NULL where the frame or the result is missing.
    """
    depth = t.depth_artifacts(spark, root).select("artifact_id", "scan_id", "order_number")
    colour = (t.colour_artifacts(spark, root).filter(F.col("order_number").isNotNull())
              .groupBy("scan_id", "order_number").agg(F.min("artifact_id").alias("colour_id")))
    res = t.read_table(spark, root, "artifact_results").filter(
        F.col("model_id").isin("standing_laying_v2", "pose_hr_v1", "face_detect_v1"))
    pose = F.from_json("json_value", "no_of_body_pose_detected INT, pose_result ARRAY<STRUCT<body_pose_score: DOUBLE>>")
    per_colour = (res.select("artifact_id", "model_id", "float_value", pose.alias("p"))
                  .groupBy(F.col("artifact_id").alias("colour_id"))
                  .agg(F.max(F.when(F.col("model_id") == "standing_laying_v2", F.col("float_value"))).alias("standing_score"),
                       F.max(F.when(F.col("model_id") == "pose_hr_v1", F.get(F.col("p.pose_result"), 0)["body_pose_score"])).alias("pose_score"),
                       F.max(F.when(F.col("model_id") == "pose_hr_v1", F.col("p.no_of_body_pose_detected"))).alias("persons"),
                       F.max(F.when(F.col("model_id") == "face_detect_v1", F.col("float_value"))).alias("faces")))
    return (depth.join(colour, ["scan_id", "order_number"], "left")
            .join(per_colour, "colour_id", "left"))


def nutrition_kpi_study(spark: SparkSession, root: str, height_model: str = "height_depth_a",
                        weight_model: str = "weight_depth_a", cohort_cut_days: int = 730) -> DataFrame:
    """KPIs of scan-based acute malnutrition per view, age cohort and artifact filter.

    Each filter keeps the depth artifacts whose colour partner passes it; per scan
    the mean predicted height and weight are taken over the kept artifacts, both
    for all filters in one aggregation.  Scans are then scored against the growth
    standards and counted per (view, cohort, filter), with 'all' views and cohorts
    as grouping sets.
    """
    std = t.read_table(spark, root, "growth_standards")
    scans = t.read_table(spark, root, "scans")
    res = t.results(spark, root, valid_only=True).filter(F.col("model_id").isin(height_model, weight_model))
    partner = colour_partner_scores(spark, root).join(scans.select("scan_id", "scan_type"), "scan_id")
    agreement = F.when(posture_of("scan_type") == "standing", F.col("standing_score")) \
        .when(posture_of("scan_type") == "lying", F.lit(1.0) - F.col("standing_score"))
    keep = {}
    for name, kind, th in STUDY_FILTERS:
        if kind == "pose":
            keep[name] = F.col("pose_score") > th
        elif kind == "posture":
            keep[name] = agreement > th
        elif kind == "one_person":
            keep[name] = F.col("persons") == 1
        elif kind == "one_face":
            keep[name] = F.col("faces") == 1
        else:
            keep[name] = F.lit(True)
    rows = res.join(partner, "artifact_id")
    aggs = []
    for i, (name, _, _) in enumerate(STUDY_FILTERS):
        k = F.coalesce(keep[name], F.lit(False))
        aggs.append(F.avg(F.when(k & (F.col("model_id") == height_model), F.col("float_value"))).alias(f"__h{i}"))
        aggs.append(F.avg(F.when(k & (F.col("model_id") == weight_model), F.col("float_value"))).alias(f"__w{i}"))
    per_scan = rows.groupBy("scan_id").agg(*aggs)
    structs = [F.struct(F.lit(name).alias("filter"), F.col(f"__h{i}").alias("scan_height"),
                        F.col(f"__w{i}").alias("scan_weight")) for i, (name, _, _) in enumerate(STUDY_FILTERS)]
    per_scan = per_scan.select("scan_id", F.inline(F.array(*structs)))
    truth = ev.same_day_truth(t.manual_measurements(spark, root), required=())
    view = F.lit(None).cast("string")
    for v, codes in STUDY_VIEWS:
        view = F.when(F.col("scan_type").isin(*codes), F.lit(v)).otherwise(view)
    df = (per_scan.join(ev.scan_keys(scans), "scan_id").join(truth, ["person_id", "scan_date"])
          .join(_persons_sex(spark, root), "person_id", "left")
          .withColumn("view", view)
          .withColumn("cohort", F.when(F.col("age_days") <= cohort_cut_days, F.lit("young"))
                      .when(F.col("age_days") > cohort_cut_days, F.lit("old"))))
    df = gr.score_growth(df, std, indicators=("wfs",), suffix="_manual")
    df = gr.score_growth(df, std, height="scan_height", weight="scan_weight", indicators=("wfs",), suffix="_scan")
    df = (df.filter(F.col("z_wfs_manual").isNotNull() & F.col("z_wfs_scan").isNotNull()
                    & F.col("view").isNotNull() & F.col("cohort").isNotNull())
          .select("view", "cohort", "filter", _acute_positive(F.col("z_wfs_manual")).alias("actual_pos"),
                  _acute_positive(F.col("z_wfs_scan")).alias("predicted_pos")))
    a, p = F.col("actual_pos"), F.col("predicted_pos")
    g = (df.cube("view", "cohort", "filter")
         .agg(F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
              F.count_if(~a & ~p).alias("tn"), F.count_if(a & ~p).alias("fn"),
              F.grouping_id().alias("__gid"))
         # keep the full grid plus 'all' for view and/or cohort; a filter is always named
         .filter(F.col("filter").isNotNull())
         .select(F.coalesce("view", F.lit("all")).alias("view"), F.coalesce("cohort", F.lit("all")).alias("cohort"),
                 "filter", "tp", "fp", "tn", "fn"))
    each = lambda name, values: F.explode(F.array(*[F.lit(v) for v in values])).alias(name)
    grid = (spark.range(1).select(each("view", [v for v, _ in STUDY_VIEWS] + ["all"])).select("view", each("cohort", ["young", "old", "all"]))
            .select("view", "cohort", each("filter", [n for n, _, _ in STUDY_FILTERS])))
    g = grid.join(g, ["view", "cohort", "filter"], "left").fillna(0, ["tp", "fp", "tn", "fn"])
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    r = lambda x, y: F.when(y != 0, x / y)
    return g.select("*", r(tp, tp + fn).alias("sensitivity"), r(tn, tn + fp).alias("specificity"),
                    r(tp, tp + fp).alias("precision"), r(2 * tp, 2 * tp + fp + fn).alias("f1"))


def nutrition_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Share of measured children who are stunted, underweight or acutely malnourished, per quarter, sex and age group.

    A child counts once per quarter, with its latest measurement.
    """
    m = scored_measurements(spark, root)
    inside = lambda c, lo, hi: F.coalesce((F.col(c) > lo) & (F.col(c) <= hi), F.lit(True))
    m = (m.filter(F.col("age_days").between(1, 1825) & inside("height", 45, 120) & inside("weight", 0, 40))
         .withColumn("quarter_start", F.trunc("measured_at", "quarter"))
         .withColumn("sex_group", F.coalesce("sex_code", F.lit("unknown")))
         .withColumn("age_group", F.when(F.col("age_days") <= 730, F.lit("up_to_730")).otherwise(F.lit("above_730"))))
    groups = ("quarter_start", "sex_group", "age_group")
    classes = ("underweight", "stunting", "acute")
    last = (gr.classify_nutrition(m, keep=(*groups, "measured_at")).groupBy("person_id", "quarter_start")
            .agg(F.max_by(F.struct("sex_group", "age_group", *classes), F.struct("measured_at", "measurement_id")).alias("r"))
            .select("quarter_start", "r.*"))
    share = lambda c, *found: F.avg(F.when(F.col(c).isNotNull(), F.col(c).isin(*found).cast("double"))) * 100
    return (last.groupBy("quarter_start", F.col("sex_group").alias("sex"), "age_group")
            .agg(F.count(F.lit(1)).alias("n_children"), share("stunting", "moderate", "severe").alias("pct_stunted"),
                 share("underweight", "moderate", "severe").alias("pct_underweight"),
                 share("acute", "MAM", "SAM").alias("pct_acute"), share("acute", "SAM").alias("pct_sam")))


def growth_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Every child's visits in order, with the height gained and the change in z-scores since the visit before.

    A visit is a day with a plausible manual measurement; the earliest one of the day
    stands for it, so a child has at most one row per calendar day.
    """
    m = t.manual_measurements(spark, root).filter(
        (F.col("height") > 45) & (F.col("height") <= 120) & (F.col("weight").isNull() | ((F.col("weight") > 0) & (F.col("weight") <= 40))))
    visits = ev.same_day_truth(m).withColumnRenamed("scan_date", "visit_date").join(_persons_sex(spark, root), "person_id", "left")
    z = gr.score_growth(visits, t.read_table(spark, root, "growth_standards"), indicators=("lhfa", "wfs"))
    by_date = Window.partitionBy("person_id").orderBy("visit_date")
    since = lambda c: F.col(c) - F.lag(c).over(by_date)
    return z.select("person_id", "visit_date", F.row_number().over(by_date).alias("visit_number"), "measurement_id", "height",
                    "z_lhfa", "z_wfs", F.date_diff("visit_date", F.lag("visit_date").over(by_date)).alias("days_since_previous"),
                    since("height").alias("height_gain"), since("z_lhfa").alias("change_lhfa"), since("z_wfs").alias("change_wfs"))
