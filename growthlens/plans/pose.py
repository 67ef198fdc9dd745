"""Pose-result and 3D-skeleton jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.columns import is_finite
from growthlens.operators import evaluation as ev
from growthlens.operators import pose as po
from growthlens.sources import pose as ps
from growthlens.sources import skeletons as sk
from growthlens.sources import tables as t

SCAN_TOLERANCES_CM = (0.2, 0.4, 0.6, 1.0, 1.2, 1.4, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0)


def parsed_pose(spark: SparkSession, root: str) -> DataFrame:
    """Pose results with the parsed document, parse status and number of persons."""
    return ps.parse_pose(t.results(spark, root, model_id="pose_hr_v1"))


def ingest_pose_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per (pose result, detected person, joint)."""
    return ps.keypoint_rows(parsed_pose(spark, root))


def pose_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Pose results whose document does not parse, with the reason."""
    return parsed_pose(spark, root).filter(~F.col("parsed")).select("result_id", F.col("reject_reason").alias("reason"))


def joint_scores_wide(spark: SparkSession, root: str) -> DataFrame:
    """First person's score per joint for every pose result; 0 when missing or unparsable."""
    p = parsed_pose(spark, root)
    scores = ps.person_joint_scores(F.get(F.col("pose.pose_result"), 0))
    return p.select("result_id", "artifact_id",
                    *[F.coalesce(scores[j], F.lit(0.0)).alias(f"score_{j}") for j in ps.JOINTS])


def summarize_poses(spark: SparkSession, root: str) -> DataFrame:
    """Per pose result and person: persons detected, mean joint score and missing joint pairs."""
    return po.summarize_people(parsed_pose(spark, root))


def missing_keypoint_report(spark: SparkSession, root: str) -> DataFrame:
    """Misses per joint pair over all parsed pose results, with totals and extremes."""
    return po.missing_keypoint_report(parsed_pose(spark, root))


def pose_person_boxes(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Confident person boxes grown to the model aspect ratio, as centre and scale."""
    return po.person_boxes(parsed_pose(spark, root), threshold)


def parsed_skeletons(spark: SparkSession, root: str) -> DataFrame:
    """Skeleton files parsed into joint arrays with a reject reason."""
    return sk.parse_skeletons(t.read_table(spark, root, "skeletons"))


def accepted_skeletons(spark: SparkSession, root: str) -> DataFrame:
    """Skeleton files with exactly 17 well-formed joint lines."""
    return parsed_skeletons(spark, root).filter(F.col("reject_reason").isNull())


def ingest_skeletons(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted skeleton file and joint."""
    return sk.skeleton_joints(parsed_skeletons(spark, root))


def skeleton_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Skeleton files that are not accepted, with the reason."""
    return sk.skeleton_rejects(parsed_skeletons(spark, root))


def measure_height_from_pose(spark: SparkSession, root: str) -> DataFrame:
    """Per skeleton: chain length, standing confidence, posture and height."""
    return po.height_from_pose(accepted_skeletons(spark, root)).drop("scan_id")


def bone_features(spark: SparkSession, root: str) -> DataFrame:
    """The 46 bone features of every accepted skeleton."""
    return po.bone_features(accepted_skeletons(spark, root)).drop("scan_id")


def score_skeletons_linear(spark: SparkSession, root: str, intercept: float | None = None,
                           weights=None, model_id: str = "linear_test") -> DataFrame:
    """Score every accepted skeleton with a linear model over its 46 bone features."""
    if intercept is None or weights is None:
        intercept, weights = po.test_linear_model()
    return po.score_linear(po.bone_features(accepted_skeletons(spark, root)), intercept, weights, model_id)


def posture_by_scan(spark: SparkSession, root: str) -> DataFrame:
    """Mean standing confidence of each scan's valid skeletons."""
    h = po.height_from_pose(accepted_skeletons(spark, root))
    valid = h.filter(F.col("length") != 0)
    return (valid.groupBy("scan_id").agg(F.count(F.lit(1)).alias("n_frames"),
                                         F.avg("standing_confidence").alias("mean_standing_confidence"))
            .withColumn("standing", F.col("mean_standing_confidence") > 0.5))


def _scan_frames(spark: SparkSession, root: str, lo: float = 45.0, hi: float = 130.0) -> DataFrame:
    h = po.height_from_pose(accepted_skeletons(spark, root))
    return h.withColumn("__valid", is_finite("height") & F.col("height").between(lo, hi))


def scan_height_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per scan with a valid pose height: median, spread, frame count and error against the same-day truth."""
    f = _scan_frames(spark, root).filter("__valid")
    truth = ev.same_day_truth(t.manual_measurements(spark, root), required=("height",))
    scans = ev.scan_keys(t.read_table(spark, root, "scans"))
    g = f.groupBy("scan_id").agg(F.count(F.lit(1)).alias("n_frames"), F.median("height").alias("median_height"),
                                 (F.max("height") - F.min("height")).alias("spread"))
    return (g.join(scans, "scan_id", "left")
            .join(truth.select("person_id", "scan_date", F.col("height").alias("truth")),
                  ["person_id", "scan_date"], "left")
            .select("scan_id", "n_frames", "median_height", "spread", "truth",
                    F.abs(F.col("truth") - F.col("median_height")).alias("error")))


def scan_height_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Scans whose skeleton frames are all invalid."""
    f = _scan_frames(spark, root)
    return (f.groupBy("scan_id").agg(F.count_if("__valid").alias("__n"))
            .filter(F.col("__n") == 0).select("scan_id", F.lit("no_valid_frame").alias("reason")))


def scan_accuracy_by_view(spark: SparkSession, root: str, tolerances=SCAN_TOLERANCES_CM) -> DataFrame:
    """Percent of scans within each tolerance per view (scan type mod 100) and overall."""
    s = scan_height_summary(spark, root).filter(F.col("error").isNotNull())
    s = s.join(t.read_table(spark, root, "scans").select("scan_id", (F.col("scan_type") % 100).alias("view")), "scan_id")
    aggs = [F.count(F.lit(1)).alias("n_scans"), F.avg("error").alias("mean_error")]
    aggs += [F.count_if(F.col("error") <= tol).alias(f"__c{i}") for i, tol in enumerate(tolerances)]
    g = s.rollup("view").agg(*aggs, F.grouping_id().alias("__gid"))
    rows = F.inline(F.array(*[F.struct(F.lit(float(tol)).alias("tolerance"), F.col(f"__c{i}").alias("__hit"))
                              for i, tol in enumerate(tolerances)]))
    return (g.select("view", "n_scans", "mean_error", rows)
            .select("view", "tolerance", "n_scans",
                    (F.lit(100.0) * F.col("__hit") / F.col("n_scans")).alias("pct_within"), "mean_error"))
