"""Model evaluation: ground truth, per-group errors, accuracy at tolerances and error analysis.

A prediction is a model result for one artifact.  Its ground truth is the
earliest manual measurement of the scan's child on the scan's calendar date.
"Scan level" means one group per (model, person, scan type): the mean truth
minus the mean prediction of its artifacts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import clean_sex

HEIGHT_TOLERANCES_CM = (0.2, 0.4, 0.6, 1.0, 1.2, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0)
WEIGHT_TOLERANCES_KG = (0.08, 0.12, 0.21, 0.42, 0.84, 1.0, 1.2, 1.5)


def same_day_truth(manual: DataFrame, required: Sequence[str] = ("height",),
                   columns: Sequence[str] = ("measurement_id", "height", "weight", "muac", "age_days",
                                             "measured_at")) -> DataFrame:
    """Earliest manual measurement per (person_id, calendar date) among rows with ``required`` set.

    Earliest is by measured_at, then measurement_id.  This is a grouped min_by, so
    a child with many measurements is reduced map-side before the shuffle.
    """
    m = manual
    for c in required:
        m = m.filter(F.col(c).isNotNull())
    key = F.struct("measured_at", "measurement_id")
    return (m.groupBy("person_id", F.to_date("measured_at").alias("scan_date"))
            .agg(F.min_by(F.struct(*columns), key).alias("t"))
            .select("person_id", "scan_date", "t.*"))


def scan_keys(scans: DataFrame) -> DataFrame:
    """Scan id, child, scan type and calendar date of each scan."""
    return scans.select("scan_id", "person_id", "scan_type",
                        F.to_date("started_at").alias("scan_date"))


def labelled_predictions(results: DataFrame, artifacts: DataFrame, scans: DataFrame,
                         manual: DataFrame, target: str = "height") -> DataFrame:
    """Valid results joined to their artifact, scan and same-day truth for ``target``.

    ``results`` must already hold only valid values of the wanted models and
    ``artifacts`` must be de-duplicated.  Rows without truth are dropped.
    """
    truth = same_day_truth(manual, required=(target,),
                           columns=("measurement_id", target, "age_days", "measured_at"))
    arts = artifacts.select("artifact_id", "scan_id", "order_number", "format")
    return (results.select("result_id", "artifact_id", "model_id", F.col("float_value").alias("prediction"))
            .join(arts, "artifact_id")
            .join(scan_keys(scans), "scan_id")
            .join(truth.select("person_id", "scan_date", "measurement_id",
                               F.col(target).alias("truth"), "age_days"),
                  ["person_id", "scan_date"])
            .withColumn("abs_error", F.abs(F.col("truth") - F.col("prediction"))))


def group_errors(preds: DataFrame, keys: Sequence[str] = ("model_id", "person_id", "scan_type")) -> DataFrame:
    """Per group: mean truth, mean prediction, error = mean truth - mean prediction (9 places), mean age."""
    return (preds.groupBy(*keys)
            .agg(F.avg("truth").alias("truth"), F.avg("prediction").alias("prediction"),
                 F.count(F.lit(1)).alias("n_artifacts"), F.avg("age_days").alias("age_days"))
            .withColumn("error", F.round(F.col("truth") - F.col("prediction"), 9)))


def _explode_structs(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def accuracy_at_tolerances(errors: DataFrame, tolerances: Sequence[float],
                           by: Sequence[str] = ("model_id", "scan_type")) -> DataFrame:
    """Percent of groups with abs(error) <= t, per ``by`` and tolerance, with the group count and MAE.

    One aggregation computes every tolerance's count; rows are then generated from
    the aggregate, so the errors are read and shuffled once.
    """
    ae = F.abs(F.col("error"))
    aggs = [F.count(F.lit(1)).alias("n_groups"), F.avg(ae).alias("mae")]
    aggs += [F.count_if(ae <= F.lit(float(t))).alias(f"__c{i}") for i, t in enumerate(tolerances)]
    g = errors.groupBy(*by).agg(*aggs)
    rows = _explode_structs([F.struct(F.lit(float(t)).alias("tolerance"), F.col(f"__c{i}").alias("__hit"))
                             for i, t in enumerate(tolerances)])
    return (g.select(*by, "n_groups", "mae", rows)
            .select(*by, "tolerance", "n_groups",
                    (F.lit(100.0) * F.col("__hit") / F.col("n_groups")).alias("pct_within"), "mae"))


def accuracy_by_category(errors: DataFrame, category: Column, values: Sequence, name: str,
                         tolerance: float = 1.0, by: Sequence[str] = ("model_id", "scan_type")) -> DataFrame:
    """Percent within ``tolerance`` per ``by`` and each of ``values`` of ``category``; empty cells give 0."""
    ae = F.abs(F.col("error"))
    aggs = []
    for i, v in enumerate(values):
        aggs.append(F.count_if(category == F.lit(v)).alias(f"__n{i}"))
        aggs.append(F.count_if((category == F.lit(v)) & (ae <= F.lit(float(tolerance)))).alias(f"__h{i}"))
    g = errors.groupBy(*by).agg(*aggs)
    rows = _explode_structs([F.struct(F.lit(v).alias(name), F.col(f"__n{i}").alias("n_groups"),
                                      F.col(f"__h{i}").alias("__hit")) for i, v in enumerate(values)])
    return (g.select(*by, rows)
            .select(*by, name, "n_groups",
                    F.when(F.col("n_groups") > 0, F.lit(100.0) * F.col("__hit") / F.col("n_groups"))
                    .otherwise(F.lit(0.0)).alias("pct_within")))


def accuracy_by_sex(errors: DataFrame, persons: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Percent within ``tolerance`` per model, scan type and sex (female, male, unknown)."""
    sexes = persons.select("person_id", clean_sex("sex", unknown="unknown").alias("sex"))
    e = errors.join(sexes, "person_id", "left").withColumn("sex", F.coalesce("sex", F.lit("unknown")))
    return accuracy_by_category(e, F.col("sex"), ["female", "male", "unknown"], "sex", tolerance)


def accuracy_by_age(errors: DataFrame, max_years: int = 5, tolerance: float = 1.0) -> DataFrame:
    """Percent within ``tolerance`` per model, scan type and yearly age bucket."""
    years = F.when((F.col("age_days") >= 0) & (F.col("age_days") < max_years * 365),
                   F.floor(F.col("age_days") / 365).cast("int"))
    return accuracy_by_category(errors, years, list(range(max_years)), "age_years", tolerance)


def mae_by_scan_type(preds: DataFrame) -> DataFrame:
    """MAE and count per model and scan type at artifact level and at (person, scan type) level."""
    art = (preds.groupBy("model_id", "scan_type")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"))
           .withColumn("level", F.lit("artifact")))
    scan = (preds.groupBy("model_id", "person_id", "scan_type")
            .agg(F.abs(F.avg("truth") - F.avg("prediction")).alias("e"))
            .groupBy("model_id", "scan_type")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("e").alias("mae"))
            .withColumn("level", F.lit("scan")))
    cols = ["model_id", "scan_type", "level", "n", "mae"]
    return art.select(*cols).unionByName(scan.select(*cols))


def error_histogram(preds: DataFrame, bins: int = 49, upper: float = 20.0, column: str = "abs_error",
                    by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Counts of abs_error per model in ``bins`` equal bins on [0, upper], the last closed; bin -1 counts overflow.

    Each row gets its bin once; a pivot over the fixed bin list turns the
    (model, bin) counts into one row per model, so empty bins come out as 0
    without joining a grid of all bins.
    """
    ae = F.col(column)
    idx = (F.when(ae > upper, F.lit(-1))
           .when(ae == upper, F.lit(bins - 1))
           .otherwise(F.floor(ae * bins / upper).cast("int")))
    values = list(range(-1, bins))
    g = preds.filter(ae.isNotNull()).select(*by, idx.alias("bin")).groupBy(*by).pivot("bin", values).count()
    structs = [F.struct(F.lit(i).alias("bin"),
                        (F.lit(upper * i / bins) if i >= 0 else F.lit(None).cast("double")).alias("lo"),
                        (F.lit(upper * (i + 1) / bins) if i >= 0 else F.lit(None).cast("double")).alias("hi"),
                        F.coalesce(F.col(f"`{i}`"), F.lit(0)).cast("long").alias("count")) for i in values]
    return g.select(*by, _explode_structs(structs))


def rank_errors(preds: DataFrame, k: int = 20) -> DataFrame:
    """The k largest and k smallest abs_error rows per model, ties by lower artifact_id.

    ``row_number() <= k`` lets Spark insert a partial per-partition top-k before
    the shuffle, so a model with many rows never sends them all to one task.
    """
    cols = ["artifact_id", "person_id", "scan_type", "truth", "prediction", "abs_error"]
    worst = Window.partitionBy("model_id").orderBy(F.col("abs_error").desc(), F.col("artifact_id").asc())
    best = Window.partitionBy("model_id").orderBy(F.col("abs_error").asc(), F.col("artifact_id").asc())
    w = (preds.select("model_id", *cols).withColumn("position", F.row_number().over(worst))
         .filter(F.col("position") <= k).withColumn("side", F.lit("worst")))
    b = (preds.select("model_id", *cols).withColumn("position", F.row_number().over(best))
         .filter(F.col("position") <= k).withColumn("side", F.lit("best")))
    out = ["model_id", "side", "position", *cols]
    return w.select(*out).unionByName(b.select(*out))


ERROR_BANDS = (("above_50", 50.0, None, False), ("above_20", 20.0, None, False),
               ("8_to_10", 8.0, 10.0, True), ("6_to_8", 6.0, 8.0, True))


def error_bands(errors: DataFrame, bands=ERROR_BANDS) -> DataFrame:
    """Groups falling in each (possibly overlapping) band of abs(error)."""
    ae = F.abs(F.col("error"))
    labels = []
    for name, lo, hi, closed in bands:
        cond = (ae >= lo) & (ae <= hi) if closed else (ae > lo)
        labels.append(F.when(cond, F.lit(name)))
    return (errors.withColumn("band", F.explode(F.filter(F.array(*labels), lambda x: x.isNotNull())))
            .select("band", "person_id", "scan_type", "error", "age_days"))


def inaccurate_overlap(errors: DataFrame, model_a: str, model_b: str, threshold: float = 2.0) -> DataFrame:
    """Sizes of the union and intersection of two models' inaccurate (person, scan type) groups."""
    bad = F.abs(F.col("error")) >= threshold
    flags = (errors.filter(F.col("model_id").isin(model_a, model_b) & bad)
             .groupBy("person_id", "scan_type")
             .agg(F.max((F.col("model_id") == model_a).cast("int")).alias("a"),
                  F.max((F.col("model_id") == model_b).cast("int")).alias("b")))
    return (flags.agg(F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("n_a"),
                      F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("n_b"),
                      F.count(F.lit(1)).alias("n_union"),
                      F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("n_intersection"))
            .withColumn("pct_overlap", F.when(F.col("n_union") > 0,
                                              F.lit(100.0) * F.col("n_intersection") / F.col("n_union"))))


def ensemble_predictions(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Per artifact with a valid result from every model: mean prediction and population deviation."""
    return (results.filter(F.col("model_id").isin(*models))
            .groupBy("artifact_id")
            .agg(F.count_distinct("model_id").alias("__m"), F.avg("float_value").alias("prediction"),
                 F.stddev_pop("float_value").alias("uncertainty"))
            .filter(F.col("__m") == len(models)).drop("__m"))


def uncertainty_report(ensemble: DataFrame, threshold: float = 4.0, tolerance: float = 1.0) -> DataFrame:
    """Per scan type: correlation of abs error with uncertainty, mean uncertainty, accuracy of confident rows."""
    conf = F.col("uncertainty") < threshold
    return (ensemble.groupBy("scan_type")
            .agg(F.count(F.lit(1)).alias("n_artifacts"),
                 F.corr("abs_error", "uncertainty").alias("corr"),
                 F.avg("uncertainty").alias("mean_uncertainty"),
                 F.count_if(conf).alias("n_confident"),
                 F.count_if(conf & (F.col("abs_error") <= tolerance)).alias("__hit"))
            .select("scan_type", "n_artifacts",
                    F.when(~F.isnan("corr"), F.col("corr")).alias("corr"), "mean_uncertainty",
                    F.when(F.col("n_confident") > 0, F.lit(100.0) * F.col("__hit") / F.col("n_confident"))
                    .alias("pct_within_1cm"), "n_confident"))


def combine_reports(reports: dict[str, DataFrame], places: int = 2) -> DataFrame:
    """Union per-target accuracy reports by column name, rounding the rates half-even."""
    out = None
    for target, df in reports.items():
        df = df.withColumn("target", F.lit(target))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return (out.withColumn("pct_within", F.bround("pct_within", places))
            .withColumn("mae", F.bround("mae", places))
            .select("target", "model_id", "scan_type", "tolerance", "n_groups", "pct_within", "mae"))


def write_report(df: DataFrame, path: str, key: str = "model_id", places: int = 2) -> None:
    """Write a report as CSV with one folder per model, doubles rounded half-even."""
    rounded = df.select(*[F.bround(F.col(f.name), places).alias(f.name) if f.dataType.simpleString() == "double"
                          else F.col(f.name) for f in df.schema.fields])
    rounded.write.mode("errorifexists").partitionBy(key).option("header", True).csv(path)
