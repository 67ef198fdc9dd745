"""Growth scoring: z-scores against LMS standards, malnutrition classes and diagnostic KPIs.

The growth standards are a fixed dimension (four charts, two sexes, about ten
thousand rows), so they are broadcast; the population side is never shuffled
for a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.growth import length_key_mm, lms_zscore, nutrition_class, weight_for_size_chart

SIZE_LIMITS_CM = (45.0, 120.0)


def _chart(standards: DataFrame, prefix: str) -> DataFrame:
    return standards.select(F.col("chart").alias(f"{prefix}_chart"), F.col("sex").alias(f"{prefix}_sex"),
                            F.col("key").alias(f"{prefix}_key"), F.col("l").alias(f"{prefix}_l"),
                            F.col("m").alias(f"{prefix}_m"), F.col("s").alias(f"{prefix}_s"))


def score_growth(df: DataFrame, standards: DataFrame, sex: str = "sex_code", age: str = "age_days",
                 height: str = "height", weight: str = "weight",
                 indicators=("wfa", "lhfa", "wfs"), suffix: str = "") -> DataFrame:
    """Add z_wfa, z_lhfa, z_wfs (plus ``suffix``) and wfs_chart to ``df``.

    ``sex`` holds 'F'/'M' (NULL when unknown).  wfa and lhfa look up the exact age
    in days; weight-for-size looks up the height in millimetres on the chart chosen
    by age and height, for heights in [45, 120] cm.  A missing input or key gives NULL.
    """
    std = F.broadcast(standards.select("chart", "sex", "key", "l", "m", "s"))
    out = df
    if "wfa" in indicators:
        c = _chart(std.filter(F.col("chart") == "wfa"), "__wfa")
        out = (out.join(F.broadcast(c), (F.col(sex) == F.col("__wfa_sex")) & (F.col(age) == F.col("__wfa_key")), "left")
               .withColumn("z_wfa" + suffix, lms_zscore(F.col(weight), F.col("__wfa_l"), F.col("__wfa_m"), F.col("__wfa_s")))
               .drop(*[c_ for c_ in c.columns]))
    if "lhfa" in indicators:
        c = _chart(std.filter(F.col("chart") == "lhfa"), "__lh")
        out = (out.join(F.broadcast(c), (F.col(sex) == F.col("__lh_sex")) & (F.col(age) == F.col("__lh_key")), "left")
               .withColumn("z_lhfa" + suffix, lms_zscore(F.col(height), F.col("__lh_l"), F.col("__lh_m"), F.col("__lh_s")))
               .drop(*[c_ for c_ in c.columns]))
    if "wfs" in indicators:
        lo, hi = SIZE_LIMITS_CM
        h = F.col(height)
        chart = F.when(h.between(lo, hi), weight_for_size_chart(F.col(age), h))
        out = (out.withColumn("__ws_want", chart).withColumn("__ws_keyv", length_key_mm(h)))
        c = _chart(std.filter(F.col("chart").isin("wfl", "wfh")), "__ws")
        cond = ((F.col(sex) == F.col("__ws_sex")) & (F.col("__ws_want") == F.col("__ws_chart"))
                & (F.col("__ws_keyv") == F.col("__ws_key")))
        z = lms_zscore(F.col(weight), F.col("__ws_l"), F.col("__ws_m"), F.col("__ws_s"))
        out = (out.join(F.broadcast(c), cond, "left")
               .withColumn("z_wfs" + suffix, z)
               .withColumn("wfs_chart" + suffix, F.when(F.col("z_wfs" + suffix).isNotNull(), F.col("__ws_want")))
               .drop(*c.columns, "__ws_want", "__ws_keyv"))
    return out


def unscorable_reasons(scored: DataFrame, sex: str = "sex_code") -> DataFrame:
    """Counts of rows that could not be scored, by indicator and first reason."""
    checks = []
    for ind, val in (("wfa", "weight"), ("lhfa", "height"), ("wfs", "weight")):
        z = F.col(f"z_{ind}")
        reason = (F.when(z.isNotNull(), F.lit(None))
                  .when(F.col(sex).isNull(), F.lit("unknown_sex"))
                  .when(F.col("age_days").isNull(), F.lit("missing_age"))
                  .when(F.col(val).isNull() | ((F.lit(ind) == "wfs") & F.col("height").isNull()), F.lit("missing_value"))
                  .when((F.lit(ind) == "wfs") & ~F.col("height").between(*SIZE_LIMITS_CM), F.lit("size_out_of_range"))
                  .otherwise(F.lit("no_chart_key")))
        checks.append(F.struct(F.lit(ind).alias("indicator"), reason.alias("reason")))
    return (scored.select(F.inline(F.array(*checks))).filter(F.col("reason").isNotNull())
            .groupBy("indicator", "reason").count())


def acute_class(z_wfs: str, muac: str | None = None) -> Column:
    """SAM, MAM or healthy from weight-for-size and, where given, arm circumference; NULL without either."""
    z, m = F.col(z_wfs), F.col(muac) if muac else F.lit(None).cast("double")
    return (F.when((z < -3) | (m < 11.5), F.lit("SAM")).when((z < -2) | (m < 12.5), F.lit("MAM"))
            .when(z.isNotNull() | m.isNotNull(), F.lit("healthy")))


def classify_nutrition(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Underweight and stunting classes from z_wfa / z_lhfa; acute malnutrition from z_wfs and MUAC.

    keep: further columns to hand through.
    """
    return scored.select("measurement_id", "person_id", "z_wfa", "z_lhfa", "z_wfs", "muac",
                         nutrition_class(F.col("z_wfa")).alias("underweight"),
                         nutrition_class(F.col("z_lhfa")).alias("stunting"),
                         acute_class("z_wfs", "muac").alias("acute"), *keep)


STUNTING_CLASSES = ("healthy", "moderate", "severe")


def stunting_class_eval(z):
    """Evaluation boundaries: severe below -3, healthy above -2, else moderate (so -2 is moderate)."""
    return (F.when(z < -3, F.lit("severe")).when(z > -2, F.lit("healthy"))
            .when(z.isNotNull(), F.lit("moderate")))


def diagnosis_confusion(rows: DataFrame, actual: str = "actual_class", predicted: str = "predicted_class",
                        classes=STUNTING_CLASSES) -> DataFrame:
    """Zero-filled class matrix per model with percent on, above and below the diagonal.

    Classes are ordered by severity; "above" means the prediction is less severe
    than the truth.  One aggregation holds all nine cells.
    """
    rank = {c: i for i, c in enumerate(classes)}
    aggs, cells = [], []
    for a in classes:
        for p in classes:
            name = f"__{a}_{p}"
            aggs.append(F.count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(name))
            cells.append((a, p, name))
    g = rows.groupBy("model_id").agg(F.count(F.lit(1)).alias("__n"), *aggs)
    diag = sum(F.col(n) for a, p, n in cells if a == p)
    above = sum(F.col(n) for a, p, n in cells if rank[p] < rank[a])
    below = sum(F.col(n) for a, p, n in cells if rank[p] > rank[a])
    pct = lambda c: F.when(F.col("__n") > 0, F.lit(100.0) * c / F.col("__n"))
    g = g.select("*", pct(diag).alias("pct_diagonal"), pct(above).alias("pct_above"), pct(below).alias("pct_below"))
    structs = [F.struct(F.lit(a).alias("actual_class"), F.lit(p).alias("predicted_class"), F.col(n).alias("count"))
               for a, p, n in cells]
    return g.select("model_id", F.inline(F.array(*structs)), "pct_diagonal", "pct_above", "pct_below")


def _ratio(a, b):
    return F.when(b != 0, a / b)


def diagnostic_kpis(df: DataFrame, actual_pos: str = "actual_pos", predicted_pos: str = "predicted_pos",
                    by=()) -> DataFrame:
    """Confusion counts and the derived rates; NULL where a denominator is zero."""
    a, p = F.col(actual_pos), F.col(predicted_pos)
    g = df.groupBy(*by).agg(F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
                            F.count_if(~a & ~p).alias("tn"), F.count_if(a & ~p).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    sens, spec = _ratio(tp, tp + fn), _ratio(tn, tn + fp)
    prec = _ratio(tp, tp + fp)
    return g.select(*by, "tp", "fp", "tn", "fn",
                    sens.alias("sensitivity"), spec.alias("specificity"), prec.alias("precision"),
                    _ratio(tn, tn + fn).alias("npv"), _ratio(fn, fn + tp).alias("miss_rate"),
                    _ratio(fp, fp + tn).alias("fall_out"), _ratio(fp, fp + tp).alias("fdr"),
                    _ratio(fn, fn + tn).alias("for_rate"),
                    _ratio(sens, F.lit(1.0) - spec).alias("lr_pos"),
                    _ratio(F.lit(1.0) - sens, spec).alias("lr_neg"),
                    _ratio(tp, tp + fn + fp).alias("threat"),
                    _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))
