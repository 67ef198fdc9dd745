"""Classifier metrics and model helpers shared by the training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def auc(scored: DataFrame, actual: str = "actual", score: str = "score", bits: int = 10) -> DataFrame:
    """Exact ROC AUC: P(positive scores above negative), ties counting one half.

    Scores are grouped per distinct value, and the number of negatives below each
    value is a running total computed per range bucket of the score's rank order
    plus bucket offsets, so no task holds all distinct scores.
    """
    g = scored.groupBy(score).agg(F.count_if(F.col(actual)).alias("pos"), F.count_if(~F.col(actual)).alias("neg"))
    # Scores are bucketed into equal ranges between their minimum and maximum.
    g = g.withColumn("__k", F.col(score))
    lo_hi = g.agg(F.min("__k").alias("lo"), F.max("__k").alias("hi"))
    nb = 1 << bits
    g = g.withColumn("__lo", lo_hi.select("lo").scalar()).withColumn("__hi", lo_hi.select("hi").scalar())
    span = F.col("__hi") - F.col("__lo")
    g = g.withColumn("__b", F.when(span > 0, F.least(F.floor((F.col("__k") - F.col("__lo")) / span * nb),
                                                    F.lit(nb - 1))).otherwise(F.lit(0)).cast("int"))
    per_bucket = g.groupBy("__b").agg(F.sum("neg").alias("__bn"))
    offsets = per_bucket.select("__b", F.coalesce(F.sum("__bn").over(
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    inner = Window.partitionBy("__b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    g = (g.join(F.broadcast(offsets), "__b")
         .withColumn("neg_below", F.col("__off") + F.coalesce(F.sum("neg").over(inner), F.lit(0))))
    return g.agg(((F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))))
                  / (F.sum("pos") * F.sum("neg"))).alias("auc"))


def binary_report(scored: DataFrame, cut: float = 0.5, actual: str = "actual", score: str = "score") -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision, recall, F1 and AUC of a scored binary label."""
    a, p = F.col(actual), F.col(score) >= cut
    counts = scored.agg(F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
                        F.count_if(~a & ~p).alias("tn"), F.count_if(a & ~p).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    r = lambda x, y: F.when(y != 0, x / y)
    prec, rec = r(tp, tp + fp), r(tp, tp + fn)
    out = counts.select("tp", "fp", "tn", "fn", r(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                        prec.alias("precision"), rec.alias("recall"), r(2 * tp, 2 * tp + fp + fn).alias("f1"))
    return out.withColumn("auc", auc(scored, actual, score).select("auc").scalar())


def score_artifacts(df: DataFrame, input_col: str, model_factories: dict, batch_size: int = 512,
                    output_col: str = "predicted", input_shape: list[int] | None = None) -> DataFrame:
    """Batch inference with caller-supplied models: one row per input row and model.

    Each factory returns a function from a NumPy batch of inputs to a NumPy batch
    of predictions; it is built once per Python worker and fed Arrow batches by
    ``predict_batch_udf``.  Array inputs need their ``input_shape`` (e.g. ``[46]``).
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType
    out = None
    for model_id, factory in model_factories.items():
        udf = predict_batch_udf(factory, return_type=DoubleType(), batch_size=batch_size,
                                input_tensor_shapes=[input_shape] if input_shape else None)
        scored = df.select("*", F.lit(model_id).alias("model_id"), udf(F.col(input_col)).alias(output_col))
        out = scored if out is None else out.unionByName(scored)
    return out


def reconstruction_scores(samples: DataFrame, inputs: str = "values", logits: str = "logits",
                          by: tuple = ("dataset",)) -> DataFrame:
    """Anomaly score per sample: summed sigmoid cross-entropy of the input against reconstruction logits,
    and its mean per group.  Uses the stable form max(z, 0) - z x + log(1 + exp(-|z|))."""
    ce = F.aggregate(F.zip_with(F.col(logits), F.col(inputs),
                                lambda z, x: F.greatest(z, F.lit(0.0)) - z * x + F.log1p(F.exp(-F.abs(z)))),
                     F.lit(0.0), lambda acc, v: acc + v)
    per = samples.withColumn("anomaly_score", ce)
    return per.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("anomaly_score").alias("mean_anomaly_score"))
