"""Cohort selection, label cleaning and de-duplication with explicit orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import clean_sex

TAG_CODES = {"bad": 0, "good": 1, "delete": 2}
TRAINING_AGE_DAYS = (182.5, 1825.0)


def select_cohort(df: DataFrame, age=TRAINING_AGE_DAYS, scan_types: Sequence[int] | None = None,
                  tags: Sequence[str] | None = None, group: str | None = None, group_col: str = "data_category",
                  age_col: str = "age_days") -> DataFrame:
    """Rows in an age range (inclusive), of some scan types and tags, in a group or not yet grouped."""
    out = df
    if age is not None:
        out = out.filter(F.col(age_col).between(age[0], age[1]))
    if scan_types is not None:
        out = out.filter(F.col("scan_type").isin(*scan_types))
    if tags is not None:
        out = out.filter(F.col("tag").isin(*tags))
    if group is not None:
        out = out.filter((F.col(group_col) == group) | F.col(group_col).isNull())
    return out


def clean_labels(df: DataFrame, required: Sequence[str] = ("height", "weight"), defaults: dict | None = None) -> DataFrame:
    """Fill given defaults, drop rows missing a required label, encode sex and tag.

    Sex becomes 0 (female) / 1 (male); unknown tags become 'delete' and those rows
    are dropped; ``standing`` is 1 for 1xx scan types.  Missing labels are only
    filled through an explicit ``defaults`` mapping.
    """
    out = df.fillna(defaults) if defaults else df
    out = out.dropna(subset=list(required))
    sex = clean_sex("sex")
    tag = F.lower(F.trim("tag"))
    tag = F.when(tag.isin(*TAG_CODES), tag).otherwise(F.lit("delete"))
    tag_code = F.create_map(*[x for k, v in TAG_CODES.items() for x in (F.lit(k), F.lit(v))])[tag]
    out = out.select("*", F.when(sex == "female", F.lit(0)).when(sex == "male", F.lit(1)).alias("sex_code"),
                     tag.alias("tag_clean"), tag_code.alias("tag_code"),
                     (F.floor(F.col("scan_type") / 100) == 1).cast("int").alias("standing"))
    return out.filter(F.col("tag_clean") != "delete")


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row per key in an explicit ascending order (``order_by`` must break ties).

    A grouped ``min_by`` keeps only one candidate per key and partition before the
    shuffle, so a key with very many rows is reduced map-side.
    """
    cols = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*cols), F.struct(*order_by)).alias("__r")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])
