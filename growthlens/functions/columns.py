"""Column expressions for cleaning labels and decoding scan codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scan type codes of the app: (code, posture, view); 104, 107 and 110 are the
# legacy codes of the first app versions for front, 360 and back.
SCAN_TYPES = (
    (100, "standing", "front"),
    (101, "standing", "360"),
    (102, "standing", "back"),
    (200, "lying", "front"),
    (201, "lying", "side"),
    (202, "lying", "back"),
    (104, "standing", "front"),
    (107, "standing", "360"),
    (110, "standing", "back"),
)
LEGACY_SCAN_TYPES = (104, 107, 110)


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_valid_number(c: Column | str) -> Column:
    """True for a non-NULL value that is not NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """NULL in place of NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def clean_sex(c: Column | str, unknown: str | None = None) -> Column:
    """'female'/'male' from the many spellings in the catalog; other values give ``unknown``."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.lower(F.trim(c))
    return (F.when(s.isin("f", "female"), F.lit("female"))
            .when(s.isin("m", "male"), F.lit("male"))
            .otherwise(F.lit(unknown)))


def sex_code(c: Column | str) -> Column:
    """'F'/'M' as the growth charts key them, NULL when the sex is not known."""
    s = clean_sex(c)
    return F.when(s == "female", F.lit("F")).when(s == "male", F.lit("M"))


def posture_of(scan_type: Column | str) -> Column:
    """'standing' for 1xx scan types, 'lying' for 2xx, else NULL."""
    t = F.col(scan_type) if isinstance(scan_type, str) else scan_type
    d = F.floor(t / 100)
    return F.when(d == 1, F.lit("standing")).when(d == 2, F.lit("lying"))


def scan_type_fields(scan_type: Column | str) -> list[Column]:
    """posture, view, name and legacy columns for a scan type code."""
    t = F.col(scan_type) if isinstance(scan_type, str) else scan_type
    posture = F.lit(None).cast("string")
    view = F.lit(None).cast("string")
    for code, p, v in reversed(SCAN_TYPES):
        posture = F.when(t == code, F.lit(p)).otherwise(posture)
        view = F.when(t == code, F.lit(v)).otherwise(view)
    return [posture.alias("posture"), view.alias("view"),
            F.when(posture.isNotNull(), F.concat(posture, F.lit("_"), view)).alias("name"),
            F.coalesce(t.isin(*LEGACY_SCAN_TYPES), F.lit(False)).alias("legacy")]


def norm_version(c: Column | str) -> Column:
    """App version trimmed and lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def height_reject_reason(height: Column | str, scan_type: Column | str) -> Column:
    """Why a height in centimetres is not plausible for a scan type; NULL when it is."""
    h = F.col(height) if isinstance(height, str) else height
    t = F.col(scan_type) if isinstance(scan_type, str) else scan_type
    return (F.when(~is_valid_number(h), F.lit("not_a_number")).when(h < 45, F.lit("too_small"))
            .when(h > 130, F.lit("too_large")).when(t.between(200, 299) & (h > 100), F.lit("lying_too_large")))
