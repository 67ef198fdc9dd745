"""LMS growth-standard z-scores as native column expressions.

For a measurement y and chart parameters (L, M, S):
    z = ((y / M) ** L - 1) / (L * S)
Beyond three standard deviations the chart is extended linearly with
SD(k) = M * (1 + L*S*k) ** (1/L):
    z > 3:  z = 3 + (y - SD(3)) / (SD(3) - SD(2))
    z < -3: z = -3 + (y - SD(-3)) / (SD(-2) - SD(-3))
The result is rounded half-even to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sd(l: Column, m: Column, s: Column, k: float) -> Column:
    return m * F.pow(F.lit(1.0) + l * s * F.lit(k), F.lit(1.0) / l)


def lms_zscore(y: Column, l: Column, m: Column, s: Column, places: int = 2) -> Column:
    """The LMS z-score of ``y`` with linear extension beyond +-3 SD, rounded half-even."""
    z = (F.pow(y / m, l) - F.lit(1.0)) / (l * s)
    sd3, sd2 = _sd(l, m, s, 3.0), _sd(l, m, s, 2.0)
    sdm3, sdm2 = _sd(l, m, s, -3.0), _sd(l, m, s, -2.0)
    adjusted = (F.when(z > 3, F.lit(3.0) + (y - sd3) / (sd3 - sd2))
                .when(z < -3, F.lit(-3.0) + (y - sdm3) / (sdm2 - sdm3))
                .otherwise(z))
    return F.bround(adjusted, places)


def weight_for_size_chart(age_days: Column, height: Column, age_cut: int = 731) -> Column:
    """'wfl' up to ``age_cut`` days, else 'wfh'; wfl above 110 cm uses wfh and wfh below 65 cm uses wfl."""
    base = F.when(age_days <= age_cut, F.lit("wfl")).when(age_days > age_cut, F.lit("wfh"))
    return (F.when((base == "wfl") & (height > 110), F.lit("wfh"))
            .when((base == "wfh") & (height < 65), F.lit("wfl"))
            .otherwise(base))


def length_key_mm(height: Column) -> Column:
    """Height rounded half-even to 0.1 cm, as integer millimetres (the wfl/wfh chart key)."""
    return F.round(F.bround(height, 1) * 10).cast("int")


def nutrition_class(z: Column) -> Column:
    """'severe' below -3, 'moderate' below -2, else 'healthy'; NULL for a NULL score."""
    return (F.when(z < -3, F.lit("severe")).when(z < -2, F.lit("moderate"))
            .when(z.isNotNull(), F.lit("healthy")))
