"""Scalar Column builders for missing values, infinities and thresholds.

All are built-in expressions, so they stay inside whole-stage code generation.
NULL is the only missing marker after cleaning; NaN is turned into NULL on the
way in because Spark's ``avg``, ``var_pop`` and ``max`` propagate NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorium.schema import MAX_DOUBLE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value (infinities too) is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def neg_zero_to_zero(c: Column | str) -> Column:
    """Map -0.0 to 0.0 so that both zeros group together."""
    return _col(c) + F.lit(0.0)


def zero_as_missing(c: Column | str) -> Column:
    """Treat zero (either sign) as missing."""
    c = _col(c)
    return F.when(c != F.lit(0.0), c)


def fill_non_finite(c: Column | str) -> Column:
    """Missing (NULL or NaN) -> 0, +inf -> largest double, -inf -> its negative."""
    c = _col(c)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(0.0))
        .when(c == F.lit(float("inf")), F.lit(MAX_DOUBLE))
        .when(c == F.lit(float("-inf")), F.lit(-MAX_DOUBLE))
        .otherwise(c)
    )


def fill_non_finite_array(c: Column | str) -> Column:
    """``fill_non_finite`` applied to every element of an array."""
    return F.transform(_col(c), fill_non_finite)


def clip(c: Column | str, lo: float, hi: float) -> Column:
    return F.least(F.greatest(_col(c), F.lit(lo)), F.lit(hi))


def threshold_class(score: Column | str, cut: float = 0.5) -> Column:
    """1 above ``cut``, else 0 (exactly ``cut`` gives 0); NULL for a NaN or NULL score."""
    score = _col(score)
    return F.when(~is_missing(score), (score > F.lit(cut)).cast("int"))
