"""Column builders used across the operators."""

from sensorium.functions.columns import (
    clip,
    fill_non_finite,
    fill_non_finite_array,
    is_missing,
    nan_to_null,
    neg_zero_to_zero,
    threshold_class,
    zero_as_missing,
)
from sensorium.functions.keys import seeded_key

__all__ = [
    "clip",
    "fill_non_finite",
    "fill_non_finite_array",
    "is_missing",
    "nan_to_null",
    "neg_zero_to_zero",
    "seeded_key",
    "threshold_class",
    "zero_as_missing",
]
