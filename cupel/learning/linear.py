"""Apply a fitted linear model as a column expression."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits beyond this precision are floating-point noise that depends on summation order.
_ROUND_DIGITS = 6


def linear_predictor(
    intercept: float, weights: Iterable[float], features: Column
) -> Column:
    """Return the intercept plus the weighted sum of a feature array, rounding coefficients for reproducibility."""
    terms = (
        features[index] * round(float(weight), _ROUND_DIGITS)
        for index, weight in enumerate(weights)
    )
    return sum(terms, F.lit(round(intercept, _ROUND_DIGITS)))
