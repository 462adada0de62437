"""Null-safe aggregation helpers shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, for example after an outer join or an empty sum."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))
