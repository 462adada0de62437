"""Row-level data quality rules.

Each returns a boolean Column that is true for a violation, so the same rule selects failing rows
in a ``filter`` and counts them in a ``count_if``. A null result is not a violation.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.cleanse import expected_amount
from cupel.functions.text import is_blank, is_one_of


def any_of(violations: Iterable[Column]) -> Column:
    """Flag rows that violate at least one of the rules."""
    return reduce(operator.or_, violations)


def rule_not_null(*columns: Column) -> Column:
    """Flag rows where any of the columns is null."""
    return any_of(column.isNull() for column in columns)


def rule_not_blank(*columns: Column) -> Column:
    """Flag rows where any of the columns is null, empty or only spaces."""
    return any_of(is_blank(column) for column in columns)


def rule_trimmed(text: Column) -> Column:
    """Flag text with a leading or trailing space."""
    return text.startswith(" ") | text.endswith(" ")


def rule_accepted(text: Column, values: Iterable[str]) -> Column:
    """Flag text that is null or not in ``values``, ignoring case and trailing spaces."""
    return text.isNull() | ~is_one_of(text, values)


def rule_forbidden(text: Column, values: Iterable[str]) -> Column:
    """Flag text that is in ``values``, ignoring case and trailing spaces."""
    return is_one_of(text, values)


def rule_no_pattern(text: Column, pattern: str) -> Column:
    """Flag text that matches a forbidden ``LIKE`` pattern."""
    return text.like(pattern)


def rule_bounds(
    value: Column, low: Any = None, high: Any = None, allow_null: bool = True
) -> Column:
    """Flag numbers or dates outside the inclusive bounds. ``None`` means unbounded."""
    violations = [F.lit(False) if allow_null else value.isNull()]
    if low is not None:
        violations.append(value < F.lit(low))
    if high is not None:
        violations.append(value > F.lit(high))
    return any_of(violations)


def rule_ordered(start: Column, end: Column) -> Column:
    """Flag rows where both values are non-null and ``start`` is after ``end``."""
    return start > end


def rule_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Flag amounts that are null, not positive, or different from quantity times absolute price."""
    return (
        amount.isNull() | (amount <= 0) | (amount != expected_amount(quantity, price))
    )
