"""Text predicates shared by cleansing and quality rules.

Only the space character (U+0020) counts as padding. Tabs and non-breaking spaces are treated as data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def normalize_text(text: Column) -> Column:
    """Uppercase the text and trim trailing spaces, for comparing codes and labels."""
    return F.upper(F.rtrim(text))


def is_one_of(text: Column, values: Iterable[str]) -> Column:
    """Check whether the text is in ``values``, ignoring case and trailing spaces. Null input returns null."""
    return normalize_text(text).isin([value.upper() for value in values])
