"""Column expressions that standardize and repair individual values."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.text import normalize_text, is_blank

UNKNOWN = "n/a"


def trim_text(text: Column) -> Column:
    """Trim leading and trailing spaces. Nulls and other whitespace are preserved."""
    return F.trim(text)


def _map_code(code: Column, labels: Mapping[str, str], default: Column) -> Column:
    lookup = F.create_map(
        *(F.lit(text) for key, label in labels.items() for text in (key.upper(), label))
    )
    return F.coalesce(lookup[normalize_text(code)], default)


def decode_or_default(
    code: Column, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map a code to its label, ignoring case and padding. Null and unmapped values get ``default``."""
    return _map_code(F.ltrim(code), labels, F.lit(default))


def decode_or_passthrough(
    code: Column, labels: Mapping[str, str], blank_default: str = UNKNOWN
) -> Column:
    """Map a code to its label, ignoring case and trailing spaces. Other non-blank values pass through unchanged."""
    return F.when(is_blank(code), blank_default).otherwise(
        _map_code(code, labels, code)
    )


def standardize_synonyms(
    text: Column, synonyms: Mapping[str, str], blank_default: str = UNKNOWN
) -> Column:
    """Map known spellings to their canonical name. Other non-blank values pass through trimmed."""
    return decode_or_passthrough(F.trim(text), synonyms, blank_default)


def split_composite_key(key: Column) -> tuple[Column, Column]:
    """Split a key such as ``AB-CD-P-01`` into its category ``AB_CD`` and its number ``P-01``."""
    return F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_")), F.substr(
        key, F.lit(7)
    )


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case."""
    return F.regexp_replace(text, rf"(?iu)\A{re.escape(prefix)}", "")


def remove_chars(text: Column, chars: str) -> Column:
    """Remove all occurrences of each character in ``chars``."""
    for char in chars:
        text = F.replace(text, F.lit(char))
    return text


def fill_default(value: Column, default: Any) -> Column:
    """Replace null with a constant."""
    return F.coalesce(value, F.lit(default))


def prefer_source(primary: Column, fallback: Column, missing: str = UNKNOWN) -> Column:
    """Use the primary source's value, or the fallback if the primary is null or ``missing``."""
    return F.coalesce(F.when(primary != missing, primary), fallback, F.lit(missing))


def timestamp_to_date(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def null_future_date(date_col: Column, as_of: datetime) -> Column:
    """Replace dates after ``as_of`` with null."""
    return F.when(date_col <= F.lit(as_of.date()), date_col)


def _has_eight_digits(number: Column) -> Column:
    return number.between(10_000_000, 99_999_999)


def parse_int_date(number: Column, strict: bool = False) -> Column:
    """Parse an integer as ``yyyymmdd``, returning null if it is not a valid eight-digit date.

    With ``strict``, an invalid eight-digit date, such as 20230230, fails the job instead.
    The result is the same with or without ANSI mode.
    """
    year = F.call_function("div", number, F.lit(10_000))
    month = F.call_function("div", number, F.lit(100)) % 100
    day = number % 100
    has_valid_day = day.between(1, 28) | day.between(
        29, F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    )
    # Conditions are evaluated in order, so make_date never receives an invalid date and never raises.
    has_valid_month = _has_eight_digits(number) & month.between(1, 12)
    parsed = F.when(
        has_valid_month, F.when(has_valid_day, F.make_date(year, month, day))
    )
    if strict:
        parse_error = F.raise_error(F.format_string("Impossible date %d", number))
        return F.coalesce(parsed, F.when(_has_eight_digits(number), parse_error))
    return parsed


def is_invalid_calendar_date(number: Column) -> Column:
    """Check whether the integer has eight digits but is not a valid calendar date."""
    return _has_eight_digits(number) & parse_int_date(number).isNull()


def expected_amount(quantity: Column, price: Column) -> Column:
    """Compute quantity times absolute price as a 64-bit integer."""
    return quantity.cast("bigint") * F.abs(price.cast("bigint"))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Recalculate the amount from quantity and price. If either is null, keep the amount only if positive."""
    return F.coalesce(expected_amount(quantity, price), F.when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Keep a positive price, otherwise derive it as amount / quantity, truncating toward zero.

    Pass the raw amount, because the repaired amount is itself calculated from the suspect price.
    """
    return F.when(price > 0, price.cast("bigint")).when(
        quantity != 0, F.call_function("div", amount.cast("bigint"), quantity)
    )
