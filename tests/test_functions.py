"""Test cleansing expressions and validation rules on individual values."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cupel.functions import cleanse, rules
from cupel.plans.silver import COUNTRIES, GENDERS, MARITAL_STATUSES
from tests.support import create_dataframe


def assert_maps(spark, data_type: str, transform, cases: dict) -> None:
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", transform(F.col("value"))).collect()) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, settings):
    settings("spark.sql.ansi.enabled", request.param)


def test_trimming_removes_only_spaces(spark):
    assert_maps(
        spark,
        "string",
        cleanse.trim_text,
        {" a b ": "a b", "\ta\u00a0": "\ta\u00a0", "  ": "", None: None},
    )


def test_decode_or_default_returns_default_for_unknown_codes(spark):
    cases = {
        " m ": "Married",
        "S": "Single",
        "Married": "n/a",
        "M\n": "n/a",
        "": "n/a",
        None: "n/a",
    }
    assert_maps(
        spark,
        "string",
        lambda code: cleanse.decode_or_default(code, MARITAL_STATUSES),
        cases,
    )


def test_decode_or_passthrough_leaves_unmapped_values_untrimmed(spark):
    cases = {
        "M": "Male",
        "f ": "Female",
        " ": "n/a",
        None: "n/a",
        " M": " M",
        "Male ": "Male ",
    }
    assert_maps(
        spark,
        "string",
        lambda code: cleanse.decode_or_passthrough(code, GENDERS),
        cases,
    )


def test_standardize_synonyms_trims_unmapped_values(spark):
    cases = {
        "USA": "United States",
        "us": "United States",
        " DE ": "Germany",
        None: "n/a",
        " France ": "France",
    }
    assert_maps(
        spark,
        "string",
        lambda name: cleanse.standardize_synonyms(name, COUNTRIES),
        cases,
    )


def test_codes_are_not_treated_as_regex(spark):
    assert_maps(
        spark,
        "string",
        lambda code: cleanse.decode_or_default(code, {"a.": "dot"}),
        {"a.": "dot", "ab": "n/a"},
    )


def test_composite_keys_split_by_position(spark):
    cases = {
        "AB-CD-P-01": ["AB_CD", "P-01"],
        "AB-CD": ["AB_CD", ""],
        "A": ["A", ""],
        None: [None, None],
    }
    assert_maps(
        spark, "string", lambda key: F.array(*cleanse.split_composite_key(key)), cases
    )


def test_one_leading_prefix_is_stripped(spark):
    cases = {
        "NASAW1": "AW1",
        "nasNAS1": "NAS1",
        "AWNAS": "AWNAS",
        " NAS1": " NAS1",
        "NAS": "",
        None: None,
    }
    assert_maps(spark, "string", lambda text: cleanse.strip_prefix(text, "NAS"), cases)


def test_remove_chars_removes_all_occurrences(spark):
    cases = {"-a-.b-": "ab", "a–b": "a–b", None: None}
    assert_maps(spark, "string", lambda text: cleanse.remove_chars(text, "-."), cases)


def test_only_future_dates_are_set_to_null(spark):
    cases = {
        date(2025, 1, 2): None,
        date(2025, 1, 1): date(2025, 1, 1),
        date(1916, 2, 10): date(1916, 2, 10),
    }
    assert_maps(
        spark,
        "date",
        lambda day: cleanse.null_future_date(day, datetime(2025, 1, 1)),
        cases,
    )


def test_prefer_source_falls_back_only_when_primary_is_missing(spark):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        (None, "Male", "Male"),
        ("n/a", None, "n/a"),
    ]
    actual = create_dataframe(
        spark, "crm string, erp string, gender string", cases
    ).select("crm", "erp", cleanse.prefer_source(F.col("crm"), F.col("erp")))
    assert list(map(tuple, actual.collect())) == cases


def test_parse_int_date_accepts_only_valid_calendar_dates(spark, either_ansi_mode):
    def parse_date_or_none(number: int) -> date | None:
        try:
            return date(number // 10_000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    years = (1900, 2000, 2023, 2024, 9999)
    numbers = [
        year * 10_000 + month * 100 + day
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    cases = {number: parse_date_or_none(number) for number in numbers} | dict.fromkeys(
        [None, 0, 9990101, 202301011, -20230101]
    )
    assert_maps(spark, "int", cleanse.parse_int_date, cases)


def test_strict_parsing_raises_only_on_invalid_eight_digit_dates(spark):
    def parse_strict(number):
        return cleanse.parse_int_date(number, strict=True)

    assert_maps(
        spark,
        "int",
        parse_strict,
        {0: None, 2023011: None, 20240229: date(2024, 2, 29)},
    )
    with pytest.raises(PySparkException, match="Impossible date 20230230"):
        assert_maps(spark, "int", parse_strict, {20230230: None})


def test_amount_and_price_repairs_both_use_raw_values(spark, either_ansi_mode):
    cases = [
        (20, 2, 10, 20, 10),
        (None, 2, 10, 20, 10),
        (25, 2, 10, 20, 10),
        (30, 2, -10, 20, 15),
        (None, 2, -10, 20, None),
        (50, 2, None, 50, 25),
        (50, 2, 0, 0, 25),
        (7, 2, None, 7, 3),
        (-7, 2, None, None, -3),
        (10, 0, None, 10, None),
        (10, None, 5, 10, 5),
        (1, 2**31 - 1, -(2**31), (2**31 - 1) * 2**31, 0),
    ]
    sales_df = create_dataframe(
        spark, "amount int, quantity int, price int", [case[:3] for case in cases]
    )
    raw_columns = [F.col(name) for name in sales_df.columns]
    repaired_df = sales_df.select(
        *raw_columns,
        cleanse.repair_amount(*raw_columns),
        cleanse.repair_price(*raw_columns),
    )
    assert list(map(tuple, repaired_df.collect())) == cases


RULE_CASES = {
    "not_null": ("string", rules.rule_not_null, [None], ["", "a"]),
    "not_blank": ("string", rules.rule_not_blank, [None, "", "  "], ["\t", "a"]),
    "trimmed": (
        "string",
        rules.rule_trimmed,
        [" a", "a ", " "],
        ["a b", "a\t", "", None],
    ),
    "accepted": (
        "string",
        partial(rules.rule_accepted, values=["Male"]),
        [None, " Male", "Male\t"],
        ["MALE", "Male "],
    ),
    "forbidden": (
        "string",
        lambda text: rules.rule_forbidden(text, ["US"]),
        ["us", "US "],
        [" US", "USA", None],
    ),
    "no_pattern": (
        "string",
        lambda text: rules.rule_no_pattern(text, "%-%"),
        ["a-b", "-"],
        ["a_b", None],
    ),
    "bounds": (
        "int",
        lambda number: rules.rule_bounds(number, 0, 9),
        [-1, 10],
        [0, 9, None],
    ),
    "required_bounds": (
        "int",
        lambda number: rules.rule_bounds(number, low=1, allow_null=False),
        [0, None],
        [1],
    ),
    "ordered": (
        "int",
        lambda start: rules.rule_ordered(start, F.lit(5)),
        [6],
        [5, None],
    ),
    "amount": (
        "int",
        lambda amount: rules.rule_amount(amount, F.lit(2), F.lit(-3)),
        [None, 0, 5],
        [6],
    ),
    "amount_without_price": (
        "int",
        lambda amount: rules.rule_amount(amount, F.lit(2), F.lit(None)),
        [None, -1],
        [5],
    ),
}


@pytest.mark.parametrize("name", RULE_CASES)
def test_rules_flag_violations_only(spark, name):
    data_type, rule, invalid_values, valid_values = RULE_CASES[name]
    df = create_dataframe(
        spark,
        f"value {data_type}",
        [(value,) for value in invalid_values + valid_values],
    )
    assert [
        row.value for row in df.filter(rule(F.col("value"))).collect()
    ] == invalid_values
