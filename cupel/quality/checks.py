"""Definitions of the 49 numbered silver layer checks. Declare new checks here."""

from __future__ import annotations

from datetime import date
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cupel.functions import rules
from cupel.functions.cleanse import UNKNOWN, expected_amount
from cupel.operators.joins import count_orphan_keys
from cupel.operators.relational import drop_null_keys
from cupel.operators.versions import find_version_gaps
from cupel.plans.silver import (
    COUNTRIES,
    MIN_BIRTH_DATE,
    MIN_SALE_DATE,
    GENDERS,
    MARITAL_STATUSES,
    PRODUCT_LINES,
    SALES_DATE_COLUMNS,
)
from cupel.quality.kinds import (
    ADVISORY,
    Check,
    CustomCheck,
    ForeignKeyCheck,
    RuleCheck,
    UniqueCheck,
    DistinctValuesCheck,
    ViolationPredicate,
    FullTableCheck,
)
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)

SALES_KEYS = ("sls_ord_num", "sls_prd_key", "sls_cust_id")

Kind = TypeVar("Kind", bound=Check)


def _require_not_null(*columns: str) -> ViolationPredicate:
    return lambda today: rules.rule_not_null(*map(col, columns))


def _require_not_blank(*columns: str) -> ViolationPredicate:
    return lambda today: rules.rule_not_blank(*map(col, columns))


def _require_trimmed(column: str) -> ViolationPredicate:
    return lambda today: rules.rule_trimmed(col(column))


def _require_accepted_values(column: str, labels: dict[str, str]) -> ViolationPredicate:
    return lambda today: rules.rule_accepted(col(column), [*labels.values(), UNKNOWN])


def _require_at_least(column: str, min_value: int) -> ViolationPredicate:
    return lambda today: rules.rule_bounds(col(column), low=min_value, allow_null=False)


def _require_not_after(start_column: str, *end_columns: str) -> ViolationPredicate:
    return lambda today: rules.any_of(
        rules.rule_ordered(col(start_column), col(name)) for name in end_columns
    )


def _sales_date_out_of_range(today: date) -> Column:
    return rules.any_of(
        rules.rule_bounds(col(name), MIN_SALE_DATE, today)
        for name in SALES_DATE_COLUMNS
    )


def _amount_is_invalid(today: date) -> Column:
    return rules.rule_amount(col("sls_sales"), col("sls_quantity"), col("sls_price"))


def _amount_finding_columns() -> list[Column | str]:
    expected_sales = expected_amount(col("sls_quantity"), col("sls_price")).alias(
        "expected_sales"
    )
    return ["sls_ord_num", "sls_sales", "sls_quantity", "sls_price", expected_sales]


def _find_product_version_gaps(layer: Layer) -> DataFrame:
    tiebreakers = ["prd_id", "cat_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    gaps_df = find_version_gaps(
        layer[PRODUCTS], ["prd_key"], "prd_start_dt", "prd_end_dt", tiebreakers
    )
    return gaps_df.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "next_start_dt"
    )


def find_missing_categories(layer: Layer) -> DataFrame:
    """Return ids missing from the category table, with the ``row_count`` of product versions referencing each."""
    return count_orphan_keys(
        drop_null_keys(layer[PRODUCTS], ["cat_id"]), "cat_id", layer[CATEGORIES], "id"
    )


_CHECK_DEFINITIONS = (
    UniqueCheck("1.1", "customer_id_unique", CUSTOMERS, ("cst_id",)),
    RuleCheck("1.2", "customer_id_present", CUSTOMERS, _require_not_null("cst_id")),
    RuleCheck(
        "1.3",
        "first_name_trimmed",
        CUSTOMERS,
        _require_trimmed("cst_firstname"),
        shows=lambda: ["cst_id", "cst_firstname"],
    ),
    RuleCheck(
        "1.4",
        "last_name_trimmed",
        CUSTOMERS,
        _require_trimmed("cst_lastname"),
        shows=lambda: ["cst_id", "cst_lastname"],
    ),
    DistinctValuesCheck("1.5", "marital_values", CUSTOMERS, "cst_marital_status"),
    RuleCheck(
        "1.6",
        "marital_accepted",
        CUSTOMERS,
        _require_accepted_values("cst_marital_status", MARITAL_STATUSES),
    ),
    DistinctValuesCheck("1.7", "gender_values", CUSTOMERS, "cst_gndr"),
    RuleCheck(
        "1.8",
        "gender_accepted",
        CUSTOMERS,
        _require_accepted_values("cst_gndr", GENDERS),
    ),
    UniqueCheck(
        "1.9",
        "customer_number_unique",
        CUSTOMERS,
        ("cst_key",),
        skip_null=True,
        expectation=ADVISORY,
    ),
    FullTableCheck("1.10", "customer_review", CUSTOMERS),
    UniqueCheck("2.1", "product_id_unique", PRODUCTS, ("prd_id",)),
    RuleCheck("2.2", "product_id_present", PRODUCTS, _require_not_null("prd_id")),
    RuleCheck("2.3", "product_cost", PRODUCTS, _require_at_least("prd_cost", 0)),
    DistinctValuesCheck("2.4", "product_line_values", PRODUCTS, "prd_line"),
    RuleCheck(
        "2.5",
        "product_line_accepted",
        PRODUCTS,
        _require_accepted_values("prd_line", PRODUCT_LINES),
    ),
    RuleCheck(
        "2.6",
        "product_date_order",
        PRODUCTS,
        _require_not_after("prd_start_dt", "prd_end_dt"),
    ),
    RuleCheck(
        "2.7",
        "product_start_present",
        PRODUCTS,
        _require_not_null("prd_start_dt"),
        expectation=ADVISORY,
    ),
    UniqueCheck(
        "2.8",
        "product_version_unique",
        PRODUCTS,
        ("prd_key", "prd_start_dt"),
        expectation=ADVISORY,
    ),
    CustomCheck("2.9", "product_continuity", PRODUCTS, _find_product_version_gaps),
    FullTableCheck("2.10", "product_review", PRODUCTS),
    ForeignKeyCheck(
        "3.1", "sales_product_exists", SALES, "sls_prd_key", PRODUCTS, "prd_key"
    ),
    ForeignKeyCheck(
        "3.2", "sales_customer_exists", SALES, "sls_cust_id", CUSTOMERS, "cst_id"
    ),
    RuleCheck("3.3", "sales_keys_present", SALES, _require_not_null(*SALES_KEYS)),
    RuleCheck("3.4", "sales_date_range", SALES, _sales_date_out_of_range),
    RuleCheck(
        "3.5",
        "sales_date_order",
        SALES,
        _require_not_after("sls_order_dt", "sls_ship_dt", "sls_due_dt"),
    ),
    RuleCheck(
        "3.6", "sales_amount", SALES, _amount_is_invalid, shows=_amount_finding_columns
    ),
    RuleCheck("3.7", "sales_quantity", SALES, _require_at_least("sls_quantity", 1)),
    RuleCheck("3.8", "sales_price", SALES, _require_at_least("sls_price", 1)),
    UniqueCheck("3.9", "sales_line_unique", SALES, SALES_KEYS, expectation=ADVISORY),
    FullTableCheck("3.10", "sales_review", SALES),
    ForeignKeyCheck(
        "4.1", "demographics_customer_exists", DEMOGRAPHICS, "cid", CUSTOMERS, "cst_key"
    ),
    UniqueCheck("4.2", "demographics_id_unique", DEMOGRAPHICS, ("cid",)),
    RuleCheck(
        "4.3",
        "birthdate_not_future",
        DEMOGRAPHICS,
        lambda today: rules.rule_bounds(col("bdate"), high=today),
    ),
    RuleCheck(
        "4.4",
        "birthdate_plausible",
        DEMOGRAPHICS,
        lambda today: rules.rule_bounds(col("bdate"), low=MIN_BIRTH_DATE),
        expectation=ADVISORY,
    ),
    DistinctValuesCheck("4.5", "erp_gender_values", DEMOGRAPHICS, "gen"),
    RuleCheck(
        "4.6",
        "erp_gender_accepted",
        DEMOGRAPHICS,
        _require_accepted_values("gen", GENDERS),
    ),
    FullTableCheck("4.7", "demographics_review", DEMOGRAPHICS),
    ForeignKeyCheck(
        "5.1", "location_customer_exists", LOCATIONS, "cid", CUSTOMERS, "cst_key"
    ),
    UniqueCheck("5.2", "location_id_unique", LOCATIONS, ("cid",)),
    RuleCheck(
        "5.3",
        "location_id_format",
        LOCATIONS,
        lambda today: rules.rule_no_pattern(col("cid"), "%-%"),
    ),
    DistinctValuesCheck("5.4", "country_values", LOCATIONS, "cntry"),
    RuleCheck("5.5", "country_present", LOCATIONS, _require_not_blank("cntry")),
    RuleCheck(
        "5.6",
        "country_no_codes",
        LOCATIONS,
        lambda today: rules.rule_forbidden(col("cntry"), COUNTRIES),
    ),
    FullTableCheck("5.7", "location_review", LOCATIONS),
    UniqueCheck("6.1", "category_id_unique", CATEGORIES, ("id",)),
    RuleCheck("6.2", "category_id_present", CATEGORIES, _require_not_null("id")),
    CustomCheck(
        "6.3",
        "product_category_exists",
        CATEGORIES,
        lambda layer: find_missing_categories(layer).select("cat_id"),
    ),
    RuleCheck(
        "6.4",
        "category_names_present",
        CATEGORIES,
        _require_not_blank("cat", "subcat"),
        expectation=ADVISORY,
    ),
    FullTableCheck("6.5", "category_review", CATEGORIES),
)

CHECKS: dict[str, Check] = {check.id: check for check in _CHECK_DEFINITIONS}


def get_checks(check_type: type[Kind], feed: Feed | None = None) -> list[Kind]:
    """Return the checks of the given type in declaration order, optionally filtered by feed."""
    return [
        check
        for check in _CHECK_DEFINITIONS
        if isinstance(check, check_type) and feed in (None, check.feed)
    ]
