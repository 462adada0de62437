"""Apply each type of row-level rule to a raw extract to find violations to report to the source systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions import rules
from cupel.plans.silver import COUNTRIES, PRODUCT_LINES
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES, Feed
from cupel.sources.extracts import read_extracts


def _find_source_violations(
    spark: SparkSession, data_dir: str, feed: Feed, violation: Column
) -> DataFrame:
    return read_extracts(spark, data_dir)[feed].filter(violation)


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with a null ID or business key."""
    return _find_source_violations(
        spark, data_dir, CUSTOMERS, rules.rule_not_null(col("cst_id"), col("cst_key"))
    )


def rule_not_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with a blank first or last name."""
    return _find_source_violations(
        spark,
        data_dir,
        CUSTOMERS,
        rules.rule_not_blank(col("cst_firstname"), col("cst_lastname")),
    )


def rule_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose product number has leading or trailing spaces and so matches no product."""
    return _find_source_violations(
        spark, data_dir, SALES, rules.rule_trimmed(col("sls_prd_key"))
    )


def rule_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose product line is not an accepted code."""
    return _find_source_violations(
        spark, data_dir, PRODUCTS, rules.rule_accepted(col("prd_line"), PRODUCT_LINES)
    )


def rule_forbidden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with a country code instead of a country name."""
    return _find_source_violations(
        spark, data_dir, LOCATIONS, rules.rule_forbidden(col("cntry"), COUNTRIES)
    )


def rule_no_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographic records whose ID contains a space, which cleaning does not remove."""
    return _find_source_violations(
        spark, data_dir, DEMOGRAPHICS, rules.rule_no_pattern(col("cid"), "% %")
    )


def rule_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a null or non-positive price."""
    return _find_source_violations(
        spark,
        data_dir,
        SALES,
        rules.rule_bounds(col("sls_price"), low=1, allow_null=False),
    )


def rule_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose end date precedes their start date."""
    return _find_source_violations(
        spark,
        data_dir,
        PRODUCTS,
        rules.rule_ordered(col("prd_start_dt"), col("prd_end_dt")),
    )


def rule_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose sales amount needs to be corrected."""
    violation = rules.rule_amount(
        col("sls_sales"), col("sls_quantity"), col("sls_price")
    )
    return _find_source_violations(spark, data_dir, SALES, violation)
