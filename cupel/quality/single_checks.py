"""Entry points for running each numbered data quality check on a directory of extracts.

Eleven checks test conditions that cleaning enforces, so silver passes them by construction. Those
also run on the raw table to show what cleaning corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.queries import both_layers, silver_layer
from cupel.quality.checks import CHECKS
from cupel.quality.listings import compare_layers
from cupel.sources.extracts import AS_OF


def _run_on_silver(check_id: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return CHECKS[check_id].findings(silver_layer(spark, data_dir), AS_OF)


def _run_on_both_layers(check_id: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_layers(
        lambda layer: CHECKS[check_id].findings(layer, AS_OF),
        *both_layers(spark, data_dir),
    )


def dq_customer_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer IDs, before and after cleaning."""
    return _run_on_both_layers("1.1", spark, data_dir)


def dq_customer_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with a missing ID, before and after cleaning."""
    return _run_on_both_layers("1.2", spark, data_dir)


def dq_first_name_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first names with leading or trailing spaces, before and after cleaning."""
    return _run_on_both_layers("1.3", spark, data_dir)


def dq_last_name_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last names with leading or trailing spaces, before and after cleaning."""
    return _run_on_both_layers("1.4", spark, data_dir)


def dq_marital_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct marital statuses."""
    return _run_on_silver("1.5", spark, data_dir)


def dq_marital_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marital statuses outside the accepted values, before and after cleaning."""
    return _run_on_both_layers("1.6", spark, data_dir)


def dq_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct CRM genders."""
    return _run_on_silver("1.7", spark, data_dir)


def dq_gender_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM genders outside the accepted values, before and after cleaning."""
    return _run_on_both_layers("1.8", spark, data_dir)


def dq_customer_number_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business keys shared by multiple customers."""
    return _run_on_silver("1.9", spark, data_dir)


def dq_customer_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned customers."""
    return _run_on_silver("1.10", spark, data_dir)


def dq_product_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product version IDs."""
    return _run_on_silver("2.1", spark, data_dir)


def dq_product_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with a missing ID."""
    return _run_on_silver("2.2", spark, data_dir)


def dq_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with a missing or negative cost."""
    return _run_on_silver("2.3", spark, data_dir)


def dq_product_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product lines."""
    return _run_on_silver("2.4", spark, data_dir)


def dq_product_line_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product lines outside the accepted values, before and after cleaning."""
    return _run_on_both_layers("2.5", spark, data_dir)


def dq_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose end date precedes their start date."""
    return _run_on_silver("2.6", spark, data_dir)


def dq_product_start_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with a missing start date."""
    return _run_on_silver("2.7", spark, data_dir)


def dq_product_version_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with multiple versions that share a start date."""
    return _run_on_silver("2.8", spark, data_dir)


def dq_product_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and overlaps: versions that do not end the day before the next one starts."""
    return _run_on_silver("2.9", spark, data_dir)


def dq_product_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned product versions."""
    return _run_on_silver("2.10", spark, data_dir)


def dq_sales_product_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with no matching product in the product master."""
    return _run_on_silver("3.1", spark, data_dir)


def dq_sales_customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with no matching CRM customer."""
    return _run_on_silver("3.2", spark, data_dir)


def dq_sales_keys_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a missing order number, product key or customer ID."""
    return _run_on_silver("3.3", spark, data_dir)


def dq_sales_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a date before 1900 or in the future."""
    return _run_on_silver("3.4", spark, data_dir)


def dq_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose ship date or due date precedes the order date."""
    return _run_on_silver("3.5", spark, data_dir)


def dq_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose amount is still invalid after cleaning, with the expected amount."""
    return _run_on_silver("3.6", spark, data_dir)


def dq_sales_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines without a positive quantity."""
    return _run_on_silver("3.7", spark, data_dir)


def dq_sales_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines without a positive price."""
    return _run_on_silver("3.8", spark, data_dir)


def dq_sales_line_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible duplicate lines that share the same order, product and customer."""
    return _run_on_silver("3.9", spark, data_dir)


def dq_sales_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned order lines."""
    return _run_on_silver("3.10", spark, data_dir)


def dq_demographics_customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP demographic records with no matching CRM customer."""
    return _run_on_silver("4.1", spark, data_dir)


def dq_demographics_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with multiple demographic records."""
    return _run_on_silver("4.2", spark, data_dir)


def dq_birthdate_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth dates in the future, before and after cleaning."""
    return _run_on_both_layers("4.3", spark, data_dir)


def dq_birthdate_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return implausibly early birth dates."""
    return _run_on_silver("4.4", spark, data_dir)


def dq_erp_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ERP genders."""
    return _run_on_silver("4.5", spark, data_dir)


def dq_erp_gender_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP genders outside the accepted values."""
    return _run_on_silver("4.6", spark, data_dir)


def dq_demographics_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned demographic records."""
    return _run_on_silver("4.7", spark, data_dir)


def dq_location_customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP locations with no matching CRM customer."""
    return _run_on_silver("5.1", spark, data_dir)


def dq_location_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with multiple location records."""
    return _run_on_silver("5.2", spark, data_dir)


def dq_location_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location IDs that contain a hyphen, before and after cleaning."""
    return _run_on_both_layers("5.3", spark, data_dir)


def dq_country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries."""
    return _run_on_silver("5.4", spark, data_dir)


def dq_country_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with a blank country, before and after cleaning."""
    return _run_on_both_layers("5.5", spark, data_dir)


def dq_country_no_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries stored as a code instead of a name, before and after cleaning."""
    return _run_on_both_layers("5.6", spark, data_dir)


def dq_location_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned locations."""
    return _run_on_silver("5.7", spark, data_dir)


def dq_category_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate category IDs."""
    return _run_on_silver("6.1", spark, data_dir)


def dq_category_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with a missing ID."""
    return _run_on_silver("6.2", spark, data_dir)


def dq_product_category_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category IDs referenced by products but missing from the category table."""
    return _run_on_silver("6.3", spark, data_dir)


def dq_category_names_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with a blank category or subcategory name."""
    return _run_on_silver("6.4", spark, data_dir)


def dq_category_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categories."""
    return _run_on_silver("6.5", spark, data_dir)
