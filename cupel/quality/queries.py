"""Entry points for running data quality jobs on a directory of extracts."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.sampling import stratified_sample
from cupel.plans import gold, publish
from cupel.plans.bronze import load_bronze, read_bronze
from cupel.plans.queries import both_layers, silver_layer
from cupel.plans.silver import clean_sales, load_silver
from cupel.quality import (
    gate,
    history,
    listings,
    profiling,
    reconciliation,
    star_checks,
    suite,
    summary,
)
from cupel.quality.checks import CHECKS, get_checks
from cupel.quality.kinds import RuleCheck, find_violations
from cupel.schemas import (
    CATEGORIES,
    DEMOGRAPHICS,
    FEEDS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.sources.archive import ArchivedDelivery, list_delivery_dates
from cupel.sources.extracts import AS_OF, read_extracts, read_line_archive
from cupel.sources.warehouse import Warehouse

REVIEW_SAMPLE_SIZE = 200


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 49 checks on silver, store their findings and return the outcome of each."""
    return suite.run_checks(
        Warehouse.temporary(spark), silver_layer(spark, data_dir), AS_OF
    )


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and check each archived delivery as of the next day, and count added and removed findings per check."""
    archive = read_line_archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for delivery_date in list_delivery_dates(archive):
        as_of = datetime.combine(delivery_date + timedelta(days=1), time.min)
        load_bronze(warehouse, ArchivedDelivery(archive, delivery_date), strict=False)
        load_silver(warehouse, read_bronze(warehouse), as_of, label=str(delivery_date))
        suite.run_checks(warehouse, None, as_of, keep=True)
    return history.diff_findings(warehouse).select(
        F.date_sub(F.to_date(LOAD_TIMESTAMP_COLUMN), 1).alias("delivery_date"), "*"
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the issues in silver for each of the eleven critical rules."""
    return summary.build_quality_summary(silver_layer(spark, data_dir), AS_OF)


def row_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each silver table."""
    return summary.summarize_row_counts(silver_layer(spark, data_dir))


def dq_customer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer records with a null id, untrimmed names or invalid codes, before and after cleaning."""
    return listings.list_customer_rule_violations(*both_layers(spark, data_dir), AS_OF)


def dq_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions that violate a rule, before and after cleaning.

    Covers null ids or start dates, invalid costs or product lines, and reversed date ranges.
    """
    violations_df = listings.list_rule_violations(
        PRODUCTS, *both_layers(spark, data_dir), AS_OF
    )
    return violations_df.drop(*history.UNCHECKED_PRODUCT_COLUMNS)


def dq_demographics_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demographics with a future or implausible birth date or an invalid gender, before and after cleaning."""
    return listings.list_rule_violations(
        DEMOGRAPHICS, *both_layers(spark, data_dir), AS_OF
    )


def dq_location_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with a hyphenated id, a blank country or a country code, before and after cleaning."""
    return listings.list_rule_violations(
        LOCATIONS, *both_layers(spark, data_dir), AS_OF
    )


def dq_sales_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned order lines with null keys, out-of-range or out-of-order dates, or an invalid quantity or price."""
    checks = [CHECKS[check_id] for check_id in ("3.3", "3.4", "3.5", "3.7", "3.8")]
    return find_violations(silver_layer(spark, data_dir), checks, AS_OF)


def dq_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories with a null id or a blank name."""
    return find_violations(
        silver_layer(spark, data_dir), get_checks(RuleCheck, CATEGORIES), AS_OF
    )


def dq_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the five standardized columns, numbered in ascending order per column."""
    return listings.list_distinct_values(silver_layer(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and business keys in the five silver master tables."""
    return listings.list_duplicate_keys(silver_layer(spark, data_dir), AS_OF)


def dq_erp_customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ERP demographics and location records with no matching CRM customer."""
    return listings.list_erp_orphans(silver_layer(spark, data_dir), AS_OF)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned order lines and return the quarantined rows with their failed checks."""
    warehouse = Warehouse.temporary(spark)
    gate.validate_and_quarantine_sales(warehouse, silver_layer(spark, data_dir), AS_OF)
    return warehouse.read(gate.QUARANTINED_SALES)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly sales row counts and amounts across bronze, silver and gold."""
    bronze, silver = both_layers(spark, data_dir)
    star_schema = gold.build_star(silver, numbered=False)
    return reconciliation.reconcile_layers(
        bronze[SALES], star_schema.customers, star_schema.products
    )


def gold_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and check its keys for uniqueness, gaps and referential integrity."""
    warehouse = Warehouse.temporary(spark)
    publish.publish_gold(warehouse, silver_layer(spark, data_dir))
    return star_checks.check_gold_integrity(publish.read_gold(warehouse))


def product_number_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mistyped product numbers on order lines and suggest the most likely known number for each."""
    silver = silver_layer(spark, data_dir)
    return star_checks.suggest_product_number_repairs(
        gold.build_order_lines(silver[SALES]), silver[PRODUCTS]
    )


def cleansing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that cleaning fills in, sets to null or changes."""
    return reconciliation.measure_cleaning_impact(read_extracts(spark, data_dir), AS_OF)


def fact_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with multiple dimension rows and measure the resulting sales join fan-out."""
    silver = silver_layer(spark, data_dir)
    order_lines_df = gold.build_order_lines(silver[SALES])
    return reconciliation.measure_fact_fanout(
        gold.customer_rows(silver), gold.product_rows(silver), order_lines_df
    )


def gender_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose gender differs between the CRM and the ERP."""
    return reconciliation.find_gender_conflicts(silver_layer(spark, data_dir))


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records inserted, updated or deleted between the two latest deliveries."""
    return reconciliation.diff_latest_deliveries(read_line_archive(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, blanks, padding and length for every column of the six raw tables."""
    bronze = read_extracts(spark, data_dir)
    return profiling.profile_columns({feed.name: bronze[feed] for feed in FEEDS})


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and order numbers on about 1% or more of order lines, such as catch-all accounts."""
    sales_df = read_extracts(spark, data_dir)[SALES]
    return profiling.find_heavy_hitters(
        sales_df, ["sls_cust_id", "sls_prd_key", "sls_ord_num"]
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced over three times or under a third of their product's median price."""
    return profiling.find_price_outliers(silver_layer(spark, data_dir)[SALES])


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, reproducible random sample of cleaned order lines, stratified by year, for manual review."""
    raw_df = read_extracts(spark, data_dir)[SALES]
    indexed_df = raw_df.withColumn(
        "place", F.struct("_metadata.file_name", "_metadata.row_index")
    )
    sales_df = (
        clean_sales(indexed_df)
        .result("place")
        .withColumn("order_year", F.year("sls_order_dt"))
    )
    return stratified_sample(sales_df, "order_year", "place", REVIEW_SAMPLE_SIZE)
