"""Previews of individual load steps, each run in isolation on its full input table.

Use them to inspect a step's effect on the data when reviewing a rule or a source change.
Column-level previews return each distinct input with its output and a ``row_count``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions import cleanse
from cupel.operators import joins, ordering, relational, versions
from cupel.plans import audit, gold, silver
from cupel.plans.queries import silver_layer
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from cupel.sources import catalog, feeds
from cupel.sources.archive import list_delivery_dates, restore_deliveries
from cupel.sources.extracts import AS_OF, read_extracts, read_line_archive
from cupel.sources.scratch import new_scratch_path
from cupel.sources.warehouse import Warehouse

_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def preview_transform(df: DataFrame, *inputs: str, **outputs: Column) -> DataFrame:
    """Return each distinct combination of input values with its transformed outputs and ``row_count``."""
    counts_df = df.groupBy(*inputs).agg(F.count("*").alias("row_count"))
    return counts_df.select(
        *inputs, *(expr.alias(name) for name, expr in outputs.items()), "row_count"
    )


def _read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_extracts(spark, data_dir)[feed]


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed customer lines from all archived deliveries using the declared schema."""
    archive = read_line_archive(spark, data_dir).filter(F.col("feed") == CUSTOMERS.name)
    deliveries = restore_deliveries(
        archive, list_delivery_dates(archive), new_scratch_path(spark)
    ).values()
    paths = [path for delivery in deliveries for path in delivery.paths[CUSTOMERS]]
    return feeds.read_feed(spark, paths, CUSTOMERS.bronze, strict=False)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the bronze customers table twice and return its contents."""
    warehouse = Warehouse.temporary(spark)
    for _ in range(2):
        warehouse.full_refresh(CUSTOMERS.bronze, _read_raw(spark, data_dir, CUSTOMERS))
    return warehouse.read(CUSTOMERS.bronze)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six extracts into bronze tables and return the audit records."""
    warehouse = Warehouse.temporary(spark)
    steps = [
        audit.LoadStep.writing(
            warehouse, feed.bronze, partial(_read_raw, spark, data_dir, feed)
        )
        for feed in FEEDS
    ]
    audit_df = audit.run_audited_load(warehouse, "bronze", data_dir, steps)
    return audit_df.select("layer", "table_name", "status", "rows_written")


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned locations as the SQL view ``cleaned_locations`` and return its contents."""
    return catalog.publish_view(
        silver_layer(spark, data_dir)[LOCATIONS], "cleaned_locations"
    )


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to raw locations."""
    return relational.add_load_timestamp(
        _read_raw(spark, data_dir, LOCATIONS), AS_OF, LOAD_TIMESTAMP_COLUMN
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw order line columns to their business names."""
    return relational.select_and_rename(
        _read_raw(spark, data_dir, SALES), gold.SALES_RENAMES
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw customer records with a null id."""
    return relational.drop_null_keys(_read_raw(spark, data_dir, CUSTOMERS), ["cst_id"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids, including null, in the raw records."""
    return relational.find_duplicate_keys(
        _read_raw(spark, data_dir, CUSTOMERS), ["cst_id"]
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw country values from the ERP."""
    return relational.get_distinct_values(
        _read_raw(spark, data_dir, LOCATIONS), "cntry"
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview trimming customer first names."""
    trimmed = cleanse.trim_text(F.col("cst_firstname"))
    return preview_transform(
        _read_raw(spark, data_dir, CUSTOMERS), "cst_firstname", cleaned=trimmed
    )


def decode_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview decoding marital status codes, with a default for unmapped values."""
    label = cleanse.decode_or_default(
        F.col("cst_marital_status"), silver.MARITAL_STATUSES
    )
    return preview_transform(
        _read_raw(spark, data_dir, CUSTOMERS), "cst_marital_status", cleaned=label
    )


def decode_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview decoding ERP gender codes, passing unmapped values through."""
    label = cleanse.decode_or_passthrough(F.col("gen"), silver.GENDERS)
    return preview_transform(
        _read_raw(spark, data_dir, DEMOGRAPHICS), "gen", cleaned=label
    )


def standardize_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview standardizing country names."""
    country = cleanse.standardize_synonyms(F.col("cntry"), silver.COUNTRIES)
    return preview_transform(
        _read_raw(spark, data_dir, LOCATIONS), "cntry", cleaned=country
    )


def split_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview splitting raw product keys into category id and product number."""
    category_id, product_number = cleanse.split_composite_key(F.col("prd_key"))
    return preview_transform(
        _read_raw(spark, data_dir, PRODUCTS),
        "prd_key",
        cat_id=category_id,
        product_number=product_number,
    )


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview filling null product costs with 0."""
    cost = cleanse.fill_default(F.col("prd_cost"), 0)
    return preview_transform(
        _read_raw(spark, data_dir, PRODUCTS), "prd_cost", cleaned=cost
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview converting product version start timestamps to dates."""
    start_date = cleanse.timestamp_to_date(F.col("prd_start_dt"))
    return preview_transform(
        _read_raw(spark, data_dir, PRODUCTS), "prd_start_dt", cleaned=start_date
    )


def parse_int_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview parsing integer order dates. Invalid values become null."""
    order_date = cleanse.parse_int_date(F.col("sls_order_dt"))
    return preview_transform(
        _read_raw(spark, data_dir, SALES), "sls_order_dt", cleaned=order_date
    )


def repair_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the repaired amount for each combination of raw amount, quantity and price."""
    amount = cleanse.repair_amount(*map(F.col, _MEASURES))
    return preview_transform(
        _read_raw(spark, data_dir, SALES), *_MEASURES, cleaned=amount
    )


def repair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the repaired price for each combination of raw amount, quantity and price."""
    price = cleanse.repair_price(*map(F.col, _MEASURES))
    return preview_transform(
        _read_raw(spark, data_dir, SALES), *_MEASURES, cleaned=price
    )


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview stripping the ERP prefix from demographic ids."""
    key = cleanse.strip_prefix(F.col("cid"), silver.ERP_ID_PREFIX)
    return preview_transform(
        _read_raw(spark, data_dir, DEMOGRAPHICS), "cid", cleaned=key
    )


def remove_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview removing hyphens from location ids."""
    return preview_transform(
        _read_raw(spark, data_dir, LOCATIONS),
        "cid",
        cleaned=cleanse.remove_chars(F.col("cid"), "-"),
    )


def null_future_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview replacing future birth dates with null."""
    birthdate = cleanse.null_future_date(F.col("bdate"), AS_OF)
    return preview_transform(
        _read_raw(spark, data_dir, DEMOGRAPHICS), "bdate", cleaned=birthdate
    )


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the resolved gender for each combination of cleaned CRM and ERP gender."""
    silver_tables = silver_layer(spark, data_dir)
    joined_df = joins.join_lookups(
        silver_tables[CUSTOMERS],
        [(silver_tables[DEMOGRAPHICS].withColumnRenamed("cid", "cst_key"), "cst_key")],
    )
    return preview_transform(
        joined_df,
        "cst_gndr",
        "gen",
        gender=cleanse.prefer_source(F.col("cst_gndr"), F.col("gen")),
    )


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer id."""
    return versions.get_latest_records(
        drop_null_keys(spark, data_dir), ["cst_id"], "cst_create_date"
    )


def close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions with the derived ``valid_until`` alongside the source end date."""
    return silver.close_product_versions(_read_raw(spark, data_dir, PRODUCTS))


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions of the cleaned products."""
    return versions.current_versions(
        silver_layer(spark, data_dir)[PRODUCTS], "prd_end_dt"
    )


def version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps and overlaps that product histories would have if the source end dates were used."""
    date_columns = (
        cleanse.timestamp_to_date(F.col(name)).alias(name)
        for name in ("prd_start_dt", "prd_end_dt")
    )
    source_versions = _read_raw(spark, data_dir, PRODUCTS).select(
        "prd_id", "prd_key", *date_columns
    )
    return versions.find_version_gaps(
        source_versions,
        ["prd_key"],
        "prd_start_dt",
        "prd_end_dt",
        ["prd_id", "prd_end_dt"],
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to cleaned customers in id order, as if there were no duplicate ERP records."""
    return ordering.add_surrogate_key(
        silver_layer(spark, data_dir)[CUSTOMERS], ["cst_id"], "customer_key"
    )


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all product versions, current and historical, to their categories."""
    silver_tables = silver_layer(spark, data_dir)
    return joins.join_lookups(
        silver_tables[PRODUCTS],
        [(silver_tables[CATEGORIES].withColumnRenamed("id", "cat_id"), "cat_id")],
    )


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the customer id in raw order lines with the customer dimension's surrogate key."""
    customers = gold.dim_customers(silver_layer(spark, data_dir))
    return joins.resolve_surrogate_keys(
        project_rename(spark, data_dir), [(customers, "customer_id", "customer_key")]
    )


def orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ERP demographic records that have no matching customer before their ids are cleaned."""
    return joins.find_orphans(
        _read_raw(spark, data_dir, DEMOGRAPHICS),
        "cid",
        _read_raw(spark, data_dir, CUSTOMERS),
        "cst_key",
    )
