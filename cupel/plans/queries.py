"""Entry points that run the layer jobs on a directory of extracts. Tables are written to a temporary warehouse."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null
from cupel.operators.relational import union_all
from cupel.plans import bronze, gold, load_log, publish, refresh, silver
from cupel.plans.audit import LOAD_AUDIT
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
    Table,
)
from cupel.sources.archive import (
    ArchivedDelivery,
    Delivery,
    list_delivery_dates,
    restore_deliveries,
)
from cupel.sources.extracts import AS_OF, read_extracts, read_line_archive
from cupel.sources.scratch import new_scratch_path
from cupel.sources.warehouse import Warehouse


def silver_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Return the cleaned extracts, computed on the fly."""
    return silver.derive_silver(read_extracts(spark, data_dir), AS_OF)


def both_layers(spark: SparkSession, data_dir: str) -> tuple[Layer, Layer]:
    """Return the raw and cleaned extracts."""
    return read_extracts(spark, data_dir), silver_layer(spark, data_dir)


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order lines with business column names."""
    return gold.build_order_lines(silver_layer(spark, data_dir)[SALES])


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the latest archived delivery and read back the published star schema."""
    archive = read_line_archive(spark, data_dir)
    deliveries = restore_deliveries(
        archive, list_delivery_dates(archive)[-1:], new_scratch_path(spark)
    )
    delivery = next(
        iter(deliveries.values()), Delivery("empty", dict.fromkeys(FEEDS, ()))
    )
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_warehouse(warehouse, delivery, AS_OF)
    return publish.read_gold(warehouse).facts(
        *gold.FACT_COLUMNS,
        "customer_id",
        "last_name",
        "country",
        "gender",
        "birthdate",
        "product_number",
        "category",
    )


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archived delivery into the same bronze tables in strict mode and report status and row counts."""
    archive = read_line_archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    snapshots = []
    for delivery in restore_deliveries(
        archive, list_delivery_dates(archive), new_scratch_path(spark)
    ).values():
        # Malformed feeds are recorded in the audit log. Other errors are unrelated to the delivery and propagate.
        with suppress(bronze.MalformedFeedError):
            bronze.load_bronze(warehouse, delivery)
        snapshots += [
            _read_run_labels(warehouse, feed.bronze, batch=delivery.label)
            for feed in FEEDS
        ]
    return _audit_with_row_counts(warehouse, snapshots, "batch").select(
        F.col("batch").cast("date").alias("delivery_date"),
        F.substring_index("table_name", ".", -1).alias("table_name"),
        "status",
        "rows_written",
        "rows_in_table",
    )


def publish_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every archived delivery into bronze and silver, and report each load from the published logs."""
    archive = read_line_archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.create(LOAD_AUDIT, bronze.QUARANTINED_LINES)
    for delivery_date in list_delivery_dates(archive):
        bronze.load_bronze(
            warehouse, ArchivedDelivery(archive, delivery_date), strict=False
        )
        silver.load_silver(
            warehouse, bronze.read_bronze(warehouse), AS_OF, label=str(delivery_date)
        )
    volumes = load_log.get_load_volumes(spark, warehouse.catalog.prefix)
    return volumes.select(
        F.substring_index("batch", " ", 1).cast("date").alias("delivery_date"),
        *volumes.columns[1:],
    )


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every archived line and return the malformed ones with their location and rejection reason."""
    return bronze.load_archive(
        Warehouse.temporary(spark), read_line_archive(spark, data_dir)
    )


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze sales from each archived delivery in order, so that only the latest remains."""
    archive = read_line_archive(spark, data_dir).filter(F.col("feed") == SALES.name)
    warehouse = Warehouse.temporary(spark)
    for delivery in restore_deliveries(
        archive, list_delivery_dates(archive), new_scratch_path(spark)
    ).values():
        bronze.load_bronze(warehouse, delivery, strict=False, feeds=[SALES])
    return warehouse.read(SALES.bronze)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six silver tables and report the rows read and written for each."""
    audit_df = silver.load_silver(
        Warehouse.temporary(spark), read_extracts(spark, data_dir), AS_OF
    )
    return audit_df.select("step", "table_name", "status", "rows_read", "rows_written")


def load_silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver in strict mode, resume from any failed step in non-strict mode, and report both attempts."""
    extracts = read_extracts(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with suppress(silver.ImpossibleDateError):
        silver.load_silver(warehouse, extracts, AS_OF, strict=True)
    snapshots = [_read_run_labels(warehouse, feed.silver, attempt=1) for feed in FEEDS]
    silver.load_silver(warehouse.reopened(), extracts, resume=True)
    snapshots += [_read_run_labels(warehouse, feed.silver, attempt=2) for feed in FEEDS]
    return _audit_with_row_counts(warehouse, snapshots, "attempt").drop("rows_written")


def _read_run_labels(
    warehouse: Warehouse, table: Table, **run_labels: object
) -> DataFrame:
    labels = {**run_labels, "table_name": table.name}
    return warehouse.read(table).select(
        *(F.lit(value).alias(name) for name, value in labels.items())
    )


def _audit_with_row_counts(
    warehouse: Warehouse, snapshots: list[DataFrame], run_column: str
) -> DataFrame:
    """Join the audit record for each run and table to the table's row count after that run."""
    join_keys = [run_column, "table_name"]
    audit_df = warehouse.read(LOAD_AUDIT).filter("step IS NOT NULL")
    row_counts = union_all(snapshots or [audit_df]).groupBy(*join_keys).count()
    rows_in_table = zero_if_null("count").alias("rows_in_table")
    return audit_df.join(row_counts, join_keys, "left").select(
        *join_keys, "status", "rows_written", rows_in_table
    )


def _refresh_silver_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    warehouse.full_refresh(
        feed.silver,
        silver.build_silver_table(feed, read_extracts(spark, data_dir)[feed], AS_OF),
    )
    return warehouse.read(feed.silver)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return silver customers: the latest record per id, trimmed and decoded."""
    return _refresh_silver_table(spark, data_dir, CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return silver products: every version, with its composite key split and validity period rebuilt."""
    return _refresh_silver_table(spark, data_dir, PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return silver sales: every order line, with parsed dates and repaired measures."""
    return _refresh_silver_table(spark, data_dir, SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return silver demographics: ids normalized, future birth dates nulled and gender decoded."""
    return _refresh_silver_table(spark, data_dir, DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return silver locations: normalized ids and standardized country names."""
    return _refresh_silver_table(spark, data_dir, LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return silver categories: the unchanged source rows with a load timestamp."""
    return _refresh_silver_table(spark, data_dir, CATEGORIES)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: CRM customers with ERP birth date, gender and country."""
    return gold.dim_customers(silver_layer(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current versions with their categories."""
    return gold.dim_products(silver_layer(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: cleaned order lines with surrogate keys for the customer and current product."""
    return gold.build_star(silver_layer(spark, data_dir)).facts()


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, then join its public views as a reporting tool would."""
    warehouse = Warehouse.temporary(spark)
    publish.publish_gold(warehouse, silver_layer(spark, data_dir))
    fact_columns = ["order_number", "order_date", "sales_amount", "quantity"]
    customer_columns = [
        "customer_key",
        "customer_number",
        "country",
        "gender",
        "marital_status",
    ]
    product_columns = [
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "product_line",
    ]
    return publish.read_gold(warehouse).facts(
        *fact_columns, *customer_columns, *product_columns
    )


def fact_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as tables and read back the fact table with its surrogate key and order year."""
    warehouse = Warehouse.temporary(spark)
    publish.export_star(warehouse, gold.build_star(silver_layer(spark, data_dir)))
    return warehouse.read(publish.EXPORTED_FACT)
