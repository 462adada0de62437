"""Entry points that run the incremental jobs on a directory of extracts.

Each job loads the full extract into a temporary warehouse and then applies the incremental extract.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.incremental import customers, layer, products, sales, star
from cupel.operators.ordering import add_surrogate_key
from cupel.plans.gold import FACT_COLUMNS
from cupel.plans.silver import clean_customers, clean_sales, load_silver
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Layer,
)
from cupel.session import run_concurrently
from cupel.sources.extracts import AS_OF, read_extracts, read_later_extract
from cupel.sources.warehouse import Warehouse


def warehouse_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the incremental extract to silver and the star schema, preserving surrogate keys, and return the facts."""
    warehouse = Warehouse.temporary(spark)
    bronze = read_extracts(spark, data_dir)
    run_concurrently(
        spark,
        lambda: load_silver(
            warehouse, bronze, AS_OF, feeds=[DEMOGRAPHICS, LOCATIONS, CATEGORIES]
        ),
        lambda: layer.store_crm(warehouse, bronze, origin="loaded"),
    )
    star.store_star(warehouse)
    star.apply_increment(
        warehouse, Layer(partial(read_later_extract, spark, data_dir)), origin="next"
    )
    attributes = (
        "customer_id",
        "last_name",
        "country",
        "product_number",
        "category",
        "cost",
    )
    return star.read_star(warehouse).facts(*FACT_COLUMNS, *attributes)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers after upserting the incremental extract, each with its merge outcome."""
    warehouse = Warehouse.temporary(spark)
    customers.store_customers(warehouse, read_extracts(spark, data_dir)[CUSTOMERS])
    outcomes = customers.upsert_customers(
        warehouse, read_later_extract(spark, data_dir, CUSTOMERS)
    )
    merged = customers.MERGED_CUSTOMERS.read(warehouse)
    return merged.join(outcomes, "cst_id", "left").fillna({"outcome": "unchanged"})


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable customer keys after a second load, alongside the keys that a full rebuild would assign."""
    warehouse = Warehouse.temporary(spark)
    customers.extend_customer_keys(
        warehouse, read_extracts(spark, data_dir)[CUSTOMERS], load=1
    )
    customers.extend_customer_keys(
        warehouse, read_later_extract(spark, data_dir, CUSTOMERS), load=2
    )
    keys = warehouse.read(customers.CUSTOMER_KEYS)
    return add_surrogate_key(keys, ["customer_id"], "rebuilt_key").select(
        *keys.columns, "rebuilt_key"
    )


def product_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full product history after merging the incremental extract."""
    warehouse = Warehouse.temporary(spark)
    products.store_product_history(
        warehouse, read_extracts(spark, data_dir)[PRODUCTS], origin="loaded"
    )
    products.merge_product_versions(
        warehouse, read_later_extract(spark, data_dir, PRODUCTS), origin="next"
    )
    return products.read_product_history(warehouse)


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines after applying the late-arriving and restated orders."""
    warehouse = Warehouse.temporary(spark)
    sales.store_sales(warehouse, read_extracts(spark, data_dir)[SALES], origin="loaded")
    sales.restate_orders(
        warehouse, read_later_extract(spark, data_dir, SALES), origin="next"
    )
    return warehouse.read(sales.MONTHLY_SALES).drop("order_month")


def late_customer_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown customers that have order lines, and whether the incremental extract released those lines."""
    warehouse = Warehouse.temporary(spark)
    bronze = read_extracts(spark, data_dir)
    sales.route_sales_by_customer_match(
        warehouse, clean_sales(bronze[SALES]).result(), bronze[CUSTOMERS]
    )
    return sales.release_pending_sales(
        warehouse,
        clean_customers(read_later_extract(spark, data_dir, CUSTOMERS)).result(),
    )
