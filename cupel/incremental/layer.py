"""The three incrementally maintained CRM tables, exposed as one silver layer for gold and the quality checks."""

from __future__ import annotations

from cupel.incremental import customers, products, sales
from cupel.plans.silver import read_silver
from cupel.schemas import CUSTOMERS, PRODUCTS, SALES, Layer
from cupel.session import run_concurrently
from cupel.sources.warehouse import Warehouse


def store_crm(warehouse: Warehouse, extract: Layer, origin: str) -> None:
    """Overwrite customers, product history and sales from a full raw extract."""
    run_concurrently(
        warehouse.spark,
        lambda: customers.store_customers(warehouse, extract[CUSTOMERS]),
        lambda: products.store_product_history(warehouse, extract[PRODUCTS], origin),
        lambda: sales.store_sales(warehouse, extract[SALES], origin),
    )


def apply_crm_extract(warehouse: Warehouse, extract: Layer, origin: str) -> None:
    """Merge a raw incremental extract into all three CRM tables. Safe to retry after a failure."""
    run_concurrently(
        warehouse.spark,
        lambda: customers.upsert_customers(warehouse, extract[CUSTOMERS]),
        lambda: products.merge_product_versions(warehouse, extract[PRODUCTS], origin),
        lambda: sales.restate_orders(warehouse, extract[SALES], origin),
    )


def read_merged_silver(warehouse: Warehouse) -> Layer:
    """Read the merged CRM tables together with the ERP tables from the last full silver load."""
    merged = {
        CUSTOMERS: customers.MERGED_CUSTOMERS.read(warehouse),
        PRODUCTS: products.read_product_history(warehouse),
        SALES: warehouse.read(sales.MONTHLY_SALES),
    }
    return read_silver(warehouse).replacing(
        {feed: df.select(*feed.cleaned_types) for feed, df in merged.items()}
    )
