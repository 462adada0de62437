"""Incremental sales loads: late-arriving orders, restated orders and late-arriving customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import total
from cupel.incremental.merge import stage_replacement
from cupel.operators.joins import flag_orphans
from cupel.operators.skew import repartition_for_write
from cupel.plans.silver import clean_sales
from cupel.schemas import SALES, Table
from cupel.session import run_concurrently
from cupel.sources.warehouse import StagedChange, Warehouse

MONTHLY_SALES = Table(
    "silver.sales_by_month",
    {**SALES.cleaned_types, "origin": "string", "order_month": "date"},
    partition_by="order_month",
    incremental=True,
)
QUARANTINED_RESTATEMENTS = Table(
    "quarantine.restated_sales",
    {**SALES.cleaned_types, "origin": "string"},
    partition_by="origin",
    incremental=True,
)

MATCHED_SALES = Table("silver.matched_sales", SALES.cleaned_types, incremental=True)
PENDING_SALES = Table("silver.parked_sales", SALES.cleaned_types)


def store_sales(warehouse: Warehouse, extract: DataFrame, origin: str) -> None:
    """Overwrite the stored sales with a cleaned full extract, tagged with ``origin`` and partitioned by order month."""
    lines = _prepare_monthly_sales(extract, origin)
    warehouse.full_refresh(
        MONTHLY_SALES, repartition_for_write(lines, "order_month", like=lines)
    )


def restate_orders(warehouse: Warehouse, extract: DataFrame, origin: str) -> None:
    """Replace all stored lines of each incoming order number, regardless of their dates.

    Only month partitions with deleted or inserted lines are rewritten. Lines with a null order number
    cannot be deduplicated against earlier loads, so they are quarantined.
    """
    lines = _prepare_monthly_sales(extract, origin)
    valid_lines = lines.filter("sls_ord_num IS NOT NULL")
    invalid_lines = lines.filter("sls_ord_num IS NULL")
    changes = run_concurrently(
        warehouse.spark,
        lambda: stage_replacement(warehouse, MONTHLY_SALES, "sls_ord_num", valid_lines),
        lambda: warehouse.stage(
            QUARANTINED_RESTATEMENTS, invalid_lines
        ).replacing_partitions([origin]),
    )
    warehouse.commit(*changes)


def _prepare_monthly_sales(extract: DataFrame, origin: str) -> DataFrame:
    extra_cols = {
        "origin": F.lit(origin),
        "order_month": F.trunc("sls_order_dt", "month"),
    }
    return clean_sales(extract).result().withColumns(extra_cols)


def route_sales_by_customer_match(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame
) -> None:
    """Route cleaned order lines to the matched table if their customer is known, and to the pending table otherwise."""
    warehouse.commit(*_stage_routed_sales(warehouse, sales, customers))


def release_pending_sales(warehouse: Warehouse, new_customers: DataFrame) -> DataFrame:
    """Move the pending lines of newly arrived, cleaned customers to the matched table in a single commit.

    Returns one row per customer id that had pending lines, with status ``released`` or ``waiting``.
    """
    pending = warehouse.read(PENDING_SALES)
    matched_change, pending_change = _stage_routed_sales(
        warehouse, pending, new_customers
    )
    warehouse.commit(matched_change.appended(), pending_change)
    return (
        pending.groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(F.count("*").alias("line_count"), total("sls_sales").alias("sales_amount"))
        .join(new_customers, F.col("customer_id") == F.col("cst_id"), "left")
        .select(
            "customer_id",
            F.when(F.isnull("cst_id"), "waiting").otherwise("released").alias("status"),
            F.col("cst_key").alias("customer_number"),
            "line_count",
            "sales_amount",
        )
    )


def _stage_routed_sales(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame
) -> list[StagedChange]:
    flagged = flag_orphans(sales, "sls_cust_id", customers, "cst_id", "is_unknown")
    target = F.when(F.col("is_unknown"), PENDING_SALES.name).otherwise(
        MATCHED_SALES.name
    )
    return warehouse.stage_routed(flagged, target, [MATCHED_SALES, PENDING_SALES])
