"""End-to-end warehouse refresh, from one delivery of CSV feeds to a published star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from cupel.operators.relational import union_all
from cupel.plans.audit import LOAD_AUDIT, LoadStep, run_audited_load
from cupel.plans.bronze import QUARANTINED_LINES, load_bronze, read_bronze
from cupel.plans.publish import GOLD_TABLES, is_published, publish_gold, read_gold
from cupel.plans.silver import load_silver, read_silver
from cupel.quality.suite import FINDINGS, REVIEWS, kept_loads, get_snapshot_table
from cupel.quality.summary import QUALITY_SUMMARY, build_quality_summary
from cupel.schemas import FEEDS
from cupel.session import run_concurrently
from cupel.sources.archive import Delivery
from cupel.sources.warehouse import Warehouse

LAYER_TABLES = (
    *(feed.bronze for feed in FEEDS),
    *(feed.silver for feed in FEEDS),
    *GOLD_TABLES,
    *FINDINGS.values(),
    *REVIEWS.values(),
    QUALITY_SUMMARY,
)


def create_tables(warehouse: Warehouse, recreate: bool = False) -> None:
    """Create missing namespaces and tables. ``recreate`` redefines and truncates all but the audit and quarantine logs."""
    warehouse.create(*LAYER_TABLES, recreate=recreate)
    warehouse.create(LOAD_AUDIT, QUARANTINED_LINES)


def register_in_catalog(warehouse: Warehouse) -> None:
    """Register stored layers, logs, findings and gold views missing from the catalog, without modifying any table."""
    quality_tables = (*FINDINGS.values(), *REVIEWS.values())
    snapshot_tables = (
        get_snapshot_table(table, load)
        for load in kept_loads(warehouse)
        for table in quality_tables
    )
    stored_tables = filter(
        warehouse.holds,
        (*LAYER_TABLES, LOAD_AUDIT, QUARANTINED_LINES, *snapshot_tables),
    )
    warehouse.create(
        *(table for table in stored_tables if not warehouse.catalog.lists(table.name))
    )
    if is_published(warehouse):
        read_gold(warehouse)


def refresh_warehouse(
    warehouse: Warehouse,
    delivery: Delivery,
    as_of: datetime | None = None,
    *,
    strict: bool = False,
    recreate: bool = False,
) -> DataFrame:
    """Rebuild bronze, silver, the quality summary and gold, and return the audit record for each table.

    Malformed lines are quarantined and invalid dates become null. With ``strict`` both fail the load.
    Errors are recorded in the audit log and raised. The previously published star schema stays in place,
    unless ``recreate`` has truncated it along with the other layer tables.
    """
    as_of = as_of or datetime.now()
    if recreate:
        create_tables(warehouse, recreate=True)
    audit_dfs = [
        load_bronze(warehouse, delivery, strict=strict),
        load_silver(
            warehouse,
            read_bronze(warehouse),
            as_of,
            strict=strict,
            label=delivery.label,
        ),
    ]
    silver = read_silver(warehouse)
    summary_step = LoadStep.writing(
        warehouse, QUALITY_SUMMARY, lambda: build_quality_summary(silver, as_of)
    )
    audit_dfs += run_concurrently(
        warehouse.spark,
        lambda: run_audited_load(
            warehouse, "quality", as_of.isoformat(), [summary_step]
        ),
        lambda: publish_gold(warehouse, silver),
    )
    return union_all(audit_dfs)
