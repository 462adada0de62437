"""Merge new, backdated and corrected product versions into the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.incremental.keyed import KeyedTable
from cupel.operators.skew import skew_join
from cupel.plans.silver import (
    CleaningSpec,
    close_product_versions,
    build_product_transforms,
)
from cupel.schemas import PRODUCTS, Table
from cupel.session import run_concurrently
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import StagedChange, Warehouse

# Versions are stored raw, since their order within a history depends on values that cleaning removes.
# `history` is a hash of the raw key: unlike the key it is never null, so it is safe as a join key.
PRODUCT_HISTORY = KeyedTable(
    "silver.product_history",
    {
        **PRODUCTS.bronze.types,
        "origin": "string",
        "history": "bigint",
        "valid_until": "date",
    },
    "history",
)
QUARANTINED_VERSIONS = Table(
    "quarantine.product_versions",
    {**PRODUCTS.bronze.types, "origin": "string"},
    partition_by="origin",
    incremental=True,
)


def store_product_history(
    warehouse: Warehouse, extract: DataFrame, origin: str
) -> None:
    """Overwrite the stored history with a full raw extract, tagged with ``origin``."""
    warehouse.commit(
        *PRODUCT_HISTORY.stage_all(
            warehouse,
            close_product_versions(_add_origin_and_history_key(extract, origin)),
        )
    )


def merge_product_versions(
    warehouse: Warehouse, extract: DataFrame, origin: str
) -> None:
    """Upsert product versions by ``prd_id`` and recompute the end dates of the affected histories.

    A correction may move a version to another key, so both its old and its new history are
    recomputed. Incoming rows with a null id are quarantined.
    """
    tagged = _add_origin_and_history_key(extract, origin)

    def stage_history() -> StagedChange:
        incoming = tagged.filter("prd_id IS NOT NULL")
        stored = PRODUCT_HISTORY.read(warehouse).select(*incoming.columns)
        incoming_ids = incoming.select("prd_id").distinct()
        superseded = skew_join(stored, incoming_ids, "prd_id", "left_semi")
        history_keys = materialize(
            superseded.select("history").union(incoming.select("history")).distinct()
        )
        retained_rows = skew_join(
            skew_join(stored, history_keys, "history", "left_semi"),
            incoming_ids,
            "prd_id",
            "left_anti",
        )
        merged = close_product_versions(retained_rows.unionByName(incoming))
        return PRODUCT_HISTORY.stage_upsert(warehouse, merged, cleared=history_keys)

    def stage_quarantine() -> StagedChange:
        return warehouse.stage(
            QUARANTINED_VERSIONS, tagged.filter("prd_id IS NULL")
        ).replacing_partitions([origin])

    warehouse.commit(
        *run_concurrently(warehouse.spark, stage_history, stage_quarantine)
    )
    PRODUCT_HISTORY.tidy(warehouse)


def read_product_history(warehouse: Warehouse) -> DataFrame:
    """Read the stored history as cleaned product versions, each with its ``origin``."""
    return CleaningSpec(
        PRODUCTS, PRODUCT_HISTORY.read(warehouse), build_product_transforms()
    ).result("origin")


def _add_origin_and_history_key(extract: DataFrame, origin: str) -> DataFrame:
    return extract.withColumns(
        {"origin": F.lit(origin), "history": F.xxhash64("prd_key")}
    )
