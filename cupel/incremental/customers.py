"""Customer upserts and stable surrogate key assignment from incremental CRM extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.incremental.keyed import KeyedTable
from cupel.operators.ordering import add_surrogate_key
from cupel.plans.silver import clean_customers
from cupel.schemas import CUSTOMERS, Table
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import Warehouse

MERGED_CUSTOMERS = KeyedTable(
    "silver.merged_customers", CUSTOMERS.cleaned_types, "cst_id"
)
CUSTOMER_KEYS = Table(
    "gold_store.customer_keys",
    {"customer_id": "bigint", "stable_key": "bigint", "first_load": "int"},
    incremental=True,
)
_LAST_KEY_PROPERTY = "customer_keys:last"


def store_customers(warehouse: Warehouse, extract: DataFrame) -> None:
    """Clean a full extract and overwrite the stored customers with it."""
    warehouse.commit(
        *MERGED_CUSTOMERS.stage_all(warehouse, clean_customers(extract).result())
    )


def upsert_customers(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Upsert a raw extract into the stored customers, and return the ``outcome`` for each of its ids.

    A new id is ``inserted``. A record older than the stored one is ``stale`` and ignored, with a
    null date treated as the oldest. All other records are ``updated`` or ``unchanged``.
    """
    incoming = clean_customers(extract).result()
    record = F.struct(*CUSTOMERS.cleaned_types)
    stored = (
        MERGED_CUSTOMERS.read(warehouse)
        .join(extract.select("cst_id").distinct(), "cst_id", "left_semi")
        .select("cst_id", record.alias("stored"))
    )
    stored_date = F.col("stored.cst_create_date")
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(
            F.coalesce(F.col("cst_create_date") < stored_date, stored_date.isNotNull()),
            "stale",
        )
        .when(record.eqNullSafe(F.col("stored")), "unchanged")
        .otherwise("updated")
    )
    classified = materialize(
        incoming.join(stored, "cst_id", "left")
        .withColumn("outcome", outcome)
        .drop("stored")
    )

    changed = classified.filter(F.col("outcome").isin("inserted", "updated"))
    warehouse.commit(MERGED_CUSTOMERS.stage_upsert(warehouse, changed))
    MERGED_CUSTOMERS.tidy(warehouse)
    return classified.select("cst_id", "outcome")


def extend_customer_keys(warehouse: Warehouse, extract: DataFrame, load: int) -> None:
    """Assign the next surrogate keys to the extract's new ids, in id order. Existing keys never change."""
    ids = extract.select(F.col("cst_id").alias("customer_id")).dropna().distinct()
    new_ids = ids.join(warehouse.read(CUSTOMER_KEYS), "customer_id", "left_anti")
    last_key = warehouse.mark(_LAST_KEY_PROPERTY, 0)
    new_keys = add_surrogate_key(
        new_ids, ["customer_id"], "stable_key", first=last_key + 1
    )
    change = warehouse.stage(
        CUSTOMER_KEYS, new_keys.withColumn("first_load", F.lit(load))
    )
    warehouse.commit(
        change.appended(), marks={_LAST_KEY_PROPERTY: last_key + change.rows}
    )
