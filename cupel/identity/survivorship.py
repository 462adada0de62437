"""Survivorship rules that resolve conflicting values into exactly one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.cleanse import UNKNOWN, prefer_source
from cupel.operators.relational import drop_null_keys, select_and_rename, union_all
from cupel.operators.skew import skew_join
from cupel.plans.gold import CUSTOMER_RENAMES
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, Layer


def resolve_by_majority(records: DataFrame, key: str) -> DataFrame:
    """Return the most frequent value of each non-key column per key, with its non-null count as ``<column>_votes``.

    Ties are broken by the smallest value. ``n/a`` is chosen only if there is no other value, and nulls are ignored.
    """
    columns = [name for name in records.columns if name != key]
    value_counts = union_all(
        records.filter(F.isnotnull(name)).groupBy(key, name).count() for name in columns
    )
    aggregations = []
    for name in columns:
        has_value = F.isnotnull(name)
        sort_key = F.struct(
            F.col(name).cast("string") == UNKNOWN, -F.col("count"), name
        )
        aggregations.append(F.min(F.when(has_value, sort_key))[name].alias(name))
        aggregations.append(
            F.sum(F.when(has_value, F.col("count"))).alias(f"{name}_votes")
        )
    return value_counts.groupBy(key).agg(*aggregations)


def apply_customer_survivorship(silver: Layer) -> DataFrame:
    """Build the customer dimension with one row per id. ``source_rows`` counts the dimension rows that each replaces.

    ERP records are deduplicated by key before the join, so duplicates in the two sources cannot cause fan-out.
    """
    erp = union_all([silver[DEMOGRAPHICS], silver[LOCATIONS]])
    deduplicated_erp = resolve_by_majority(
        drop_null_keys(erp, ["cid"]), "cid"
    ).withColumnRenamed("cid", "cst_key")
    # Gender and country are never null after cleaning, so their vote counts equal the record counts.
    source_rows = F.coalesce("gen_votes", F.lit(1)) * F.coalesce(
        "cntry_votes", F.lit(1)
    )
    customers = skew_join(
        silver[CUSTOMERS], deduplicated_erp, "cst_key", "left", right_may_be_hot=False
    ).withColumns(
        {
            "cst_gndr": prefer_source(F.col("cst_gndr"), F.col("gen")),
            "source_rows": source_rows,
        }
    )
    return select_and_rename(
        customers, {**CUSTOMER_RENAMES, "source_rows": "source_rows"}
    )
