"""Track changes in each check's findings between consecutive retained loads."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import total
from cupel.operators.relational import union_all
from cupel.quality.checks import CHECKS, get_checks
from cupel.quality.kinds import RuleCheck, FullTableCheck
from cupel.quality.suite import (
    FINDINGS,
    REVIEWS,
    to_json_object,
    kept_loads,
    get_snapshot_table,
)
from cupel.schemas import LOAD_TIMESTAMP_COLUMN, PRODUCTS
from cupel.session import create_local_dataframe
from cupel.sources.warehouse import Warehouse

# No product rule reads these columns, so they are ignored when comparing rule findings.
UNCHECKED_PRODUCT_COLUMNS = ("prd_nm", "cat_id")


def diff_findings(warehouse: Warehouse) -> DataFrame:
    """Count ``result_rows`` per retained load and check, plus ``new_rows`` and ``gone_rows`` since the previous load.

    Rows are compared as multisets, so a changed row counts as both added and removed. Each load is
    read once, and only a hash of each distinct row is shuffled.
    """
    load_timestamps = kept_loads(warehouse)
    check_runs = [
        {
            "load": load_index,
            "check_id": check_id,
            LOAD_TIMESTAMP_COLUMN: load_timestamp,
        }
        for load_index, load_timestamp in enumerate(load_timestamps)
        for check_id in CHECKS
    ]
    metrics = {
        "result_rows": F.col("rows"),
        "new_rows": F.col("surplus"),
        "gone_rows": -F.col("surplus"),
    }
    schema = f"load int, check_id string, {LOAD_TIMESTAMP_COLUMN} timestamp_ntz, rows bigint, surplus bigint"
    dfs = [create_local_dataframe(warehouse.spark, check_runs, schema)]
    if load_timestamps:
        hashes_df = union_all(
            findings_df.select(
                F.lit(load_index).alias("load"),
                "check_id",
                F.unhex(F.sha1("finding")).alias("digest"),
            )
            for load_index, load_timestamp in enumerate(load_timestamps)
            for findings_df in _read_comparable_findings(warehouse, load_timestamp)
        )
        # Each row contributes +1 to its own load and -1 to the next, so the sum is the net change.
        signed_df = hashes_df.selectExpr(
            "check_id", "digest", "stack(2, load, 1, load + 1, -1) AS (load, sign)"
        )
        count_exprs = F.count_if(F.col("sign") > 0).alias("rows"), F.sum("sign").alias(
            "surplus"
        )
        dfs.append(signed_df.groupBy("load", "check_id", "digest").agg(*count_exprs))
    sum_exprs = (
        total(F.greatest(metric, F.lit(0))).alias(name)
        for name, metric in metrics.items()
    )
    diff_df = (
        union_all(dfs)
        .groupBy("load", "check_id")
        .agg(F.max(LOAD_TIMESTAMP_COLUMN).alias(LOAD_TIMESTAMP_COLUMN), *sum_exprs)
    )
    return diff_df.filter(F.col("load") < len(load_timestamps)).drop("load")


def _read_comparable_findings(
    warehouse: Warehouse, load_timestamp: datetime
) -> Iterator[DataFrame]:
    """Yield a load's results as DataFrames with ``check_id`` and a ``finding`` holding the fields to compare."""
    for table_check in get_checks(FullTableCheck):
        feed = table_check.feed
        snapshot_df = warehouse.read(get_snapshot_table(REVIEWS[feed], load_timestamp))
        yield snapshot_df.select(
            F.lit(table_check.id).alias("check_id"),
            to_json_object(*feed.cleaned_types).alias("finding"),
        )
        findings_df = warehouse.read(get_snapshot_table(FINDINGS[feed], load_timestamp))
        if feed is PRODUCTS:
            checked_schema = snapshot_df.drop(
                LOAD_TIMESTAMP_COLUMN, *UNCHECKED_PRODUCT_COLUMNS
            ).schema
            is_rule_check = F.col("check_id").isin(
                [check.id for check in get_checks(RuleCheck, feed)]
            )
            projected_finding = F.when(
                is_rule_check, F.to_json(F.from_json("finding", checked_schema))
            ).otherwise(F.col("finding"))
            findings_df = findings_df.withColumn("finding", projected_finding)
        yield findings_df
