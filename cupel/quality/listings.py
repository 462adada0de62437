"""Reports that combine the findings of related checks, labeled by ``check_id``."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.cleanse import timestamp_to_date
from cupel.operators.ordering import add_group_row_number
from cupel.operators.relational import union_all
from cupel.quality.checks import get_checks
from cupel.quality.kinds import (
    ForeignKeyCheck,
    RuleCheck,
    UniqueCheck,
    DistinctValuesCheck,
    find_violations,
)
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, FEEDS, LOCATIONS, Feed, Layer

# Column validated by each customer rule, excluding the id check.
_CHECKED_COLUMNS = {
    "1.3": "cst_firstname",
    "1.4": "cst_lastname",
    "1.6": "cst_marital_status",
    "1.8": "cst_gndr",
}


def compare_layers(
    run_check: Callable[[Layer], DataFrame], bronze: Layer, silver: Layer
) -> DataFrame:
    """Run a check on bronze and silver and union the findings, labeled by ``layer``.

    Bronze timestamps are truncated to dates so both layers are checked and reported consistently.
    """

    def truncate_timestamps(feed: Feed) -> DataFrame:
        timestamp_cols = (
            name
            for name, dtype in feed.bronze.types.items()
            if dtype == "timestamp_ntz"
        )
        return bronze[feed].withColumns(
            {name: timestamp_to_date(F.col(name)) for name in timestamp_cols}
        )

    layers = {"bronze": Layer(truncate_timestamps), "silver": silver}
    return union_all(
        run_check(layer).select(F.lit(name).alias("layer"), "*")
        for name, layer in layers.items()
    )


def list_rule_violations(
    feed: Feed, bronze: Layer, silver: Layer, as_of: datetime
) -> DataFrame:
    """Return one row per layer, record and violated rule for the given feed."""
    return compare_layers(
        lambda layer: find_violations(layer, get_checks(RuleCheck, feed), as_of),
        bronze,
        silver,
    )


def list_customer_rule_violations(
    bronze: Layer, silver: Layer, as_of: datetime
) -> DataFrame:
    """Run :func:`list_rule_violations` on customers, reducing each record to its keys and ``checked_value``."""
    value_exprs = (
        F.when(F.col("check_id") == check_id, F.col(name))
        for check_id, name in _CHECKED_COLUMNS.items()
    )
    violations_df = list_rule_violations(CUSTOMERS, bronze, silver, as_of)
    return violations_df.select(
        "layer",
        "check_id",
        "cst_id",
        "cst_key",
        F.coalesce(*value_exprs).alias("checked_value"),
    )


def list_distinct_values(silver: Layer) -> DataFrame:
    """Return the distinct values of each standardized column, numbered in ascending order per column."""
    unpivoted_dfs = []
    for feed in FEEDS:
        if stack_args := [
            f"'{check.id}', '{check.column}', {check.column}"
            for check in get_checks(DistinctValuesCheck, feed)
        ]:
            unpivoted_dfs.append(
                silver[feed].selectExpr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)})"
                )
            )
    distinct_df = (
        union_all(unpivoted_dfs)
        .toDF("check_id", "column_name", "column_value")
        .distinct()
    )
    return add_group_row_number(
        distinct_df, "check_id", ["column_value"], "sort_position"
    )


def list_duplicate_keys(silver: Layer, as_of: datetime) -> DataFrame:
    """Return the duplicate values of every single-column key, cast to string."""
    return union_all(
        check.findings(silver, as_of).select(
            F.lit(check.id).alias("check_id"),
            F.col(check.keys[0]).cast("string").alias("key_value"),
            "duplicate_count",
        )
        for check in get_checks(UniqueCheck)
        if len(check.keys) == 1
    )


def list_erp_orphans(silver: Layer, as_of: datetime) -> DataFrame:
    """Return ERP demographics and location records with no matching CRM customer."""
    return union_all(
        check.findings(silver, as_of).select(F.lit(check.id).alias("check_id"), "*")
        for feed in (DEMOGRAPHICS, LOCATIONS)
        for check in get_checks(ForeignKeyCheck, feed)
    )
