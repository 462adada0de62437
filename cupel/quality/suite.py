"""Run all data quality checks as one job and persist their findings.

Each table is scanned twice. The first scan counts rows by every key the checks use, which covers
the uniqueness and distinct-value checks and identifies orphan foreign keys. The second evaluates
all row-level checks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null
from cupel.operators.relational import add_load_timestamp, union_all
from cupel.operators.skew import aggregate_in_bounded_partitions
from cupel.quality.checks import CHECKS, get_checks
from cupel.quality.kinds import (
    REVIEW,
    CustomCheck,
    ForeignKeyCheck,
    RowCheck,
    UniqueCheck,
    DistinctValuesCheck,
    FullTableCheck,
    find_violations,
)
from cupel.schemas import FEEDS, LOAD_TIMESTAMP_COLUMN, Feed, Layer, Table
from cupel.session import run_concurrently, create_local_dataframe
from cupel.sources.scratch import materialize_with_metric
from cupel.sources.warehouse import StagedChange, Warehouse

# One findings table per silver table, holding the latest run's result rows as JSON objects.
_FINDING_COLUMNS = {
    "check_id": "string",
    "finding": "string",
    LOAD_TIMESTAMP_COLUMN: "timestamp_ntz",
}
FINDINGS = {
    feed: Table(f"quality.{feed.name}_findings", _FINDING_COLUMNS) for feed in FEEDS
}
# Full-table check results: zero-copy references to the data files that were checked.
REVIEWS = {
    feed: Table(f"quality.{feed.name}_review", feed.silver.columns) for feed in FEEDS
}

_RETAINED_LOADS_KEY = "quality:kept_loads"


def run_checks(
    warehouse: Warehouse, silver: Layer | None, as_of: datetime, keep: bool = False
) -> DataFrame:
    """Run all checks, persist their findings, and return each check's row count and pass/fail status.

    If ``silver`` is None, the warehouse's silver tables are checked; otherwise the given layer is
    staged first. If ``keep`` is true, the findings are also retained as a snapshot under ``as_of``.
    Failed checks never abort the run.
    """

    def stage_review_table(feed: Feed) -> StagedChange:
        if silver is None:
            warehouse.require(feed.silver)
            return StagedChange(REVIEWS[feed], tuple(warehouse.folders(feed.silver)), 0)
        return warehouse.stage(
            REVIEWS[feed],
            add_load_timestamp(silver[feed], as_of, LOAD_TIMESTAMP_COLUMN),
        )

    def run_for_all_feeds(action: Callable) -> dict:
        return dict(
            zip(
                FEEDS,
                run_concurrently(
                    warehouse.spark, *(partial(action, feed) for feed in FEEDS)
                ),
            )
        )

    reviews = run_for_all_feeds(stage_review_table)
    staged_silver = Layer(
        lambda feed: warehouse.read(REVIEWS[feed], reviews[feed].folders).drop(
            LOAD_TIMESTAMP_COLUMN
        )
    )
    feed_results = run_for_all_feeds(
        partial(_stage_findings, warehouse, staged_silver, as_of)
    )
    changes, metadata = [
        *reviews.values(),
        *(change for change, _ in feed_results.values()),
    ], {}
    if keep:
        changes += [
            replace(change, table=get_snapshot_table(change.table, as_of))
            for change in changes
        ]
        metadata[_RETAINED_LOADS_KEY] = sorted(
            {*warehouse.mark(_RETAINED_LOADS_KEY, []), as_of.isoformat()}
        )
    warehouse.commit(*changes, marks=metadata)
    return _summarize_check_results(
        warehouse, {feed: row_count for feed, (_, row_count) in feed_results.items()}
    )


def kept_loads(warehouse: Warehouse) -> list[datetime]:
    """Return the timestamps of loads with retained findings, oldest first."""
    return [
        datetime.fromisoformat(timestamp)
        for timestamp in warehouse.mark(_RETAINED_LOADS_KEY, [])
    ]


def get_snapshot_table(table: Table, load_timestamp: datetime | None) -> Table:
    """Return the snapshot of a ``FINDINGS`` or ``REVIEWS`` table for a load, or the latest run's table if None."""
    if load_timestamp is None:
        return table
    return replace(
        table,
        name=f"quality_history.{table.name.partition('.')[2]}_{load_timestamp:%Y%m%d_%H%M%S_%f}",
    )


def read_findings(
    warehouse: Warehouse, check_id: str, load_timestamp: datetime | None = None
) -> DataFrame:
    """Read one check's findings from the latest run or a retained load, including the load timestamp."""
    check = CHECKS[check_id]
    if isinstance(check, FullTableCheck):
        return warehouse.require(
            get_snapshot_table(REVIEWS[check.feed], load_timestamp)
        )
    empty_layer = Layer(
        lambda feed: create_local_dataframe(
            warehouse.spark, [], feed.silver.schema
        ).drop(LOAD_TIMESTAMP_COLUMN)
    )
    parsed_finding = F.from_json(
        "finding", check.findings(empty_layer, datetime.now()).schema
    )
    findings = warehouse.require(
        get_snapshot_table(FINDINGS[check.feed], load_timestamp)
    ).filter(F.col("check_id") == check_id)
    return findings.select(parsed_finding.alias("row"), LOAD_TIMESTAMP_COLUMN).select(
        "row.*", LOAD_TIMESTAMP_COLUMN
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as one JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _stage_findings(
    warehouse: Warehouse, silver: Layer, as_of: datetime, feed: Feed
) -> tuple[StagedChange, int]:
    """Stage the findings for one table, and return the staged change and the checked table's row count."""
    get_key_counts, row_count = _count_by_keys(silver[feed], feed)
    results = {
        **{
            check.id: check.from_counts(get_key_counts(*check.keys))
            for check in get_checks(UniqueCheck, feed)
        },
        **{
            check.id: get_key_counts(check.column).drop("count")
            for check in get_checks(DistinctValuesCheck, feed)
        },
        **{
            check.id: check.findings(silver, as_of)
            for check in get_checks(CustomCheck, feed)
        },
    }
    findings = [
        df.select(F.lit(check_id), to_json_object("*"))
        for check_id, df in results.items()
    ]

    row_checks = [
        (
            replace(check, used_keys=get_key_counts(check.key))
            if isinstance(check, ForeignKeyCheck)
            else check
        )
        for check in get_checks(RowCheck, feed)
    ]
    projections = (
        F.when(F.col("check_id") == check.id, to_json_object(*check.shown()))
        for check in row_checks
        if check.shows
    )
    finding_json = F.coalesce(*projections, to_json_object(*feed.cleaned_types))
    findings.append(
        find_violations(silver, row_checks, as_of).select("check_id", finding_json)
    )
    all_findings = union_all(df.toDF("check_id", "finding") for df in findings)
    return (
        warehouse.stage(
            FINDINGS[feed],
            add_load_timestamp(all_findings, as_of, LOAD_TIMESTAMP_COLUMN),
        ),
        row_count,
    )


def _count_by_keys(df: DataFrame, feed: Feed) -> tuple[Callable[..., DataFrame], int]:
    """Return a function that looks up the ``count`` per value of given key columns, and the total row count.

    For keys used only by uniqueness checks, only duplicate values are materialized.
    """
    unfiltered_sets = [
        (),
        *((check.column,) for check in get_checks(DistinctValuesCheck, feed)),
    ]
    unfiltered_sets += [(check.key,) for check in get_checks(ForeignKeyCheck, feed)]
    grouping_sets = list(
        dict.fromkeys(
            [*unfiltered_sets, *(check.keys for check in get_checks(UniqueCheck, feed))]
        )
    )
    columns = list(dict.fromkeys(name for keys in grouping_sets for name in keys))

    def get_grouping_id(keys: tuple[str, ...]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    grouping_ids = [get_grouping_id(keys) for keys in grouping_sets]
    grouping_id = F.col("key_set")
    should_materialize = (F.col("count") > 1) | grouping_id.isin(
        [get_grouping_id(keys) for keys in unfiltered_sets]
    )
    if get_grouping_id(tuple(columns)) in grouping_ids and len(columns) > 1:
        # The composite key of all key columns is nearly unique. Pre-aggregate by it so that its
        # non-duplicate values need not be held while the other grouping sets are aggregated.
        keys_df = df.select(columns)
        partial_counts = aggregate_in_bounded_partitions(
            keys_df,
            columns,
            lambda partition_df: partition_df.groupBy(columns).count(),
            groups_per_row=2,
        )
        should_aggregate = should_materialize | (
            grouping_id != get_grouping_id(tuple(columns))
        )
    else:
        partial_counts = df.withColumn("count", F.lit(1))
        should_aggregate = F.lit(True)
    in_grouping_set = {
        name: grouping_id.isin(
            [get_grouping_id(keys) for keys in grouping_sets if name in keys]
        )
        for name in columns
    }
    counts, row_count = materialize_with_metric(
        partial_counts.withColumn("key_set", F.explode(F.lit(grouping_ids)))
        .filter(should_aggregate)
        .groupBy(
            *(
                F.when(in_grouping_set[name], F.col(name)).alias(name)
                for name in columns
            ),
            "key_set",
        )
        .agg(F.sum("count").alias("count"))
        .filter(should_materialize),
        zero_if_null(F.max("count")),
    )
    return (
        lambda *keys: counts.filter(F.col("key_set") == get_grouping_id(keys)).select(
            *keys, "count"
        ),
        row_count,
    )


def _summarize_check_results(
    warehouse: Warehouse, row_counts: dict[Feed, int]
) -> DataFrame:
    check_metadata = [
        {
            "check_id": check.id,
            "expectation": check.expectation,
            "known_rows": (
                row_counts[check.feed] if isinstance(check, FullTableCheck) else 0
            ),
        }
        for check in CHECKS.values()
    ]
    findings = union_all(
        warehouse.read(table).select("check_id") for table in FINDINGS.values()
    )
    return (
        create_local_dataframe(
            warehouse.spark,
            check_metadata,
            "check_id string, expectation string, known_rows bigint",
        )
        .join(F.broadcast(findings.groupBy("check_id").count()), "check_id", "left")
        .select(
            "check_id",
            "expectation",
            F.coalesce("count", "known_rows").alias("result_rows"),
        )
        .withColumn(
            "passed", F.when(F.col("expectation") != REVIEW, F.col("result_rows") == 0)
        )
    )
