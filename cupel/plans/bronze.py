"""Bronze layer: typed but uncleaned copies of the CSV feeds."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cupel.plans.audit import OnError, StagedResult, LoadStep, run_audited_load, utc_now
from cupel.schemas import FEEDS, Feed, Layer, Table
from cupel.sources.archive import (
    ArchivedDelivery,
    Delivery,
    is_header_or_empty,
    filter_known_feeds,
    parse_mixed_lines,
)
from cupel.sources.compaction import compact_if_fragmented
from cupel.sources.feeds import with_file_line_numbers, parse_lines
from cupel.sources.warehouse import StagedChange, Warehouse

# Log of the lines rejected during file loads.
QUARANTINED_LINES = Table(
    "quarantine.feed_lines",
    {
        "run_id": "string",
        "delivery": "string",
        "feed": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
        "rejected_at": "timestamp_ntz",
    },
    incremental=True,
)
# Used only to count lines: empty lines are written here, and these two columns are written with every row.
_LINE_LOCATIONS = Table(
    "quarantine.empty_lines", {"file_path": "string", "split_start": "bigint"}
)


def _define_history_table(name: str, columns: dict[str, str]) -> Table:
    return Table(
        f"bronze_history.{name}",
        columns,
        partition_by="delivery_date",
        incremental=True,
    )


# History tables that retain every archived delivery. Each line is routed to exactly one table.
_LINE_METADATA_COLUMNS = {
    "file_path": "string",
    "line_no": "bigint",
    "delivery_date": "date",
    "feed": "string",
}
ACCEPTED_LINES = {
    feed: _define_history_table(
        feed.name, {**feed.bronze.columns, **_LINE_METADATA_COLUMNS}
    )
    for feed in FEEDS
}
REJECTED_LINES = _define_history_table(
    "rejected_lines",
    {**_LINE_METADATA_COLUMNS, "reason": "string", "line_text": "string"},
)
SKIPPED_LINES = _define_history_table("skipped_lines", _LINE_METADATA_COLUMNS)


class MalformedFeedError(ValueError):
    """Raised in strict mode when a feed has lines that do not match its schema."""


def read_bronze(warehouse: Warehouse) -> Layer:
    """Return the stored bronze tables."""
    return Layer(lambda feed: warehouse.require(feed.bronze))


def load_bronze(
    warehouse: Warehouse,
    delivery: Delivery | ArchivedDelivery,
    *,
    strict: bool = True,
    on_error: OnError = "raise",
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Overwrite the bronze tables with one delivery's feeds and return the audit record for each table.

    Malformed lines are always quarantined with their file path and line number. With ``strict`` they
    also fail their feed, which stops the load at that feed. Otherwise the feed's valid lines are loaded.
    """
    warehouse.create(
        *(feed.bronze for feed in feeds if not warehouse.holds(feed.bronze))
    )
    run_id = uuid.uuid4().hex
    steps = [
        LoadStep(
            feed.bronze, partial(_stage_feed, warehouse, delivery, feed, strict, run_id)
        )
        for feed in feeds
    ]
    audit_df = run_audited_load(
        warehouse, "bronze", delivery.label, steps, on_error, run_id=run_id
    )
    compact_if_fragmented(warehouse, QUARANTINED_LINES)
    return audit_df


def _stage_feed(
    warehouse: Warehouse,
    delivery: Delivery | ArchivedDelivery,
    feed: Feed,
    strict: bool,
    run_id: str,
) -> StagedResult:
    lines = parse_lines(delivery.lines(warehouse.spark, feed), feed.bronze)
    lines = lines.withColumn("is_empty", F.col("line_text") == "")
    is_rejected = F.isnotnull("reason") & ~F.col("is_empty")
    quarantine_columns = {
        "run_id": F.lit(run_id),
        "delivery": F.lit(delivery.label),
        "feed": F.lit(feed.name),
        "line_no": F.col("line_no"),
        "line_text": F.col("line_text"),
        "rejected_at": F.lit(utc_now().isoformat()).cast("timestamp_ntz"),
    }
    observation = Observation()
    routed_df = lines.withColumns(
        {name: F.when(is_rejected, value) for name, value in quarantine_columns.items()}
    )
    routed_df = routed_df.observe(
        observation,
        F.count_if(is_rejected & (F.col("split_start") > 0)).alias("in_later_splits"),
    )
    target_table = F.when(F.col("is_empty"), _LINE_LOCATIONS.name).when(
        is_rejected, QUARANTINED_LINES.name
    )
    tables = [feed.bronze, QUARANTINED_LINES, _LINE_LOCATIONS]
    accepted, rejected, empty = warehouse.stage_routed(
        routed_df, target_table.otherwise(feed.bronze.name), tables
    )
    if observation.get["in_later_splits"]:
        line_locations = warehouse.read(
            _LINE_LOCATIONS, accepted.folders + rejected.folders + empty.folders
        )
        table_with_locations = replace(
            QUARANTINED_LINES,
            columns={**QUARANTINED_LINES.columns, **_LINE_LOCATIONS.columns},
        )
        renumbered_df = with_file_line_numbers(
            warehouse.read(table_with_locations, rejected.folders), line_locations
        )
        rejected = warehouse.stage(QUARANTINED_LINES, renumbered_df)
    error = None
    if strict and rejected.rows:
        error = MalformedFeedError(
            f"{feed.name} has {rejected.rows} malformed lines; see {QUARANTINED_LINES.name}"
        )
    return StagedResult(
        accepted, accepted.rows + rejected.rows, [rejected.appended()], error
    )


def stage_archived_lines(
    warehouse: Warehouse, archive: DataFrame
) -> list[StagedChange]:
    """Route each archived line to its feed's table, the rejected table or the skipped table in a single pass."""
    is_rejected = F.isnotnull("reason")
    lines = parse_mixed_lines(filter_known_feeds(archive)).withColumns(
        {
            "is_skipped": is_header_or_empty(),
            "line_text": F.when(is_rejected, F.col("line_text")),
        }
    )
    target_table = F.when(F.col("is_skipped"), SKIPPED_LINES.name).when(
        is_rejected, REJECTED_LINES.name
    )
    for feed, table in ACCEPTED_LINES.items():
        target_table = target_table.when(F.col("feed") == feed.name, table.name)
    return warehouse.stage_routed(
        lines, target_table, [*ACCEPTED_LINES.values(), REJECTED_LINES, SKIPPED_LINES]
    )


def load_archive(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Rebuild the typed history of all deliveries from the archive and return the rejected lines."""
    warehouse.commit(*stage_archived_lines(warehouse, archive))
    return warehouse.read(REJECTED_LINES)
