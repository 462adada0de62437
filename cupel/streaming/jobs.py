"""Streaming job definitions. Each takes a stream of raw rows and returns the started query."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.measures import total
from cupel.functions.rules import any_of
from cupel.incremental.keyed import KeyedTable
from cupel.operators.joins import resolve_surrogate_keys, prefilter_lookup
from cupel.operators.relational import union_all
from cupel.plans import bronze, gold
from cupel.plans.silver import (
    CUSTOMER_TIEBREAKERS,
    CleaningSpec,
    clean_sales,
    build_customer_transforms,
)
from cupel.quality.checks import CHECKS
from cupel.schemas import CUSTOMERS, FEED_LINES, SALES, Layer, Table
from cupel.session import run_concurrently
from cupel.sources.warehouse import StagedChange, Warehouse
from cupel.streaming.novelty import is_first_seen, with_batch_time
from cupel.streaming.sink import WarehouseSink

# Maps each quality monitor column to the ID of the check whose violations it counts.
_MONITORED_CHECKS = {
    "missing_keys": "3.3",
    "bad_date_range": "3.4",
    "bad_date_order": "3.5",
    "bad_amount": "3.6",
    "bad_quantity": "3.7",
    "bad_price": "3.8",
}

LIVE_CUSTOMERS = KeyedTable(
    "live.customers", {**CUSTOMERS.cleaned_types, "records_seen": "bigint"}, "cst_id"
)
LIVE_SALES = Table("live.distinct_sales", SALES.cleaned_types, incremental=True)
LIVE_DIM_CUSTOMERS = Table("live.dim_customers", gold.CUSTOMER_COLUMNS)
LIVE_DIM_PRODUCTS = Table("live.dim_products", gold.PRODUCT_COLUMNS)
LIVE_FACT = Table("live.fact_sales", gold.FACT_COLUMNS, incremental=True)
DAILY_SALES = Table(
    "live.daily_sales",
    {
        "order_date": "date",
        **dict.fromkeys(
            ["line_count", "order_count", "total_quantity", "total_sales"], "bigint"
        ),
    },
)
SALES_QUALITY = Table(
    "live.sales_quality",
    {
        "order_month": "date",
        **dict.fromkeys(["line_count", *_MONITORED_CHECKS, "failing_lines"], "bigint"),
    },
)


def ingest_feed_lines(sink: WarehouseSink, lines: DataFrame) -> StreamingQuery:
    """Parse incoming CSV lines into their feed's table, quarantining invalid lines with a rejection reason."""

    def stage_batch(batch_df: DataFrame) -> list[StagedChange]:
        return [
            change.appended()
            for change in bronze.stage_archived_lines(sink.warehouse, batch_df)
        ]

    return sink.start("feed_ingest", lines, stage_batch)


def ingest_report(warehouse: Warehouse) -> DataFrame:
    """Count files and accepted, rejected and skipped lines per delivery and feed."""
    tables_by_status = {
        "accepted_lines": bronze.ACCEPTED_LINES.values(),
        "rejected_lines": [bronze.REJECTED_LINES],
        "skipped_lines": [bronze.SKIPPED_LINES],
    }
    ingested_df = union_all(
        warehouse.read(table).select(
            "delivery_date", "feed", "file_path", F.lit(status).alias("place")
        )
        for status, tables in tables_by_status.items()
        for table in tables
    )
    return ingested_df.groupBy("delivery_date", "feed").agg(
        F.count_distinct("file_path").alias("file_count"),
        *(
            F.count_if(F.col("place") == status).alias(status)
            for status in tables_by_status
        ),
    )


def keep_customers_current(sink: WarehouseSink, records: DataFrame) -> StreamingQuery:
    """Clean and upsert the latest record per customer. A late-arriving older record only updates the count."""
    age = -F.unix_date("cst_create_date")
    latest_first = F.struct(
        age.isNull().alias("undated"),
        age.alias("age"),
        *CUSTOMER_TIEBREAKERS,
        "cst_create_date",
    )
    latest_df = (
        records.filter("cst_id IS NOT NULL")
        .groupBy("cst_id")
        .agg(F.min(latest_first).alias("record"), F.count("*").alias("records_seen"))
        .select("cst_id", "record.*", "records_seen")
    )
    cleaned_df = CleaningSpec(CUSTOMERS, latest_df, build_customer_transforms()).result(
        "records_seen"
    )

    def stage_batch(batch_df: DataFrame) -> list[StagedChange]:
        return [LIVE_CUSTOMERS.stage_upsert(sink.warehouse, batch_df)]

    return sink.start(
        "latest_customers",
        cleaned_df,
        stage_batch,
        mode="update",
        large_state=True,
        tidy=LIVE_CUSTOMERS.tidy,
    )


def append_distinct_sales(sink: WarehouseSink, sales: DataFrame) -> StreamingQuery:
    """Deduplicate, clean and append raw order lines, no matter how late the duplicates arrive."""
    grouped = with_batch_time(sales).groupBy(*SALES.bronze.columns)
    deduplicated_df = grouped.agg(is_first_seen().alias("is_new")).filter("is_new")

    def stage_batch(batch_df: DataFrame) -> list[StagedChange]:
        return [sink.warehouse.stage(LIVE_SALES, batch_df).appended()]

    return sink.start(
        "sales_dedup",
        clean_sales(deduplicated_df).result(),
        stage_batch,
        mode="update",
        large_state=True,
    )


def store_dimensions(warehouse: Warehouse, silver: Layer) -> None:
    """Snapshot the dimensions that the streaming fact table references. No-op once the fact table exists."""
    if warehouse.holds(LIVE_FACT):
        return
    changes = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(LIVE_DIM_CUSTOMERS, gold.dim_customers(silver)),
        lambda: warehouse.stage(LIVE_DIM_PRODUCTS, gold.dim_products(silver)),
    )
    warehouse.commit(*changes)


def append_facts(sink: WarehouseSink, sales: DataFrame) -> StreamingQuery:
    """Clean order lines, look up surrogate keys in the stored dimensions, and append to the fact table."""
    customers = sink.warehouse.require(LIVE_DIM_CUSTOMERS).select(
        "customer_key", "customer_id"
    )
    products = sink.warehouse.require(LIVE_DIM_PRODUCTS).select(
        "product_key", "product_number"
    )

    def stage_batch(lines: DataFrame) -> list[StagedChange]:
        dimensions = [
            (
                prefilter_lookup(customers, lines, "customer_id"),
                "customer_id",
                "customer_key",
            ),
            (
                prefilter_lookup(products, lines, "product_number"),
                "product_number",
                "product_key",
            ),
        ]
        return [
            sink.warehouse.stage(
                LIVE_FACT, resolve_surrogate_keys(lines, dimensions)
            ).appended()
        ]

    return sink.start(
        "fact_sales", gold.build_order_lines(clean_sales(sales).result()), stage_batch
    )


def maintain_daily_sales(sink: WarehouseSink, sales: DataFrame) -> StreamingQuery:
    """Maintain the line count, exact distinct order count, total quantity and total sales per order date.

    A single aggregation uses two grouping sets: one per date for the running totals, and one per date
    and order, which adds to that date's order count in the batch where the order first appears.
    """
    lines = with_batch_time(gold.build_order_lines(clean_sales(sales).result()))
    totals = {
        "line_count": F.count("*"),
        "total_quantity": total("quantity"),
        "total_sales": total("sales_amount"),
    }
    is_daily_total = F.grouping("order_number") == 1
    updates_df = lines.groupingSets(
        [["order_date"], ["order_date", "order_number"]], "order_date", "order_number"
    ).agg(
        *(
            F.when(is_daily_total, agg_expr).alias(name)
            for name, agg_expr in totals.items()
        ),
        (F.isnotnull("order_number") & is_first_seen())
        .cast("bigint")
        .alias("order_count"),
    )

    def stage_batch(batch_df: DataFrame) -> list[StagedChange]:
        # A date's line count only increases, so the row with the highest count has the latest totals.
        latest_totals = (F.max_by(name, "line_count").alias(name) for name in totals)
        combined_df = sink.warehouse.read(DAILY_SALES).unionByName(
            batch_df.drop("order_number")
        )
        daily_df = combined_df.groupBy("order_date").agg(
            *latest_totals, F.sum("order_count").alias("order_count")
        )
        return [sink.warehouse.stage(DAILY_SALES, daily_df)]

    return sink.start(
        "daily_sales", updates_df, stage_batch, mode="update", large_state=True
    )


def monitor_sales_quality(
    sink: WarehouseSink, sales: DataFrame, today: date | None = None
) -> StreamingQuery:
    """Maintain violation counts for each sales quality check, per order month.

    Dates after ``today`` count as future dates. It defaults to the processing date.
    """
    violations = {
        name: CHECKS[check_id].violated(today or F.current_date())
        for name, check_id in _MONITORED_CHECKS.items()
    }
    counts_df = (
        clean_sales(sales)
        .result()
        .withColumns(violations)
        .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(name).alias(name) for name in violations),
            F.count_if(any_of(map(F.col, violations))).alias("failing_lines"),
        )
    )

    def stage_batch(batch_df: DataFrame) -> list[StagedChange]:
        return [sink.warehouse.stage(SALES_QUALITY, batch_df)]

    return sink.start("quality_monitor", counts_df, stage_batch, mode="complete")


@dataclass(frozen=True)
class Job:
    """A streaming job's source table and the callables that prepare it, start it and read its output."""

    source: Table
    start: Callable[[WarehouseSink, DataFrame], StreamingQuery]
    result: Callable[[Warehouse], DataFrame]
    prepare: Callable[[Warehouse, Layer], None] = lambda warehouse, silver: None


def _make_table_reader(table: Table) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: warehouse.read(table)


JOBS = {
    "feed_ingest": Job(FEED_LINES, ingest_feed_lines, ingest_report),
    "latest_customers": Job(
        CUSTOMERS.bronze, keep_customers_current, LIVE_CUSTOMERS.read
    ),
    "sales_dedup": Job(
        SALES.bronze, append_distinct_sales, _make_table_reader(LIVE_SALES)
    ),
    "fact_sales": Job(
        SALES.bronze,
        append_facts,
        _make_table_reader(LIVE_FACT),
        prepare=store_dimensions,
    ),
    "daily_sales": Job(
        SALES.bronze, maintain_daily_sales, _make_table_reader(DAILY_SALES)
    ),
    "quality_monitor": Job(
        SALES.bronze, monitor_sales_quality, _make_table_reader(SALES_QUALITY)
    ),
}
