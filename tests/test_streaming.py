"""Test that streaming jobs match batch results despite out-of-order rows and two crashes."""

from __future__ import annotations

import random

import pytest

from cupel.plans.queries import silver_layer
from cupel.sources import compaction
from cupel.sources.warehouse import Warehouse
from cupel.streaming import jobs
from cupel.streaming.sink import WarehouseSink
from cupel.streaming.source import replay, watch_folder
from tests.support import TABLES, read_table, count_rows_on_disk, write_table


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a crash just before or just after committing the first batch."""

    def __init__(self, warehouse: Warehouse, after_commit: bool):
        super().__init__(
            warehouse.spark, warehouse.root.location, warehouse.catalog.prefix
        )
        self.after_commit = after_commit

    def commit(self, *changes, marks=None):
        if self.after_commit or not changes:
            super().commit(*changes, marks=marks)
        if changes:
            raise InterruptedError("crashed")


def test_replay_splits_single_file_into_micro_batches(spark, warehouse, extracts):
    batch_sizes = []

    def record_batch_size(batch_df):
        batch_sizes.append(batch_df.count())
        return []

    stream_df = replay(
        spark, f"{extracts}/crm_cust_info.parquet", TABLES["crm_cust_info"]
    )
    WarehouseSink(warehouse).start(
        "counting", stream_df, record_batch_size
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(
        read_table(extracts, "crm_cust_info")
    )


def test_quality_monitor_validates_dates_against_arrival_date(
    spark, warehouse, tmp_path
):
    sales_rows = [
        ("SO1", "P1", 1, order_date, 0, 0, 1, 1, 1)
        for order_date in (20250102, 99991231)
    ]
    write_table(tmp_path / "lines.parquet", "crm_sales_details", sales_rows)
    stream_df = watch_folder(spark, str(tmp_path), TABLES["crm_sales_details"])
    jobs.monitor_sales_quality(
        WarehouseSink(warehouse, partitions=1), stream_df
    ).awaitTermination()
    monthly_metrics = warehouse.read(jobs.SALES_QUALITY).collect()
    assert {row.order_month.year: row.bad_date_range for row in monthly_metrics} == {
        2025: 0,
        9999: 1,
    }


def test_customer_stream_writes_incrementally_and_auto_compacts(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_WRITES", 3)

    def ingest_batches(*batches: range) -> None:
        for ids in batches:
            records = [(id_, f"K{id_}", "Ann", "Lee", "M", "F", None) for id_ in ids]
            write_table(tmp_path / f"{ids.start}.parquet", "crm_cust_info", records)
        stream_df = watch_folder(
            spark, str(tmp_path), TABLES["crm_cust_info"], files_per_batch=1
        )
        jobs.keep_customers_current(
            WarehouseSink(warehouse, partitions=1), stream_df
        ).awaitTermination()

    ingest_batches(range(1_000), range(1, 1_000, 100), range(2, 1_000, 100))
    assert count_rows_on_disk(warehouse.root.path("data")) == 1_020
    ingest_batches(range(3, 1_000, 100))
    assert len(warehouse.folders(jobs.LIVE_CUSTOMERS.log)) <= 3
    assert dict(
        jobs.LIVE_CUSTOMERS.read(warehouse).groupBy("records_seen").count().collect()
    ) == {1: 970, 2: 30}
