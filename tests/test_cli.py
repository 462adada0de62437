"""Test CLI commands by running them in sequence against a single warehouse directory."""

from __future__ import annotations

import uuid

import pytest

from cupel import cli
from cupel.schemas import CUSTOMERS, PRODUCTS, SALES
from tests.support import write_delivery, write_extracts, write_table

# Synthetic test data.
LINES = {
    CUSTOMERS: ["7,K7,Ann,Lee,M,F,2020-01-01"],
    PRODUCTS: ["1,AB-CD-P1,Bell,5,R,2020-01-01,"],
    SALES: ["SO1,P1,7,20240105,20240107,20240115,20,2,10", "SO2,P9,7,0,0,0,,1,4"],
}


class CliRunner:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.prefix = f"cli_{uuid.uuid4().hex}_"

    def status(self, *args: str) -> int:
        common_args = [
            "--warehouse",
            str(self.folder / "warehouse"),
            "--prefix",
            self.prefix,
            "--as-of",
            "2025-01-01",
        ]
        return cli.main([*args, *common_args])

    def rows(self, *args: str) -> list:
        output_path = str(self.folder / uuid.uuid4().hex)
        assert self.status(*args, "--output", output_path) == 0
        return self.spark.read.parquet(output_path).collect()


@pytest.fixture
def shell(spark, tmp_path) -> CliRunner:
    return CliRunner(spark, tmp_path)


def line(order_number: str, amount: int) -> tuple:
    return (order_number, "P1", 7, 20240105, 0, 0, amount, 1, amount)


def test_layers_are_loaded_checked_and_reported(shell, tmp_path):
    delivery = write_delivery(tmp_path / "delivery", LINES)
    for command in (["create"], ["bronze", delivery], ["silver"], ["gold"]):
        assert shell.status(*command) == 0
    assert shell.status("check") == 1
    assert [row.sls_prd_key for row in shell.rows("findings", "3.1")] == ["P9"]
    assert shell.rows("report", "kpis")[0].total_sales == 24
    assert (
        shell.rows(
            "sql",
            f"SELECT sum(sales_amount) AS total FROM {shell.prefix}gold.fact_sales",
        )[0].total
        == 24
    )
    assert (
        sum(
            row.rows_written
            for row in shell.rows("report", "loads")
            if "bronze" in row.table_name
        )
        == 4
    )

    shell.status(
        "increment",
        write_extracts(tmp_path / "full", crm_sales_details=[line("SO1", 5)]),
        "monday",
        "--full",
    )
    shell.status(
        "increment",
        write_extracts(tmp_path / "later", crm_sales_details=[line("SO2", 8)]),
        "tuesday",
    )
    assert shell.rows("report", "kpis", "--merged")[0].total_sales == 13


def test_reports_read_merged_extracts(shell, tmp_path):
    full_extract = write_extracts(
        tmp_path / "full", crm_sales_details=[line("SO1", 5), line("SO2", 7)]
    )
    shell.status("merge", full_extract, "monday", "--full")
    shell.status(
        "merge",
        write_extracts(tmp_path / "later", crm_sales_details=[line("SO2", 8)]),
        "tuesday",
    )
    assert [
        row.total_sales for row in shell.rows("report", "daily-trend", "--merged")
    ] == [13]


def test_stream_processes_only_new_files_on_each_run(shell, tmp_path):
    for file_number, expected_total in ((1, 5), (2, 10)):
        write_table(
            tmp_path / "landing" / f"{file_number}.parquet",
            SALES.name,
            [line("SO1", 5)],
        )
        (daily_row,) = shell.rows("stream", "daily_sales", str(tmp_path / "landing"))
        assert (daily_row.order_count, daily_row.total_sales) == (1, expected_total)


def test_layer_build_fails_when_upstream_layer_is_not_loaded(shell):
    for command in ("gold", "silver"):
        with pytest.raises(LookupError, match="has not been loaded"):
            shell.status(command)
