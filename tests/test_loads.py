"""Test loading from CSV files to the published star schema. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cupel.plans.audit import LOAD_AUDIT, LoadStep, run_audited_load
from cupel.plans.bronze import (
    ACCEPTED_LINES,
    QUARANTINED_LINES,
    MalformedFeedError,
    load_archive,
    load_bronze,
    read_bronze,
)
from cupel.plans.gold import build_star
from cupel.plans.load_log import get_load_volumes
from cupel.plans.publish import EXPORTED_FACT, export_star, publish_gold, read_gold
from cupel.plans.queries import silver_layer
from cupel.plans.refresh import register_in_catalog, refresh_warehouse
from cupel.plans.silver import ImpossibleDateError, load_silver
from cupel.quality.summary import QUALITY_SUMMARY
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEED_LINES,
    FEEDS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Table,
)
from cupel.sources.archive import Delivery
from cupel.sources.extracts import AS_OF
from cupel.sources.feeds import read_feed
from cupel.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    create_dataframe,
    get_physical_plan,
    write_delivery,
)

VALID_LINES = {
    CUSTOMERS: [
        "7,K7, Ann ,Lee,m,,2020-01-01",
        "7,K7,Old,Lee,S,F,2019-01-01",
        "8,K8,Bo,Ek,S,M,",
    ],
    PRODUCTS: [
        "1,AB-CD-P1,Bell,5,R,2020-01-01,",
        "2,AB-CD-P1,Bell,6,R,2021-01-01 08:00:00,",
    ],
    SALES: ["SO1,P1,7,20240105,20240107,20240115,30,2,-10", "SO2,P9,8,0,0,0,,1,4"],
    DEMOGRAPHICS: ["NASK7,1980-05-06,F"],
    LOCATIONS: ["K-7,DE"],
    CATEGORIES: ["AB_CD,Parts,Bells,No"],
}
EXPECTED_STAR_ROWS = [
    ("SO1", 1, "Ann", "Female", "Germany", "Bells", 20),
    ("SO2", 2, "Bo", "Male", None, None, 4),
]
STAR_COLUMNS = (
    "order_number",
    "customer_key",
    "first_name",
    "gender",
    "country",
    "subcategory",
    "sales_amount",
)


@pytest.fixture
def deliver(spark, tmp_path_factory):
    def make_delivery(overrides: dict | None = None) -> Delivery:
        return Delivery.from_folder(
            spark,
            write_delivery(
                tmp_path_factory.mktemp("delivery"), VALID_LINES | (overrides or {})
            ),
        )

    return make_delivery


def collect_statuses(audit) -> list[str]:
    return [row.status for row in audit.orderBy("step").collect()]


def test_columns_are_read_by_position_regardless_of_header_and_line_endings(
    spark, settings, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", "300")
    rows = [(f"K{i}", "US") for i in range(100)]
    (tmp_path / "split.csv").write_text("\n".join(["a,b", *map(",".join, rows)]))
    (tmp_path / "windows.csv").write_bytes(
        '\ufeffCID,CNTRY\r\n K1 ,"US\r\n\r\n#2,\r\n'.encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"anything\ncid,cntry\n"))
    (tmp_path / "header.csv").write_text("cid,cntry\n")
    expected = [*rows, (" K1 ", '"US'), ("#2", None), ("cid", "cntry")]
    assert to_multiset(
        read_feed(spark, [str(tmp_path)], LOCATIONS.bronze)
    ) == to_multiset(expected)


@pytest.mark.parametrize("first_line", ["", " ", "\ufeff", "\ufeffCID,CNTRY", "K0,FR"])
def test_first_line_is_skipped_regardless_of_content(
    spark, settings, tmp_path, first_line
):
    """These settings would normally pack all files into a single input partition."""
    settings("spark.sql.files.openCostInBytes", "1")
    settings("spark.sql.files.minPartitionNum", "1")
    settings("spark.sql.files.maxPartitionNum", "1")
    content = f"{first_line}\nK1,US\nK2,DE\n".encode()
    for i in range(3):
        (tmp_path / f"{i}.csv").write_bytes(content)
        (tmp_path / f"{i}.csv.gz").write_bytes(gzip.compress(content))
    df = read_feed(spark, [str(tmp_path)], LOCATIONS.bronze)
    assert get_physical_plan(df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(df)
    assert to_multiset(df) == to_multiset([("K1", "US"), ("K2", "DE")] * 6)


@pytest.mark.parametrize("split_bytes", ["128MB", "100"])
def test_rejects_are_traceable_to_file_and_line_from_another_session(
    spark, settings, warehouse, deliver, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = [
        "x" * 250 if line_no % 13 == 0 else "" if line_no % 5 == 0 else f"K{line_no},US"
        for line_no in range(2, 90)
    ]
    deliveries = [deliver({LOCATIONS: lines}), deliver({LOCATIONS: lines[:12]})]
    for delivery in deliveries:
        load_bronze(warehouse, delivery, strict=False, feeds=[LOCATIONS])
    other_session = spark.newSession()
    files = [delivery.paths[LOCATIONS][0] for delivery in deliveries]
    rejects = other_session.sql(
        f"SELECT file_path, line_no FROM {warehouse.catalog.prefix}quarantine.feed_lines"
    )
    assert to_multiset(rejects) == to_multiset(
        [*((files[0], line_no) for line_no in range(13, 90, 13)), (files[1], 13)]
    )
    assert to_multiset(
        get_load_volumes(other_session, warehouse.catalog.prefix).drop(
            "batch", "table_name"
        )
    ) == to_multiset(
        [
            (72, 66, 6, None, files[0], 13, "field_count"),
            (10, 9, 1, -57, files[1], 13, "field_count"),
        ]
    )


def test_strict_read_fails_even_when_all_columns_are_pruned(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("cid,bdate,gen\nK1,2023-02-30,M\n")
    with pytest.raises(PySparkException, match="bad_date"):
        read_feed(spark, [str(tmp_path)], DEMOGRAPHICS.bronze).count()


def test_malformed_feed_aborts_bronze_load_and_preserves_remaining_tables(
    warehouse, deliver
):
    load_bronze(warehouse, deliver())
    malformed_delivery = deliver(
        {CUSTOMERS: [], SALES: [*VALID_LINES[SALES][:1], " "], LOCATIONS: []}
    )
    audit = load_bronze(warehouse, malformed_delivery, on_error="report")
    assert collect_statuses(audit) == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert [read_bronze(warehouse)[feed].count() for feed in FEEDS] == [
        0,
        2,
        2,
        1,
        1,
        1,
    ]
    quarantined = warehouse.read(QUARANTINED_LINES).select(
        "feed", "reason", "line_text"
    )
    assert to_multiset(quarantined) == to_multiset([(SALES.name, "field_count", " ")])

    batch_summary = (
        warehouse.read(LOAD_AUDIT)
        .filter((F.col("batch") == malformed_delivery.label) & F.isnull("step"))
        .first()
    )
    assert (
        batch_summary.status,
        batch_summary.error_class,
        batch_summary.rows_written,
    ) == ("failed", "MalformedFeedError", 2)
    assert batch_summary.duration_ms > 0
    with pytest.raises(MalformedFeedError):
        load_bronze(warehouse, malformed_delivery, feeds=[SALES])


def test_load_fails_fast_without_waiting_for_later_steps(spark, warehouse):
    def raise_read_error():
        raise OSError("unreadable")

    def build_long_running_query():
        return spark.range(10**15).filter("xxhash64(id) = 0")

    first, second = (
        Table(f"test.{name}", {"id": "bigint"}) for name in ("first", "second")
    )
    steps = [
        LoadStep.writing(warehouse, first, raise_read_error),
        LoadStep.writing(warehouse, second, build_long_running_query),
    ]
    assert collect_statuses(
        run_audited_load(warehouse, "test", "batch", steps, on_error="report")
    ) == ["failed", "skipped"]


def test_missing_file_raises_instead_of_loading_empty_table(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="cust_info"):
        load_bronze(warehouse, Delivery.from_folder(spark, str(tmp_path)), strict=False)


def test_accepted_archive_lines_are_parsed_and_stored_by_delivery(spark, warehouse):
    delivery_date = date(2024, 12, 31)
    lines = ["header", "K1,1980-05-06,", "K2,yesterday,M"]
    rows = [
        ("f", line_no, delivery_date, DEMOGRAPHICS.name, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    archive = create_dataframe(spark, FEED_LINES.schema, rows)
    assert to_multiset(
        load_archive(warehouse, archive).select("line_no", "reason")
    ) == to_multiset([(3, "bad_date")])
    stored = warehouse.read(ACCEPTED_LINES[DEMOGRAPHICS])
    assert to_multiset(stored) == to_multiset(
        [("K1", date(1980, 5, 6), None, "f", 2, delivery_date, DEMOGRAPHICS.name)]
    )


def test_resumed_silver_load_keeps_completed_tables_and_matches_uninterrupted_load(
    spark, warehouse, deliver
):
    load_bronze(warehouse, deliver({SALES: ["SO1,P1,7,20230230,0,0,1,1,1"]}))
    bronze = read_bronze(warehouse)
    with pytest.raises(ImpossibleDateError, match="20230230"):
        load_silver(warehouse, bronze, AS_OF, strict=True)
    customer_files = warehouse.read(CUSTOMERS.silver).inputFiles()
    assert (
        warehouse.read(LOAD_AUDIT)
        .filter("error_class = 'ImpossibleDateError' AND step = 3")
        .count()
        == 1
    )

    audit = load_silver(warehouse.reopened(), bronze, resume=True)
    assert collect_statuses(audit) == [
        "kept",
        "kept",
        "loaded",
        "loaded",
        "loaded",
        "loaded",
    ]
    assert warehouse.read(CUSTOMERS.silver).inputFiles() == customer_files
    reference_warehouse = Warehouse.temporary(spark)
    load_silver(reference_warehouse, bronze, AS_OF)
    assert all(
        to_multiset(warehouse.read(feed.silver))
        == to_multiset(reference_warehouse.read(feed.silver))
        for feed in FEEDS
    )


def test_refresh_is_idempotent(warehouse, deliver, settings):
    settings("spark.sql.session.timeZone", "Pacific/Apia")
    for recreate in (False, True):
        audit = refresh_warehouse(warehouse, deliver(), AS_OF, recreate=recreate)
        assert to_multiset(audit.select("status")) == to_multiset([("loaded",)] * 16)
        assert to_multiset(read_gold(warehouse).facts(*STAR_COLUMNS)) == to_multiset(
            EXPECTED_STAR_ROWS
        )
    assert (
        dict(warehouse.read(QUALITY_SUMMARY).collect())["Orphan Sales Product Keys"]
        == 1
    )

    with_empty_catalog = Warehouse(
        warehouse.spark, warehouse.root.location, prefix="relisted_"
    )
    register_in_catalog(with_empty_catalog)
    assert warehouse.spark.table("relisted_silver.crm_sales_details").first()[
        LOAD_TIMESTAMP_COLUMN
    ] == datetime(2025, 1, 1)
    assert warehouse.spark.table("relisted_gold.fact_sales").count() == len(
        EXPECTED_STAR_ROWS
    )
    assert (
        warehouse.spark.table("relisted_audit.loads").filter("step IS NOT NULL").count()
        == 32
    )


def test_gold_views_are_published_atomically(spark, warehouse, extracts):
    def count_view_rows() -> list[int]:
        star = read_gold(warehouse)
        return [star.customers.count(), star.products.count(), star.sales.count()]

    silver = silver_layer(spark, extracts)
    publish_gold(warehouse, silver)
    initial_counts = count_view_rows()
    filtered_silver = silver.replacing(
        {CUSTOMERS: silver[CUSTOMERS].filter("cst_id > 100")}
    )
    failing_silver = filtered_silver.replacing(
        {
            SALES: silver[SALES].withColumn(
                "sls_price", F.raise_error("lost").cast("bigint")
            )
        }
    )
    with pytest.raises(PySparkException):
        publish_gold(warehouse, failing_silver)
    assert count_view_rows() == initial_counts

    publish_gold(warehouse, filtered_silver)
    assert count_view_rows()[0] < initial_counts[0]
    assert get_physical_plan(read_gold(warehouse).sales).count("FileScan") == 1


def test_export_overwrites_previous_output_and_partitions_by_year(
    spark, warehouse, extracts
):
    silver = silver_layer(spark, extracts)
    for years in ("2021, 2022", "2022, 2023"):
        sales = silver[SALES].filter(f"year(sls_order_dt) IN ({years})")
        export_star(warehouse, build_star(silver.replacing({SALES: sales})))
    exported = spark.table(warehouse.catalog.name(EXPORTED_FACT.name))
    assert {file.split("/")[-2] for file in exported.inputFiles()} == {
        "order_year=2022",
        "order_year=2023",
    }
    assert to_multiset(exported) == to_multiset(warehouse.read(EXPORTED_FACT))


def test_export_assigns_sequential_keys_with_skewed_order_numbers(
    spark, warehouse, extracts
):
    silver = silver_layer(spark, extracts)
    sales = silver[SALES].withColumns(
        {"sls_ord_num": F.lit("SO1"), "sls_order_dt": F.lit(date(2024, 1, 1))}
    )
    export_star(warehouse, build_star(silver.replacing({SALES: sales})))
    keys = sorted(
        row.sales_key
        for row in warehouse.read(EXPORTED_FACT).select("sales_key").collect()
    )
    assert len(keys) >= sales.count() and keys == list(range(1, len(keys) + 1))
