"""Test persisted data quality findings, sales quarantine, and error bounds of approximate queries."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from cupel import sql
from cupel.plans.gold import Star
from cupel.plans.queries import silver_layer
from cupel.plans.silver import load_silver
from cupel.quality import queries
from cupel.quality.checks import CHECKS
from cupel.quality.gate import (
    QUARANTINED_SALES,
    VALID_SALES,
    validate_and_quarantine_sales,
)
from cupel.quality.profiling import find_heavy_hitters
from cupel.quality.star_checks import check_gold_integrity
from cupel.quality.suite import run_checks, read_findings
from cupel.reports import estimates
from cupel.reports.queries import approx_active_customers, approx_amount_quantiles
from cupel.schemas import FEEDS, LOAD_TIMESTAMP_COLUMN, SALES
from cupel.sources.extracts import AS_OF, TODAY, read_extracts
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    connect_duckdb,
    create_dataframe,
    read_table,
    run_reference_sql,
    write_extracts,
)


def test_valid_data_passes_all_checks(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path,
        crm_cust_info=[(1, "K1", "Ann", "Lee", "M", "F", date(2020, 1, 1))],
        crm_prd_info=[(1, "AB-CD-P1", "Bell", 0, "R", datetime(2020, 1, 1), None)],
        crm_sales_details=[("SO1", "P1", 1, 19000101, 20250101, 20250101, 2, 2, 1)],
        erp_cust_az12=[("NASK1", date(1924, 1, 1), "F")],
        erp_loc_a101=[("K-1", "DE")],
        erp_px_cat_g1v2=[("AB_CD", "Parts", "Bells", "No")],
    )
    results_df = queries.quality_suite(spark, extracts_dir).select(
        "expectation", "result_rows", "passed"
    )
    assert to_multiset(results_df) == {
        ("empty", 0, True): 32,
        ("advisory", 0, True): 6,
        ("review", 1, None): 11,
    }


def test_new_session_reads_original_findings_after_reload(
    spark, warehouse, extracts, tmp_path
):
    load_silver(warehouse, read_extracts(spark, extracts), AS_OF)
    row_counts = dict(
        run_checks(warehouse, None, AS_OF).select("check_id", "result_rows").collect()
    )
    checked_files = warehouse.read(SALES.silver).inputFiles()
    load_silver(
        warehouse, read_extracts(spark, write_extracts(tmp_path)), datetime(2025, 2, 1)
    )

    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root.location)
    silver = silver_layer(spark, extracts)
    findings = {
        check_id: read_findings(reopened_warehouse, check_id).collect()
        for check_id in CHECKS
    }
    assert {check_id: len(rows) for check_id, rows in findings.items()} == row_counts
    assert {
        row[LOAD_TIMESTAMP_COLUMN] for rows in findings.values() for row in rows
    } == {AS_OF}
    assert read_findings(reopened_warehouse, "3.10").inputFiles() == checked_files
    for check_id in ("1.9", "2.9", "3.1", "3.6", "4.4", "4.6", "5.4", "6.5"):
        expected = to_multiset(
            CHECKS[check_id].findings(silver, AS_OF).drop(LOAD_TIMESTAMP_COLUMN)
        )
        assert (
            expected and to_multiset(row[:-1] for row in findings[check_id]) == expected
        )


def get_expected_findings(extracts_dir: str, delivery_date: date) -> dict[str, Counter]:
    """Return each check's reference SQL findings for one archived delivery, as of the following day."""
    connection = connect_duckdb(extracts_dir)
    delivery_sql = f"SELECT * FROM '{extracts_dir}/feed_lines.parquet' WHERE delivery_date = '{delivery_date}'"
    connection.execute(f"CREATE OR REPLACE VIEW feed_lines AS {delivery_sql}")
    for feed in FEEDS:
        connection.execute(f"DROP VIEW {feed.name}")
        connection.execute(
            f"CREATE TABLE {feed.name} AS {sql.statement(f'delivered_{feed.name}')}"
        )

    def fetch_rows(query_name: str, condition: str = "true") -> Counter:
        statement = sql.statement(query_name).replace(
            "2025-01-01", str(delivery_date + timedelta(days=1))
        )
        columns = f"COLUMNS(lambda name: name NOT IN ('{LOAD_TIMESTAMP_COLUMN}', 'sort_position'))"
        return Counter(
            connection.execute(
                f"SELECT {columns} FROM ({statement}) WHERE {condition}"
            ).fetchall()
        )

    standalone_check_ids = [
        "2.8",
        "2.9",
        "3.1",
        "3.2",
        "3.6",
        "3.9",
        "6.3",
        "1.10",
        "2.10",
        "3.10",
        "4.7",
        "5.7",
        "6.5",
    ]
    findings = defaultdict(
        Counter,
        {
            check_id: fetch_rows(f"dq_{CHECKS[check_id].name}")
            for check_id in standalone_check_ids
        },
    )
    multi_check_results = [
        fetch_rows(f"dq_{name}_rules", "layer = 'silver'")
        for name in "customer product demographics location".split()
    ]
    multi_check_results += map(
        fetch_rows,
        "dq_sales_rules dq_category_rules dq_value_lists dq_duplicate_keys".split(),
    )
    for row, count in sum(
        multi_check_results, fetch_rows("dq_erp_customer_exists")
    ).items():
        findings[row[row[0] == "silver"]][row] = count
    return findings


def test_validation_routes_each_sales_line_to_exactly_one_table(
    spark, warehouse, extracts
):
    silver = silver_layer(spark, extracts)
    for _ in range(2):
        validate_and_quarantine_sales(warehouse, silver, AS_OF)
    valid_df = warehouse.read(VALID_SALES)
    quarantined_df = warehouse.read(QUARANTINED_SALES).drop("failed_checks")
    assert to_multiset(valid_df) + to_multiset(quarantined_df) == to_multiset(
        silver[SALES]
    )


def test_review_sample_is_subset_of_sales_stratified_by_year(spark, extracts):
    sales_rows = run_reference_sql(
        extracts, "silver_sales", f"* EXCLUDE ({LOAD_TIMESTAMP_COLUMN})"
    )
    counts_by_year = Counter(row[3] and row[3].year for row in sales_rows)
    sample = queries.review_sample(spark, extracts).collect()
    assert to_multiset(row[:3] for row in sample) == to_multiset(
        (year, index + 1, count)
        for year, count in counts_by_year.items()
        for index in range(min(count, 200))
    )
    assert to_multiset(row[3:] for row in sample) <= to_multiset(sales_rows)


def test_hot_key_estimates_are_within_error_bounds(spark, extracts):
    sales_rows = read_table(extracts, SALES.name)
    keys = (pair for row in sales_rows for pair in zip(SALES.bronze.columns, row[:3]))
    exact_counts = Counter(
        (column, str(key)) for column, key in keys if key is not None
    )
    hot_keys = {
        row[:2]: row[2:] for row in queries.approx_hot_keys(spark, extracts).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(sales_rows)
    } <= set(hot_keys)
    for key, (estimate, total) in hot_keys.items():
        assert (
            total == len(sales_rows)
            and exact_counts[key] >= 0.005 * total
            and abs(estimate - exact_counts[key]) <= 0.005 * total
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(0, 600_000, 1, 12).selectExpr(
        "if(id % 100 = 0, -1, if(id % 201 = 1, -2, id)) AS key"
    )
    (heavy_hitter,) = find_heavy_hitters(keys_df, ["key"]).collect()
    assert (
        heavy_hitter.key_value == "-1"
        and heavy_hitter.estimated_lines == pytest.approx(6_000, abs=600)
    )


def test_active_customer_estimates_are_exact_at_low_cardinality(spark, extracts):
    buyers_by_month = defaultdict(list)
    for month, customer_id in run_reference_sql(
        extracts, "dated_lines", "order_month, customer_id"
    ):
        if customer_id is not None:
            buyers_by_month[month].append(customer_id)

    def count_distinct_buyers(end_month: date, window_months: int) -> int:
        month_offsets = {
            month: 12 * (end_month.year - month.year) + end_month.month - month.month
            for month in buyers_by_month
        }
        return len(
            {
                customer_id
                for month, offset in month_offsets.items()
                if 0 <= offset < window_months
                for customer_id in buyers_by_month[month]
            }
        )

    expected = [
        (
            month,
            len(ids),
            *(
                count_distinct_buyers(month, window_months)
                for window_months in (1, 12, 9_999)
            ),
        )
        for month, ids in buyers_by_month.items()
    ]
    assert to_multiset(approx_active_customers(spark, extracts)) == to_multiset(
        expected
    )


def test_active_customer_estimates_are_accurate_and_deterministic_at_high_cardinality(
    spark,
):
    def collect_estimates(num_partitions: int) -> list:
        sales_df = spark.range(0, 400_000, 1, num_partitions).selectExpr(
            "id % 300001 AS customer_id",
            "make_date(2022 + id div 200000, 1, 1) AS order_date",
        )
        return sorted(
            estimates.estimate_active_customers(
                materialize(estimates.build_buyer_sketches(sales_df, TODAY))
            ).collect()
        )

    _, second_month = monthly_estimates = collect_estimates(7)
    assert monthly_estimates == collect_estimates(1)
    assert second_month[2:] == pytest.approx((200_000, 200_000, 300_001), rel=0.03)


def test_amount_quantiles_are_within_error_bounds(spark, data_root, extracts):
    for extracts_dir in (extracts, str(data_root / "sf0.1")):
        amounts_by_month = defaultdict(list)
        sales_rows = run_reference_sql(
            extracts_dir, "dated_lines", "order_month, amount"
        )
        for month, amount in sorted(
            sales_row for sales_row in sales_rows if sales_row[1] is not None
        ):
            amounts_by_month[month].append(amount)
        result = approx_amount_quantiles(spark, extracts_dir).collect()
        assert len(result) == len(amounts_by_month)
        for row in result:
            amounts = amounts_by_month[row.order_month]
            assert (row.line_count, row.min_amount, row.max_amount) == (
                len(amounts),
                amounts[0],
                amounts[-1],
            )
            for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                ranks = range(
                    bisect_left(amounts, estimate) + 1,
                    bisect_right(amounts, estimate) + 1,
                )
                assert (
                    min(abs(rank - quantile * len(amounts)) for rank in ranks)
                    <= 0.002 * len(amounts) + 1
                )


def test_invalid_star_schema_fails_integrity_check(spark):
    star = Star(
        customers=create_dataframe(spark, "customer_key bigint", [(1,), (1,), (4,)]),
        products=create_dataframe(spark, "product_key bigint", [(1,)]),
        sales=create_dataframe(
            spark,
            "customer_key bigint, product_key bigint",
            [(1, 1), (9, 1), (9, None), (None, 1)],
        ),
    )
    assert to_multiset(check_gold_integrity(star)) == to_multiset(
        [("dim_customers", 3, 1, 2, 2, 1, 1), ("dim_products", 1, 0, 0, 0, 1, 0)]
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.row_count_summary, 6),
        (queries.quality_summary, 11),
        (queries.cleansing_impact, 17),
        (queries.column_profile, 32),
        (queries.approx_hot_keys, 0),
        (queries.quality_history, 0),
        (queries.layer_reconciliation, 0),
    ],
)
def test_empty_tables_are_reported_with_zeros(spark, tmp_path, query, rows):
    result = query(spark, write_extracts(tmp_path)).collect()
    assert len(result) == rows
    assert not any(
        value for row in result for value in row if not isinstance(value, str)
    )
