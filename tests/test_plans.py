"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pytest

from cupel.plans import queries as layers
from cupel.plans.silver import load_silver
from cupel.quality import queries as quality
from cupel.quality import single_checks
from cupel.quality.suite import run_checks
from cupel.reports import queries as reports
from cupel.schemas import CATEGORIES, DEMOGRAPHICS, LOCATIONS, SALES
from cupel.sources.extracts import AS_OF, read_extracts
from tests.support import to_multiset, get_physical_plan, run_reference_sql


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings("spark.sql.maxMetadataStringLength", "10000")


def get_sales_scan_columns(df, written_plans: Sequence[str] = ()) -> list[set[str]]:
    """Return the columns read by each scan of the sales table."""
    schemas = re.findall(
        r"ReadSchema: struct<(sls_.*)>",
        "\n".join([get_physical_plan(df), *written_plans]),
    )
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in schemas
        if "key_set" not in schema
    ]


@pytest.mark.parametrize(
    "feed", [SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES], ids=lambda feed: feed.name
)
def test_row_wise_cleaning_needs_no_shuffle(spark, extracts, feed):
    assert "Exchange" not in get_physical_plan(
        layers.silver_layer(spark, extracts)[feed]
    )


def test_report_prunes_unused_columns(spark, extracts):
    assert get_sales_scan_columns(reports.repeat_purchase_gaps(spark, extracts)) == [
        {"sls_cust_id", "sls_order_dt"}
    ]


def test_predicate_on_unchanged_column_is_pushed_down(spark, extracts):
    assert "LessThan(sls_quantity,1)" in get_physical_plan(
        single_checks.dq_sales_quantity(spark, extracts)
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.dq_sales_rules,
        quality.column_profile,
        quality.layer_reconciliation,
        reports.sales_by_demographics,
        reports.business_kpis,
        reports.category_rollup,
    ],
)
def test_multi_metric_query_scans_sales_once(spark, extracts, written_plans, query):
    assert len(get_sales_scan_columns(query(spark, extracts), written_plans)) == 1


@pytest.mark.parametrize(
    "query",
    [quality.layer_reconciliation, reports.business_kpis, reports.category_rollup],
)
def test_sales_are_aggregated_before_large_dimension_join(
    spark, extracts, like_a_cluster, written_plans, query
):
    plans = [get_physical_plan(query(spark, extracts)), *written_plans]
    (sales_plan,) = (plan for plan in plans if "ReadSchema: struct<sls_" in plan)
    assert (
        not re.search("SortMergeJoin|ShuffledHashJoin", sales_plan)
        and "partial_sum" in sales_plan
    )


def test_quality_checks_scan_stored_sales_twice(
    spark, warehouse, extracts, written_plans
):
    load_silver(warehouse, read_extracts(spark, extracts), AS_OF)
    written_plans.clear()
    assert (
        len(get_sales_scan_columns(run_checks(warehouse, None, AS_OF), written_plans))
        == 2
    )


def test_export_writes_fact_table_once(spark, extracts, written_plans):
    layers.fact_sales_export(spark, extracts)
    assert sum("shipping_date" in plan for plan in written_plans) == 1


def test_year_filter_prunes_export_partitions(spark, extracts):
    plan = get_physical_plan(
        layers.fact_sales_export(spark, extracts).filter("order_year = 2023")
    )
    assert re.search(r"PartitionFilters: \[[^]]*order_year#\d+ = 2023", plan)


@pytest.mark.parametrize(
    "query",
    [
        layers.fact_sales,
        quality.sales_quarantine,
        reports.sales_margin_as_of,
        reports.customer_rfm,
    ],
)
def test_query_does_not_require_broadcasting_dimensions(
    spark, extracts, like_a_cluster, query
):
    result_df = query(spark, extracts)
    assert not re.search(
        r"BroadcastExchange.*\n(?!.*LocalTableScan)", get_physical_plan(result_df)
    )
    assert to_multiset(result_df) == to_multiset(
        run_reference_sql(extracts, query.__name__)
    )
