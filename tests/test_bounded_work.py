"""Test that shuffle volume and per-task data stay bounded without changing results. All data is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.identity import resolution
from cupel.incremental import sales
from cupel.incremental.keyed import KeyedTable
from cupel.learning import recommendations, voting
from cupel.operators import skew
from cupel.plans.gold import Star
from cupel.plans.queries import silver_layer
from cupel.quality import gate, suite
from cupel.reports import queries as reports
from cupel.schemas import SALES
from cupel.sources.extracts import AS_OF, TODAY
from cupel.sources.scratch import materialize
from tests.support import (
    to_multiset,
    create_dataframe,
    get_physical_plan,
    run_reference_sql,
    write_extracts,
)


def test_recommendations_match_brute_force_voting_and_scoring(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(recommendations, "_PLACES_PER_ROW", 8)
    monkeypatch.setattr(voting, "_COUNTERS_PER_BLOCK", 60)
    rng = random.Random(0)
    purchases = {
        customer: set(rng.sample(range(10, 50), rng.choice([1, 3, 8, 9, 38])))
        for customer in range(60)
    }
    buyer_counts = Counter(item for items in purchases.values() for item in items)
    group_by_item = {
        item: rank % 4
        for rank, item in enumerate(
            sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item)), 1
        )
    }

    def find_best_group(item: int) -> int:
        votes = Counter()
        for items in (items for items in purchases.values() if item in items):
            for other in items:
                votes[group_by_item[other]] += (other != item) * (10**8 // len(items))
        other_counts = Counter(
            group_by_item[other] for other in buyer_counts.elements() if other != item
        )
        return max(
            votes,
            key=lambda group: (
                votes[group]
                - votes.total() * (other_counts[group] / buyer_counts.total()),
                group,
            ),
        )

    group_by_item = {item: find_best_group(item) for item in group_by_item}
    group_totals = Counter(group_by_item[item] for item in buyer_counts.elements())
    expected = []
    for customer, items in purchases.items():
        group_counts = Counter(group_by_item[item] for item in items)
        affinity = {
            group: (group_counts[group] / total + 8 / buyer_counts.total())
            / (len(items) + 8)
            for group, total in group_totals.items()
        }
        ranked = sorted(
            (-buyer_counts[item] * affinity[group_by_item[item]], item)
            for item in set(buyer_counts) - items
        )
        expected += [
            (customer, rank, f"P{item}", -score)
            for rank, (score, item) in enumerate(ranked[:3], 1)
        ]

    rows = [
        (customer, f"P{item}", date(2024, 1, 1))
        for customer, items in purchases.items()
        for item in items
    ]
    sales_df = create_dataframe(
        spark, "customer_id bigint, product_number string, order_date date", rows
    )
    actual = recommendations.recommend_products(
        sales_df, TODAY, count=3, groups=4, passes=1
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert not any("explode(taste" in plan for plan in written_plans)


def test_most_fact_rows_avoid_shuffle_when_dimensions_exceed_broadcast_threshold(
    spark, settings
):
    def build_skewed_key_expr(step: int, name: str) -> str:
        return f"CASE WHEN id % 101 = {step} THEN NULL WHEN id % {step} = 0 THEN id % 9000 ELSE id % 50 END AS {name}"

    def make_dimension(key: str, attribute: str) -> DataFrame:
        return materialize(
            spark.range(0, 8010, 1, 1).selectExpr(
                f"id % 8000 {key}", f"xxhash64(id) {attribute}"
            )
        )

    customers = make_dimension("customer_key", "country")
    products = make_dimension("product_key", "cost")
    join_key_exprs = [
        build_skewed_key_expr(7, "customer_key"),
        build_skewed_key_expr(11, "product_key"),
    ]
    sales_df = materialize(
        spark.range(0, 40_000, 1, 1).selectExpr(
            "xxhash64(id) AS price", *join_key_exprs
        )
    )
    columns = ["price", "customer_key", "country", "product_key", "cost"]
    expected = to_multiset(
        sales_df.join(customers, "customer_key", "left")
        .join(products, "product_key", "left")
        .select(columns)
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "20k")
    facts = Star(customers, products, sales_df).facts(*columns)
    assert to_multiset(facts) == expected
    assert count_shuffled_rows(facts, "price") < 0.3 * 40_000


def count_shuffled_rows(collected_df: DataFrame, column: str) -> int:
    """Count the rows written by shuffles that include the column. The DataFrame must already have been collected."""
    row_count = 0
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        ):
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return row_count


def test_change_log_above_broadcast_threshold_does_not_shuffle_base_table(
    spark, warehouse, like_a_cluster
):
    table = KeyedTable("test.values", {"id": "bigint", "value": "bigint"}, "id")
    warehouse.commit(
        *table.stage_all(warehouse, spark.range(5000).selectExpr("id", "id AS value"))
    )
    updates_df = spark.range(50).selectExpr("id", "-1 AS value")
    warehouse.commit(
        table.stage_upsert(warehouse, updates_df, cleared=spark.range(50, 100))
    )
    actual = table.read(warehouse)
    assert to_multiset(actual) == to_multiset(
        [(id_, -1) for id_ in range(50)] + [(id_, id_) for id_ in range(100, 5000)]
    )
    assert count_shuffled_rows(actual, "value") < 500


def make_file_count_probe_lines(spark, warehouse) -> DataFrame:
    """Generate order lines in one task, with quantity set to the warehouse's file count as each batch is produced."""
    root = Path(urlparse(warehouse.root.location).path)

    def generate_batches(_):
        for _ in range(40):
            file_count = len(list(root.rglob("*.parquet")))
            yield pa.record_batch(
                {
                    "sls_ord_num": ["x" * 2000] * 500,
                    "sls_quantity": pa.array([file_count] * 500, "int32"),
                }
            )

    probe_df = spark.range(0, 1, 1, 1).mapInArrow(
        generate_batches, "sls_ord_num string, sls_quantity int"
    )
    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in SALES.cleaned_types.items()
        if name not in probe_df.columns
    }
    return probe_df.withColumns(
        null_columns | {"sls_cust_id": F.length("sls_ord_num").cast("bigint")}
    )


def test_quality_gate_starts_writing_before_input_is_fully_read(
    spark, warehouse, tmp_path
):
    silver = silver_layer(spark, write_extracts(tmp_path)).replacing(
        {SALES: make_file_count_probe_lines(spark, warehouse)}
    )
    gate.validate_and_quarantine_sales(warehouse, silver, AS_OF)
    assert to_multiset(
        warehouse.read(gate.QUARANTINED_SALES).selectExpr(
            "count(*)", "max(sls_quantity)"
        )
    ) == to_multiset([(20_000, 1)])


def test_value_frequencies_are_added_without_expanding_rows_per_field(
    spark, written_plans
):
    columns = [
        "key",
        "first_name",
        "last_name",
        "birthdate",
        "gender",
        "erp_gender",
        "country",
    ]
    schema = ", ".join(["profile bigint", *(f"{name} string" for name in columns)])
    rows = [
        (id_, f"K{id_}", name, None, None, "F", None, "US")
        for id_, name in enumerate(["Ann", "ANN", "Bo"])
    ]
    customers_df = create_dataframe(spark, schema, rows).withColumn(
        "vacancy", F.lit(True)
    )
    unmatched_df = create_dataframe(
        spark, schema, [(9, "K0", None, None, None, None, "M", "US")]
    )
    customer_freq_df, unmatched_freq_df = resolution._add_value_frequencies(
        customers_df, unmatched_df, 3
    )
    frequency_columns = ["profile", "key_share", "first_name_share", "gender_share"]
    assert to_multiset(customer_freq_df.select(frequency_columns)) == to_multiset(
        [(0, 0.5, 0.5, 0.75), (1, 0.25, 0.5, 0.75), (2, 0.25, 0.25, 0.75)]
    )
    assert to_multiset(
        resolution._select_pair_side(unmatched_freq_df, "a", ["gender", "country"])
    ) == to_multiset([(9, "m", "us", 0.25, 0.99)])
    assert not any("Expand" in plan for plan in written_plans)


def test_pending_sales_are_written_before_input_is_fully_read(spark, warehouse):
    sales.route_sales_by_customer_match(
        warehouse,
        make_file_count_probe_lines(spark, warehouse),
        spark.range(3).toDF("cst_id"),
    )
    assert to_multiset(
        warehouse.read(sales.PENDING_SALES).selectExpr("count(*)", "max(sls_quantity)")
    ) == to_multiset([(20_000, 1)])


def test_sales_are_routed_without_broadcasting_all_customers(
    spark, warehouse, monkeypatch, written_plans
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    customers = create_dataframe(
        spark, "cst_id bigint", [(id_,) for id_ in (None, 7, *range(200))]
    )
    matched_ids = [0, 7, 7, 199]
    unmatched_ids = [None, None, -1, 200, 200]
    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in SALES.cleaned_types.items()
        if name != "sls_cust_id"
    }
    sales_df = create_dataframe(
        spark, "sls_cust_id bigint", [(id_,) for id_ in matched_ids + unmatched_ids]
    ).withColumns(null_columns)
    sales.route_sales_by_customer_match(warehouse, sales_df, materialize(customers))
    assert to_multiset(
        warehouse.read(sales.MATCHED_SALES).select("sls_cust_id")
    ) == to_multiset((id_,) for id_ in matched_ids)
    assert to_multiset(
        warehouse.read(sales.PENDING_SALES).select("sls_cust_id")
    ) == to_multiset((id_,) for id_ in unmatched_ids)
    (routing_plan,) = (plan for plan in written_plans if "sls_ord_num" in plan)
    assert "cst_id" not in routing_plan and "hashpartitioning" not in routing_plan


@pytest.fixture
def trade(tmp_path, monkeypatch) -> str:
    """Write extracts sized for dozens of tasks, with nulls, a hot product pair and a heavily duplicated order line."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    rng = random.Random(1)
    items = [None, *(f"P{i}" for i in range(12))]
    customer_ids = [None, *range(30)]
    quantities = [2, None]
    keys = [
        (
            f"SO{line // 5}" if line % 41 else None,
            *map(rng.choice, (items, customer_ids)),
        )
        for line in range(1000)
    ]
    keys += [
        (f"SO{order}", item, 1) for order in range(200, 350) for item in ("P0", "P1")
    ] + [("SO0", "P0", 1)] * 150
    return write_extracts(
        tmp_path,
        crm_sales_details=[
            (*key, 20240101 + rng.randrange(9), 0, 0, 6, rng.choice(quantities), 3)
            for key in keys
        ],
        crm_cust_info=[
            (id_, f"K{id_}", "Ann", "Lee", "M", "F", None) for id_ in range(1, 35)
        ],
        crm_prd_info=[
            (id_, f"AB-CD-P{id_}", "Bell", 1, "R", None, None) for id_ in range(11)
        ],
    )


def max_grouping_tasks(plans: list[str], keys_pattern: str) -> int:
    """Return the largest partition count of any explicit hash repartition on the grouping keys, or 0 if none."""
    pattern = rf"hashpartitioning\({keys_pattern}, (\d+)\), REPARTITION_BY_NUM"
    return max(
        map(int, re.findall(pattern, re.sub(r"#\d+L?", "", "\n".join(plans)))),
        default=0,
    )


def test_basket_pairs_are_counted_in_bounded_tasks(spark, trade, written_plans):
    assert to_multiset(reports.basket_pairs(spark, trade)) == to_multiset(
        run_reference_sql(trade, "basket_pairs")
    )
    assert (
        max_grouping_tasks(written_plans, "item, partner") > 20
        and max_grouping_tasks(written_plans, "basket") > 20
    )


def test_larger_itemsets_are_counted_in_bounded_tasks(spark, trade, written_plans):
    itemsets_df = reports.frequent_product_sets(spark, trade)
    assert (
        to_multiset(itemsets_df)
        == to_multiset(run_reference_sql(trade, "frequent_product_sets"))
        and not itemsets_df.filter("set_size > 2").isEmpty()
    )
    assert (
        sum(max_grouping_tasks([plan], "item, partner") > 10 for plan in written_plans)
        >= 2
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_itemsets_are_extended_in_bounded_tasks(
    spark, trade, settings, written_plans, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    itemsets_df = reports.frequent_product_sets(spark, trade)
    assert max_grouping_tasks(written_plans, "basket, stem") > 20
    pair_extension_plan = next(
        plan for plan in written_plans if max_grouping_tasks([plan], "basket, stem")
    )
    assert (
        min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", pair_extension_plan)))
        > 20
    )
    assert max_grouping_tasks([get_physical_plan(itemsets_df)], "items") > 1
    if broadcast_limit == "-1":
        assert max_grouping_tasks(written_plans, "item(?:, _left_salt)?") > 20
        assert (
            max_grouping_tasks(written_plans, "stem, item, partner(?:, _left_salt)?")
            > 20
        )
    assert to_multiset(itemsets_df) == to_multiset(
        run_reference_sql(trade, "frequent_product_sets")
    )


def test_customers_are_aggregated_in_bounded_tasks(spark, trade):
    report = reports.customer_report(spark, trade)
    assert max_grouping_tasks([get_physical_plan(report)], "customer_key") > 20
    assert to_multiset(report) == to_multiset(
        run_reference_sql(trade, "customer_report")
    )


def test_products_are_aggregated_in_bounded_tasks(spark, trade):
    report = reports.product_report(spark, trade)
    assert max_grouping_tasks([get_physical_plan(report)], "product_key") > 20
    assert to_multiset(report) == to_multiset(
        run_reference_sql(trade, "product_report")
    )


def test_duplicate_order_lines_are_counted_in_bounded_tasks(
    spark, trade, written_plans
):
    keys = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    reference_rows = run_reference_sql(trade, "silver_sales", ", ".join(keys))
    get_counts, row_count = suite._count_by_keys(
        silver_layer(spark, trade)[SALES], SALES
    )
    assert to_multiset(get_counts(*keys)) == to_multiset(
        (*row, count) for row, count in Counter(reference_rows).items() if count > 1
    )
    assert to_multiset(get_counts("sls_cust_id")) == to_multiset(
        Counter(row[2] for row in reference_rows).items()
    ) and row_count == len(reference_rows)
    assert (
        max_grouping_tasks(written_plans, "sls_prd_key, sls_cust_id, sls_ord_num") > 20
    )
