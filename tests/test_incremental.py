"""Incremental loads write only affected data, are idempotent, and recover from interruptions."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from functools import partial

import pytest

from cupel.incremental import customers, layer, products, sales, star
from cupel.incremental.keyed import KeyedTable
from cupel.plans.gold import Star, build_star
from cupel.plans.silver import clean_customers, clean_sales, load_silver
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Layer,
)
from cupel.sources import compaction
from cupel.sources.extracts import AS_OF, read_extracts, read_later_extract
from cupel.sources.warehouse import Warehouse
from tests.support import to_multiset, create_dataframe, count_rows_on_disk


def make_customer_records(spark, *rows):
    """Build bronze customer records from (id, name, year) tuples."""
    records = [
        (id_, f"K{id_}", name, "Lee", "M", "F", year and date(year, 1, 1))
        for id_, name, year in rows
    ]
    return create_dataframe(spark, CUSTOMERS.bronze.schema, records)


def make_product_versions(spark, *rows):
    """Build bronze product versions from (id, product number, start year) tuples."""
    records = [
        (id_, key and f"AB-CD-{key}", "Bell", 1, "R", datetime(year, 1, 1), None)
        for id_, key, year in rows
    ]
    return create_dataframe(spark, PRODUCTS.bronze.schema, records)


def lines(spark, *rows):
    """Build bronze order lines from (order number, customer id, order date) tuples."""
    records = [
        (order, "P1", customer, order_date, 0, 0, 5, 1, 5)
        for order, customer, order_date in rows
    ]
    return create_dataframe(spark, SALES.bronze.schema, records)


def test_upsert_ignores_stale_records_and_rewrites_no_files_on_rerun(spark, warehouse):
    customers.store_customers(
        warehouse,
        make_customer_records(
            spark, (1, "a", 2020), (2, "a", 2020), (3, "a", 2020), (4, "a", None)
        ),
    )
    extract = make_customer_records(
        spark,
        (1, "b", 2020),
        (2, "b", 2019),
        (3, "b", None),
        (4, " a", None),
        (5, "b", None),
        (None, "b", 2020),
    )
    outcomes = dict(customers.upsert_customers(warehouse, extract).collect())
    assert outcomes == {
        1: "updated",
        2: "stale",
        3: "stale",
        4: "unchanged",
        5: "inserted",
    }
    merged = customers.MERGED_CUSTOMERS.read(warehouse)
    assert dict(merged.select("cst_id", "cst_firstname").collect()) == {
        1: "b",
        2: "a",
        3: "a",
        4: "a",
        5: "b",
    }

    customers.upsert_customers(warehouse, extract)
    assert set(customers.MERGED_CUSTOMERS.read(warehouse).inputFiles()) == set(
        merged.inputFiles()
    )


def test_surrogate_keys_are_stable_across_loads(spark, warehouse):
    customers.extend_customer_keys(
        warehouse,
        make_customer_records(spark, (20, "a", 2020), (10, "a", 2020)),
        load=1,
    )
    for load_number in (2, 3):
        customers.extend_customer_keys(
            warehouse.reopened(),
            make_customer_records(spark, (15, "a", 2020), (10, "b", 2021)),
            load_number,
        )
    assert to_multiset(warehouse.read(customers.CUSTOMER_KEYS)) == to_multiset(
        [(10, 1, 1), (20, 2, 1), (15, 3, 2)]
    )


def test_moving_version_to_another_product_reopens_previous_version(spark, warehouse):
    initial = make_product_versions(
        spark,
        (1, "P1", 2020),
        (2, "P1", 2022),
        (3, "P2", 2023),
        (4, None, 2020),
        (None, "P3", 2020),
    )
    extract = make_product_versions(
        spark, (2, "P2", 2021), (4, "P3", 2024), (None, "P1", 2021)
    )
    products.store_product_history(warehouse, initial, "loaded")
    for _ in range(2):
        products.merge_product_versions(warehouse, extract, "next")
        assert to_multiset(
            products.read_product_history(warehouse).select(
                "prd_id", "prd_key", "prd_end_dt", "origin"
            )
        ) == to_multiset(
            [
                (1, "P1", None, "loaded"),
                (2, "P2", date(2022, 12, 31), "next"),
                (3, "P2", None, "loaded"),
                (None, "P3", date(2023, 12, 31), "loaded"),
                (4, "P3", None, "next"),
            ]
        )
        assert warehouse.read(products.QUARANTINED_VERSIONS).count() == 1


def test_restatement_is_atomic_and_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    initial = lines(
        spark,
        ("A", 1, 20240105),
        ("B", 1, 20240205),
        ("B", 1, 0),
        (None, 1, 0),
        ("C", 1, 20240305),
    )
    sales.store_sales(warehouse, initial, "loaded")
    before = warehouse.read(sales.MONTHLY_SALES)
    extract = lines(spark, ("B", 1, 20240131), ("B", 1, 20240131), (None, 1, 20240305))

    def interrupt(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "commit", interrupt)
        sales.restate_orders(warehouse, extract, "next")
    assert to_multiset(warehouse.read(sales.MONTHLY_SALES)) == to_multiset(before)

    for _ in range(2):
        sales.restate_orders(warehouse, extract, "next")
    after = warehouse.read(sales.MONTHLY_SALES)
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    expected = [
        ("A", january),
        ("B", january),
        ("B", january),
        (None, None),
        ("C", march),
    ]
    assert to_multiset(after.select("sls_ord_num", "order_month")) == to_multiset(
        expected
    )
    unchanged_files = set(before.inputFiles()) & set(after.inputFiles())
    assert [file.split("/")[-2] for file in unchanged_files] == [f"order_month={march}"]
    assert warehouse.read(sales.QUARANTINED_RESTATEMENTS).count() == 1


def test_pending_sales_are_released_exactly_once(spark, warehouse):
    cleaned = clean_sales(
        lines(spark, ("A", 1, 0), ("B", 2, 0), ("B", 2, 0), ("C", 3, 0), ("D", None, 0))
    ).result()
    sales.route_sales_by_customer_match(
        warehouse,
        cleaned,
        make_customer_records(spark, (1, "a", 2020), (None, "a", 2020)),
    )
    for _ in range(2):
        sales.release_pending_sales(
            warehouse,
            clean_customers(
                make_customer_records(spark, (2, "a", 2020), (2, "b", 2021))
            ).result(),
        )
        assert sorted(
            row.sls_ord_num for row in warehouse.read(sales.MATCHED_SALES).collect()
        ) == ["A", "B", "B"]
        assert sorted(
            row.sls_ord_num for row in warehouse.read(sales.PENDING_SALES).collect()
        ) == ["C", "D"]


def test_merging_scattered_keys_writes_only_affected_rows(spark, warehouse):
    all_ids = range(5_000)
    updated_ids = range(0, 5_000, 100)
    customers.store_customers(
        warehouse, make_customer_records(spark, *((id_, "a", 2020) for id_ in all_ids))
    )
    products.store_product_history(
        warehouse,
        make_product_versions(spark, *((id_, f"P{id_}", 2020) for id_ in all_ids)),
        "loaded",
    )
    initial_row_count = count_rows_on_disk(warehouse.root.location)
    customers.upsert_customers(
        warehouse,
        make_customer_records(spark, *((id_, "b", 2021) for id_ in updated_ids)),
    )
    assert count_rows_on_disk(warehouse.root.location) - initial_row_count == 50
    products.merge_product_versions(
        warehouse,
        make_product_versions(spark, *((-id_, f"P{id_}", 2021) for id_ in updated_ids)),
        "next",
    )
    assert (
        count_rows_on_disk(warehouse.root.location) - initial_row_count <= 50 + 3 * 50
    )


@pytest.mark.parametrize("base_rows", [10, 100_000])
def test_log_compaction_preserves_rows(spark, warehouse, monkeypatch, base_rows):
    monkeypatch.setattr(compaction, "MAX_WRITES", 2)
    table = KeyedTable("test.values", {"id": "bigint", "value": "bigint"}, "id")
    warehouse.commit(
        *table.stage_all(
            warehouse, spark.range(base_rows).selectExpr("id", "id AS value")
        )
    )
    base_folders = warehouse.folders(table.base)
    for i in range(1, 5):
        updates = create_dataframe(spark, "id bigint, value bigint", [(0, -i)] * 2)
        warehouse.commit(
            table.stage_upsert(warehouse, updates, cleared=spark.range(i, i + 1))
        )
        table.tidy(warehouse)
        assert len(warehouse.folders(table.log)) <= 2
    assert to_multiset(table.read(warehouse).filter("id < 7")) == to_multiset(
        [(0, -4), (0, -4), (5, 5), (6, 6)]
    )
    assert (warehouse.folders(table.base) == base_folders) == (base_rows > 10)


def group_surrogate_keys_by_natural_key(star_schema: Star) -> dict[tuple, list[int]]:
    keys = defaultdict(list)
    for row in star_schema.customers.collect():
        keys["customer", row.customer_id].append(row.customer_key)
    for row in star_schema.products.collect():
        keys["product", row.product_number].append(row.product_key)
    return keys


def collect_without_surrogate_keys(star_schema: Star) -> list:
    """Collect the dimension rows and the joined fact's row count and checksum, excluding surrogate keys."""
    dimension_columns = [
        name
        for df in (star_schema.customers, star_schema.products)
        for name in df.columns[1:]
    ]
    fact_columns = [
        "order_number",
        "order_date",
        "shipping_date",
        "due_date",
        "sales_amount",
        "quantity",
        "price",
    ]
    fact_checksum = star_schema.facts(*fact_columns, *dimension_columns).selectExpr(
        "count(*)", "sum(hash(to_json(struct(*))))"
    )
    return [
        to_multiset(star_schema.customers.drop("customer_key")),
        to_multiset(star_schema.products.drop("product_key")),
        to_multiset(fact_checksum),
    ]


def test_incremental_load_is_atomic_matches_rebuild_and_preserves_keys(
    spark, warehouse, extracts, monkeypatch
):
    bronze = read_extracts(spark, extracts)
    increment = Layer(partial(read_later_extract, spark, extracts))
    load_silver(warehouse, bronze, AS_OF, feeds=[DEMOGRAPHICS, LOCATIONS, CATEGORIES])
    layer.store_crm(warehouse, bronze, "loaded")
    star.store_star(warehouse)
    initial_star = star.read_star(warehouse)

    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star.FACT, "stage_difference", interrupt)
        star.apply_increment(warehouse, increment, "next")
    assert collect_without_surrogate_keys(
        star.read_star(warehouse)
    ) == collect_without_surrogate_keys(initial_star)

    star.apply_increment(warehouse.reopened(), increment, "next")
    updated_star = star.read_star(warehouse)
    assert (
        collect_without_surrogate_keys(initial_star)
        != collect_without_surrogate_keys(updated_star)
        == collect_without_surrogate_keys(
            build_star(layer.read_merged_silver(warehouse))
        )
    )
    before = group_surrogate_keys_by_natural_key(initial_star)
    after = group_surrogate_keys_by_natural_key(updated_star)
    assert all(
        set(keys) == set(after[natural_key])
        for natural_key, keys in before.items()
        if len(keys) == len(after[natural_key])
    )
    surrogate_to_natural = {
        (natural_key[0], key): natural_key
        for natural_key, keys in after.items()
        for key in keys
    }
    assert (
        len(surrogate_to_natural) == sum(map(len, after.values()))
        and min(key for _, key in surrogate_to_natural) > 0
    )
    assert all(
        surrogate_to_natural.get((natural_key[0], key), natural_key) == natural_key
        for natural_key, keys in before.items()
        for key in keys
    )
    is_regular_order = "length(order_number) > 5"
    assert (
        warehouse.read(star.FACT.log).filter(is_regular_order).count()
        < 0.1 * updated_star.sales.filter(is_regular_order).count()
    )

    log_folders = [warehouse.folders(table.log) for table in star.TABLES]
    star.apply_increment(warehouse, increment, "next")
    assert [warehouse.folders(table.log) for table in star.TABLES] == log_folders
