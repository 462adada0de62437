"""Check itemsets, connected components, string similarity, medians, cubes and sampling against brute-force results."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cupel.operators.aggregates import cube_with_distinct_counts, lower_median
from cupel.operators.graph import connected_components
from cupel.operators.itemsets import Baskets
from cupel.operators.sampling import stratified_sample
from cupel.operators.similarity import find_similar_pairs
from cupel.sources.scratch import new_scratch_path, scratch_scope
from tests.support import (
    to_multiset,
    edit_distance,
    create_dataframe,
    count_rows_on_disk,
)


@pytest.mark.parametrize("block_size", [3, 256])
def test_frequent_itemsets_are_exact_regardless_of_oversized_basket_threshold(
    spark, block_size
):
    rng = random.Random(5)
    baskets = {
        basket_id: rng.sample("abcdefghijkl", rng.choice([1, 2, 3, 4, 6]))
        for basket_id in range(40)
    }
    baskets |= {
        96: "abcde",
        97: "abcdek",
        98: "abcdefl",
        99: "abcdefghijkl",
        100: "ay",
        101: "z",
    }
    lines = [
        (basket_id, item) for basket_id, items in baskets.items() for item in items
    ]
    supports = Counter(
        subset
        for items in baskets.values()
        for size in range(2, 8)
        for subset in combinations(sorted(items), size)
    )
    frequent = {subset: support for subset, support in supports.items() if support >= 4}

    df = create_dataframe(
        spark,
        "number int, product string",
        [*lines, *lines[:9], (None, "a"), (1, None)],
    )
    mined = Baskets.of(df, "number", "product", block_size, min_support=4)
    assert max(map(len, frequent)) > 3 and mined.count == len(baskets)
    assert to_multiset(mined.frequent_pairs(4)) == to_multiset(
        (*pair, support) for pair, support in frequent.items() if len(pair) == 2
    )
    assert to_multiset(mined.frequent_sets(4)) == to_multiset(
        (subset, support, not any(set(subset) < set(other) for other in frequent))
        for subset, support in frequent.items()
    )


def test_frequent_pairs_avoids_enumerating_pairs_of_oversized_baskets(spark):
    """Enumerating the item pairs of the two large baskets would produce ten billion rows."""
    lines = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS number", "id AS product"
    )
    pairs = Baskets.of(lines, "number", "product").frequent_pairs(3)
    assert to_multiset(
        pairs.groupBy("support", F.expr("partner - item")).count()
    ) == to_multiset([(3, 1, 50_000)])


def test_oversized_basket_overhead_is_limited_to_its_items(spark):
    """The regular baskets contain 380,000 distinct item pairs."""
    regular_lines = spark.range(40_000).selectExpr(
        "id div 20 AS number", "id AS product"
    )
    baskets = Baskets.of(
        regular_lines.union(spark.range(300).selectExpr("-1", "id")),
        "number",
        "product",
    )
    with scratch_scope(spark):
        assert baskets.frequent_pairs(2).count() == 15 * 190
        assert count_rows_on_disk(new_scratch_path(spark).rpartition("/")[0]) < 4_000


def test_null_basket_ids_produce_no_itemsets(spark):
    baskets = Baskets.of(
        spark.range(5).selectExpr("nullif(id, id) AS number", "id"), "number", "id"
    )
    assert baskets.count == 0 and baskets.frequent_sets(1).collect() == []


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = (
        [(node, node + 1) for node in range(400)]
        + [(2**40, node) for node in range(1_000, 1_300)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert to_multiset(
        connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
    ) == to_multiset(expected)


def test_connected_components_ignores_self_loops(spark):
    assert (
        connected_components(
            create_dataframe(spark, "a bigint, b bigint", [(1, 1)])
        ).collect()
        == []
    )


@pytest.mark.parametrize("small_block", [1, 60, 1_000])
def test_similar_pairs_match_brute_force(spark, small_block):
    rng = random.Random(7)
    rows = [
        (
            rng.randrange(130),
            rng.choice("xxy"),
            "".join(rng.choices("abé🚲", k=rng.randrange(1, 8))),
        )
        for _ in range(150)
    ]
    expected = {}
    for (a, block_a, text_a), (b, block_b, text_b) in combinations(sorted(rows), 2):
        if (
            a != b
            and block_a == block_b
            and (distance := edit_distance(text_a, text_b)) <= 2
        ):
            expected[a, b] = min(distance, expected.get((a, b), distance))
    df = create_dataframe(spark, "id int, block string, name string", rows)
    actual = find_similar_pairs(df, "id", ["block"], "name", 2, small_block)
    assert to_multiset(actual) == to_multiset(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_lower_median_is_exact_across_value_buckets(spark):
    rng = random.Random(11)
    pool = [-(2**31), -1, 0, 5, 5, 65_535, 65_536, 65_537, 2**31, 2**40]
    groups = {key: rng.choices(pool, k=key % 12 + 1) for key in range(120)}
    df = create_dataframe(
        spark,
        "key int, value bigint",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = [
        (key, statistics.median_low(values), len(values))
        for key, values in groups.items()
    ]
    assert to_multiset(lower_median(df, "key", "value")) == to_multiset(expected)


def test_cube_with_distinct_counts_matches_builtin_cube(spark):
    rng = random.Random(8)
    pools = (
        [None, "a", "b"],
        [None, "x"],
        [None, *range(150)],
        [None, *"pqrs"],
        [None, 1, 5],
    )
    rows = [[*map(rng.choice, pools)] for _ in range(300)]
    df = create_dataframe(
        spark, "d string, e string, many int, few string, amount int", rows
    )
    expected = df.cube("d", "e").agg(
        F.grouping_id(),
        F.count_distinct("many"),
        F.count_distinct("few"),
        F.sum("amount"),
    )
    actual = cube_with_distinct_counts(
        df, ["d", "e"], {"m": "many", "f": "few"}, {"total": F.col("amount")}
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_stratified_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    rows = [(1, i, None) for i in range(500)] + [
        (None, 5, None),
        (None, None, 5),
        (None, None, 5),
    ]
    population = create_dataframe(
        spark,
        "place int, year int, a int, b int",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )
    sample = stratified_sample(population, "year", "place", 20).collect()
    assert to_multiset(sample) == to_multiset(
        stratified_sample(population.repartition(5), "year", "place", 20)
    )
    assert sorted(row.sample_no for row in sample if row.year) == list(range(1, 21))
    assert {(row.year, row.stratum_rows) for row in sample} == {(1, 500), (None, 3)}
    assert (
        to_multiset(rows[-3:])
        <= to_multiset((row.year, row.a, row.b) for row in sample)
        <= to_multiset(rows)
    )


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    population = spark.range(60_000).selectExpr(
        "id % 100 AS stratum", "if(id % 3 = 0, -1, id) AS value", "id"
    )
    sample = stratified_sample(population, "stratum", "id", 50)
    duplicate_counts = [
        row[1]
        for row in sample.groupBy("stratum")
        .agg(F.count_if(F.col("value") < 0))
        .collect()
    ]
    assert sum(duplicate_counts) / 5_000 == pytest.approx(1 / 3, abs=0.025)
    assert 4 <= min(duplicate_counts) and max(duplicate_counts) <= 30
