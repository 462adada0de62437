"""Join operators match the results of a plain join and distribute hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.fanout import DuplicateKeys
from cupel.operators.joins import (
    join_lookups,
    prefilter_lookup,
    count_orphan_keys,
    find_orphans,
)
from cupel.operators.skew import skew_join, repartition_for_write, find_hot_keys
from tests.support import (
    to_multiset,
    create_dataframe,
    largest_partition_share,
    get_physical_plan,
)

ROW_COUNT = 60_000


def make_keyed_dataframe(
    spark, row_count: int, key_expr: str, value_column: str
) -> DataFrame:
    return spark.range(0, row_count, 1, 16).selectExpr(
        f"{key_expr} AS key", "id % 2 AS part", f"id AS {value_column}"
    )


def digest(df: DataFrame) -> tuple:
    return tuple(
        df.agg(
            F.count("*"), F.sum(F.hash(F.to_json(F.struct(*sorted(df.columns)))))
        ).first()
    )


@pytest.fixture(params=["ShuffledHashJoin", "SortMergeJoin"])
def algorithm(request, monkeypatch) -> str:
    """Run a test with each join strategy, forcing sort-merge by setting the hash table size limit to zero."""
    if request.param == "SortMergeJoin":
        monkeypatch.setattr("cupel.operators.skew._HASH_TABLE_BYTES", 0)
    return request.param


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    return make_keyed_dataframe(
        spark,
        ROW_COUNT,
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END",
        "line",
    )


def test_find_hot_keys_includes_null(skewed):
    assert set(find_hot_keys(skewed, F.col("key"))) == {7, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["key"], ["key", "part"]])
def test_skew_join_salts_hot_left_keys(
    spark, like_a_cluster, algorithm, skewed, how, keys
):
    right = make_keyed_dataframe(spark, 3_000, "id div 2", "attribute").select(
        *keys, "attribute"
    )
    joined = skew_join(skewed, right, keys, how)
    assert "_left_salt" in get_physical_plan(joined) and algorithm in get_physical_plan(
        joined
    )
    assert digest(joined) == digest(skewed.join(right, keys, how))
    assert largest_partition_share(joined) < 0.35


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_salts_hot_right_keys_without_spurious_unmatched_rows(
    spark, like_a_cluster, algorithm, skewed, how
):
    left = make_keyed_dataframe(spark, 100, "nullif(id div 2, 0)", "attribute").drop(
        "part"
    )
    joined = skew_join(left, skewed, "key", how)
    assert digest(joined) == digest(left.join(skewed, "key", how))
    assert largest_partition_share(joined) < 0.35


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_distributes_hot_key_from_single_input_partition(
    spark, like_a_cluster, settings, hot_side
):
    settings("spark.sql.shuffle.partitions", "32")
    clustered = spark.range(0, ROW_COUNT, 1, 3).selectExpr(
        f"if(id < {ROW_COUNT // 3}, 7, id) AS key", "id AS line"
    )
    lookup = spark.range(ROW_COUNT).selectExpr("id AS key")
    joined = skew_join(
        *((clustered, lookup) if hot_side == "left" else (lookup, clustered)), "key"
    )
    assert joined.count() == ROW_COUNT and largest_partition_share(joined) < 0.08


def test_fanout_totals_match_join_even_when_key_filter_is_saturated(
    spark, like_a_cluster, monkeypatch, skewed
):
    dimension = spark.range(3_300).selectExpr("nullif(id % 3000, 0) AS key")
    expected = to_multiset(
        skewed.join(dimension, "key", "left").groupBy("part").sum("line")
    )
    for bitset_words, max_groups in ((1 << 22, 200), (1, ROW_COUNT)):
        monkeypatch.setattr("cupel.operators.sieve._WORDS", bitset_words)
        duplicate_keys = DuplicateKeys.of(dimension, "key")
        totals = (
            duplicate_keys.marked(skewed)
            .groupBy("part", duplicate_keys.marker)
            .agg(F.sum("line").alias("total"))
        )
        assert totals.count() < max_groups
        assert (
            to_multiset(
                duplicate_keys.multiplied(totals, ["total"])
                .groupBy("part")
                .sum("total")
            )
            == expected
        )


def test_skew_join_handles_hot_key_on_both_sides(spark, like_a_cluster):
    left, right = (
        make_keyed_dataframe(spark, 3_300, "if(id < 3200, 7, id)", name).drop("part")
        for name in ("a", "b")
    )
    joined = skew_join(left, right, "key", "left")
    assert joined.count() == 3_200**2 + 100
    assert largest_partition_share(joined) < 0.25


def test_skew_join_with_extra_condition_emits_unmatched_rows_once(
    spark, like_a_cluster, skewed
):
    right = create_dataframe(
        spark, "key bigint, least bigint", [(7, 30_000), (7, 50_000), (2, 0)]
    )
    joined = skew_join(
        skewed, right, "key", "left", condition=F.col("line") >= F.col("least")
    )
    expected = skewed.join(
        right, (skewed.key == right.key) & (skewed.line >= right.least), "left"
    ).drop(right.key)
    assert digest(joined) == digest(expected)


def test_skew_join_broadcasts_small_side_without_salting(spark, skewed):
    plan = get_physical_plan(
        skew_join(
            skewed,
            create_dataframe(spark, "key bigint, name string", [(7, "a")]),
            "key",
            "left",
        )
    )
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_repartition_for_write_splits_only_hot_keys(like_a_cluster, skewed):
    repartitioned = repartition_for_write(skewed, "key", like=skewed)
    partitions_per_key = (
        repartitioned.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert {row.key for row in partitions_per_key.filter("count > 1").collect()} == {
        7,
        None,
    }
    assert (
        digest(repartitioned) == digest(skewed)
        and largest_partition_share(repartitioned) < 0.3
    )


def test_join_lookups_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    base = create_dataframe(
        spark, "id int, key string", [(1, "a"), (2, "b"), (3, None)]
    )
    lookup = create_dataframe(
        spark, "key string, value int", [("a", 1), ("a", 1), (None, 2), ("B", 3)]
    )
    assert to_multiset(join_lookups(base, [(lookup, "key")])) == to_multiset(
        [(1, "a", 1), (1, "a", 1), (2, "b", None), (3, None, None)]
    )


def test_large_lookup_is_prefiltered_to_keys_of_small_batch(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "10KB")
    batch = create_dataframe(spark, "key bigint", [(3,), (3,), (None,), (-1,)])
    assert to_multiset(
        prefilter_lookup(
            make_keyed_dataframe(spark, ROW_COUNT, "id div 2", "value"), batch, "key"
        )
    ) == to_multiset([(3, 0, 6), (3, 1, 7)])


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_null_child_keys_are_orphans_and_null_parent_keys_are_ignored(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    child = create_dataframe(
        spark, "id int, key int", [(1, 1), (2, 2), (2, 2), (3, None)]
    )
    parent = create_dataframe(spark, "own int", [(1,), (1,), (None,)])
    assert to_multiset(find_orphans(child, "key", parent, "own")) == to_multiset(
        [(2, 2), (2, 2), (3, None)]
    )
    assert to_multiset(count_orphan_keys(child, "key", parent, "own")) == to_multiset(
        [(2, 2), (None, 1)]
    )
