"""Test global row numbering, running totals and version windows against plain Python results."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cupel.operators.ordering import (
    add_group_row_number,
    add_running_totals,
    add_surrogate_key,
)
from cupel.operators.versions import (
    as_of_join,
    close_versions,
    get_latest_records,
    find_version_gaps,
    with_next_start,
)
from tests.support import (
    to_multiset,
    create_dataframe,
    largest_partition_share,
    get_physical_plan,
)


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_from_one(spark, like_a_cluster, partitions):
    values = random.Random(1).choices([None, *range(300)], k=2_000)
    df = create_dataframe(
        spark, "value int", [(value,) for value in values]
    ).repartition(partitions)
    expected = enumerate(
        sorted(values, key=lambda value: -1 if value is None else value), start=1
    )
    assert to_multiset(add_surrogate_key(df, ["value"], "key")) == to_multiset(expected)


def test_surrogate_key_spreads_skewed_rows_across_partitions(spark, like_a_cluster):
    df = spark.range(0, 40_000, 1, 16).selectExpr("if(id % 4 = 0, id, 5) AS value")
    keyed_df = add_surrogate_key(df, ["value"], "key", first=11)
    assert tuple(
        keyed_df.agg(F.min("key"), F.max("key"), F.count_distinct("key")).first()
    ) == (11, 40_010, 40_000)
    assert largest_partition_share(keyed_df) < 0.25
    assert "Exchange" not in get_physical_plan(keyed_df)


def test_surrogate_key_handles_empty_input(spark):
    assert (
        add_surrogate_key(
            create_dataframe(spark, "value int", []), ["value"], "key"
        ).collect()
        == []
    )


def test_running_totals_accumulate_across_partitions(spark, like_a_cluster):
    steps = random.Random(2).choices([None, -5, 0, 3, 2**33], k=500)
    df = create_dataframe(
        spark, "position int, step bigint", enumerate(steps)
    ).repartition(5)
    result_df = add_running_totals(
        df, [F.desc("position")], {"so_far": F.col("step")}
    ).orderBy(F.desc("position"))
    assert [row.so_far for row in result_df.collect()] == list(
        accumulate(step or 0 for step in reversed(steps))
    )


def test_row_numbers_start_at_one_per_group(spark, like_a_cluster):
    df = create_dataframe(
        spark,
        "list string, value int",
        [("b", 5), ("a", 9), ("b", 2), ("a", 3), ("a", 4)],
    )
    expected = [("a", 3, 1), ("a", 4, 2), ("a", 9, 3), ("b", 2, 1), ("b", 5, 2)]
    assert to_multiset(
        add_group_row_number(df, "list", ["value"], "number")
    ) == to_multiset(expected)


def test_latest_records_are_preselected_before_shuffle(spark):
    old_date = date(2020, 1, 1)
    new_date = date(2020, 2, 1)
    df = create_dataframe(
        spark,
        "id int, day date, name string",
        [(1, old_date, "a"), (1, new_date, "c"), (1, new_date, "b"), (1, None, "a")],
    )
    latest_df = get_latest_records(df, ["id"], "day")
    assert "Partial" in get_physical_plan(latest_df)
    assert to_multiset(latest_df) == to_multiset([(1, new_date, "b")])


def test_with_next_start_matches_window_lead(spark):
    rng = random.Random(3)
    starts = [
        None,
        *(datetime(2020, 1, 1) + timedelta(hours=9 * step) for step in range(20)),
    ]
    versions = [
        (rng.choice([None, "a", "a", "b"]), rng.choice(starts), rng.randrange(3))
        for _ in range(900)
    ]
    df = create_dataframe(
        spark, "key string, start timestamp_ntz, tie int", versions
    ).repartition(9)
    window_lead = F.lead(F.col("start").cast("date")).over(
        Window.partitionBy("key").orderBy("start", "tie")
    )
    assert to_multiset(
        with_next_start(df, ["key"], "start", ["tie"], "next")
    ) == to_multiset(df.withColumn("next", window_lead))


def test_with_next_start_spreads_skewed_key_across_partitions(spark, like_a_cluster):
    df = spark.range(0, 40_000, 1, 16).selectExpr(
        "1 AS key", "date_from_unix_date(int(id % 9)) AS start", "id"
    )
    closed_df = with_next_start(df, ["key"], "start", ["id"], "next").filter(
        "next IS NOT NULL"
    )
    assert largest_partition_share(closed_df) < 0.25


def test_versions_end_one_day_before_next_start_including_ties(spark):
    starts = [(1, date(2020, 1, 1)), (2, date(2020, 3, 1)), (3, date(2020, 3, 1))]
    versions_df = create_dataframe(spark, "id int, start date", starts).withColumn(
        "key", F.lit("P1")
    )
    closed_df = close_versions(versions_df, ["key"], "start", ["id"], "end")
    assert to_multiset(closed_df.select("id", "end")) == to_multiset(
        [(1, date(2020, 2, 29)), (2, date(2020, 2, 29)), (3, None)]
    )
    assert find_version_gaps(closed_df, ["key"], "start", "end", ["id"]).isEmpty()
    assert (
        find_version_gaps(
            closed_df.withColumn("end", F.col("start")), ["key"], "start", "end", ["id"]
        ).count()
        == 2
    )


@pytest.mark.parametrize("longest_history", [10, 600])
@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_as_of_join_selects_version_effective_on_event_date(
    spark, settings, longest_history, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(4)
    days = [
        None,
        date(1700, 1, 1),
        *(date(1969, 1, 1) + timedelta(days=offset) for offset in range(900)),
    ]
    keys = ["long"] * longest_history + ["short"] * 3 + [None]
    versions = [
        (key, rng.choice(days[:800]), number) for number, key in enumerate(keys)
    ]
    events = [
        (key, day)
        for key in ("long", "short", "unknown", None)
        for day in [*days, date(9999, 1, 1)]
    ]

    def get_effective_version(key, day):
        key_versions = [
            (start, number)
            for version_key, start, number in versions
            if key and version_key == key
        ]
        candidates = [
            (start, number)
            for start, number in key_versions
            if start and day and start <= day
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        create_dataframe(spark, "key string, day date", events),
        create_dataframe(spark, "key string, start date, number int", versions),
        *("key", "day", "start", [F.desc("number")]),
    )
    assert to_multiset(joined_df) == to_multiset(
        (*event, *get_effective_version(*event)) for event in events
    )
