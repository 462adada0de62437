"""Joins, aggregations and writes that handle data skew.

Adaptive query execution (AQE) splits a skewed partition only on the preserved side of an outer join, and
only when neither side is aggregated on the join key. Catch-all accounts and placeholder IDs also
cause skew outside those cases, so this module salts large joins explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.relational import drop_null_keys
from cupel.session import (
    broadcast_limit,
    run_concurrently,
    estimate_size_in_bytes,
    create_local_dataframe,
    get_shuffle_partitions,
)

_SAMPLE_FRACTION = 0.01
# Small tables use a larger sample fraction so that their hot keys are still detected.
_MIN_SAMPLE_BYTES = 256 << 10
# Keys with fewer sampled rows cannot be estimated reliably and are too small to matter.
_MIN_SAMPLE_ROWS = 20
# Salt bucket size as a fraction of an average partition, small enough for hashing to spread buckets evenly.
_SALT_BUCKET_FRACTION = 1 / 8
_FILE_FRACTION = 1 / 3
# Maximum stored bytes per right-side partition for a shuffle hash join, which avoids sorting the left side.
_HASH_TABLE_BYTES = 4 << 20
# Target row count for a task that may hold all of its rows in memory.
ROWS_PER_TASK = 500_000

# Cache results so that a DataFrame joined repeatedly on the same key is sampled only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, int], dict[Any, int]]] = (
    WeakKeyDictionary()
)
_row_estimate_cache: WeakKeyDictionary[DataFrame, float] = WeakKeyDictionary()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimate_size_in_bytes(df) <= broadcast_limit(df.sparkSession)


def is_broadcast_safe(df: DataFrame) -> bool:
    """Return whether the DataFrame passes :func:`fits_broadcast` and has at most ``ROWS_PER_TASK`` rows.

    The threshold applies to the stored size, and IDs compress so well that millions of them can fit under it.
    """
    return fits_broadcast(df) and df.count() <= ROWS_PER_TASK


def find_hot_keys(
    df: DataFrame, key: Column, partitions: int | None = None
) -> dict[Any, int]:
    """Find the values of ``key``, including null, that would fill at least half a shuffle partition.

    Returns a mapping from each hot key to its salt bucket count. There can be at most twice as many
    hot keys as partitions. Sampling affects only how rows are partitioned, never the query result.
    ``partitions`` defaults to the session's shuffle partition count.
    """
    partitions = partitions or get_shuffle_partitions(df.sparkSession)
    sample_hot_keys(df, [key], partitions)
    return _hot_key_cache[df][str(key), partitions]


def sample_hot_keys(
    df: DataFrame, keys: Sequence[Column], partitions: int | None = None
) -> None:
    """Sample several key expressions in one pass and cache the results for :func:`find_hot_keys`."""
    cache, partitions = _hot_key_cache.setdefault(
        df, {}
    ), partitions or get_shuffle_partitions(df.sparkSession)
    uncached_keys = {
        f"key_{index}": key
        for index, key in enumerate(keys)
        if (str(key), partitions) not in cache
    }
    if not uncached_keys:
        return
    grouped_by = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in uncached_keys)
    )
    fraction = min(
        1.0,
        max(_SAMPLE_FRACTION, _MIN_SAMPLE_BYTES / max(1, estimate_size_in_bytes(df))),
    )
    counts = (
        df.select(*(key.alias(name) for name, key in uncached_keys.items()))
        .sample(fraction, seed=0)
        .groupingSets([[], *([name] for name in uncached_keys)], *uncached_keys)
        .agg(F.count("*").alias("rows"), grouped_by.alias("grouped_by"))
        .orderBy(F.desc("rows"))
        .take(2 * partitions * len(uncached_keys) + 1)
    )
    avg_partition_rows = counts[0].rows / partitions if counts else 0
    _row_estimate_cache[df] = avg_partition_rows * partitions / fraction
    for name, key in uncached_keys.items():
        cache[str(key), partitions] = {
            row[name]: math.ceil(
                row.rows / (avg_partition_rows * _SALT_BUCKET_FRACTION)
            )
            for row in counts
            if row.grouped_by == name
            and row.rows >= max(avg_partition_rows / 2, _MIN_SAMPLE_ROWS)
        }


def build_join_key(left: DataFrame, names: Sequence[str]) -> Column:
    """Combine the join columns into a single expression for hot key detection and salting."""
    typed_keys = [F.col(name).cast(left.schema[name].dataType) for name in names]
    return typed_keys[0] if len(names) == 1 else F.xxhash64(*typed_keys)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    left_keys: DataFrame | None = None,
    right_may_be_hot: bool = True,
    left_rows: int | None = None,
) -> DataFrame:
    """Equi-join on shared column names. ``how`` is one of inner, left, left_semi or left_anti.

    The right side is broadcast if it fits the session's threshold. Otherwise hot keys are salted
    across many tasks, and only their matching rows on the other side are replicated.

    ``condition`` is an additional join predicate. ``left_keys`` is a cheaper DataFrame to sample
    for the left side's hot keys. Disable ``right_may_be_hot`` to save a scan when the right side is
    known to have few rows per key. ``left_rows`` is an approximate upper bound on the left row count;
    if given, :func:`estimate_task_count` uses it to set the number of tasks for a shuffle join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_columns = (
        [name for name in right.columns if name not in keys]
        if how in ("inner", "left")
        else []
    )
    output_columns = [*left.columns, *right_columns]
    if fits_broadcast(right):
        return _join(left, F.broadcast(right), keys, how, condition).select(
            *output_columns
        )

    right = drop_null_keys(right, keys)
    key = build_join_key(left, keys)
    # Salting the right side replicates a left row across tasks, so no single task can tell whether it
    # is unmatched. For a left join, this is only safe when the key's presence guarantees a match.
    can_salt_right = right_may_be_hot and (
        how == "inner" or (how == "left" and len(keys) == 1 and condition is None)
    )
    spark = left.sparkSession
    num_tasks = (
        get_shuffle_partitions(spark)
        if left_rows is None
        else estimate_task_count(spark, left_rows)
    )
    left_hot_keys, right_hot_keys = run_concurrently(
        spark,
        lambda: find_hot_keys(left if left_keys is None else left_keys, key, num_tasks),
        lambda: find_hot_keys(right, key, num_tasks) if can_salt_right else {},
    )
    use_hash_join = estimate_size_in_bytes(right) <= _HASH_TABLE_BYTES * num_tasks
    if left_hot_keys:
        left, right = _salt_and_replicate(left, right, key, left_hot_keys, "_left")
        keys.append("_left_salt")
    if right_hot_keys:
        right, left = _salt_and_replicate(
            right.withColumn("_met", F.lit(True)), left, key, right_hot_keys, "_right"
        )
        keys.append("_right_salt")
    if left_rows is not None:
        # Spark shuffles the left side to match this partitioning.
        right = right.repartition(num_tasks, *keys)
    joined_df = _join(
        left,
        right.hint("shuffle_hash") if use_hash_join else right,
        keys,
        how,
        condition,
    )
    if how == "left" and right_hot_keys:
        # A right-side hot key always has a match, so drop the unmatched rows caused by empty salt buckets.
        joined_df = joined_df.filter("_met OR _right_pieces IS NULL")
    return joined_df.select(*output_columns)


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Return a task count that scales with ``row_count``, keeping the rows per task bounded."""
    required_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return max(
        required_tasks,
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )


def aggregate_in_bounded_partitions(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    groups_per_row: int = 1,
) -> DataFrame:
    """Compute ``aggregate(df)`` for a high-cardinality aggregation that groups by at least ``keys``.

    With nearly as many groups as rows, map-side partial aggregation saves little and holds a whole file
    split in memory, so rows are repartitioned by key first. Only hot keys, which do benefit, are
    aggregated map-side. ``df`` is scanned several times, so it should be materialized or cheap to compute.
    """
    key = F.xxhash64(*keys)
    hot_keys = list(find_hot_keys(df, key))
    estimated_groups = _row_estimate_cache[df] * groups_per_row
    if estimated_groups <= ROWS_PER_TASK:
        return aggregate(df)
    num_tasks = estimate_task_count(df.sparkSession, estimated_groups)
    if num_tasks > get_shuffle_partitions(df.sparkSession):
        hot_keys = list(find_hot_keys(df, key, num_tasks))
    non_skewed_df = aggregate(
        df.filter(~key.isin(hot_keys)).repartition(num_tasks, *keys)
    )
    return (
        non_skewed_df.union(aggregate(df.filter(key.isin(hot_keys))))
        if hot_keys
        else non_skewed_df
    )


def repartition_for_write(
    df: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` for writing, splitting large keys across multiple tasks.

    AQE splits keys by byte size, but misses duplicate rows because they compress so well. Keys that
    are hot in ``like``, a cheap DataFrame with a similar key distribution, are therefore also salted.
    """
    hot_keys = (
        {} if like is None or fits_broadcast(like) else find_hot_keys(like, F.col(key))
    )
    if not hot_keys:
        return df.hint("rebalance", key)
    # Each salt bucket becomes a file, so use larger buckets than for a join.
    files_per_key = {
        value: math.ceil(num_buckets * _SALT_BUCKET_FRACTION / _FILE_FRACTION)
        for value, num_buckets in hot_keys.items()
    }
    return (
        _add_salt(df, F.col(key), files_per_key, "_salt")
        .hint("rebalance", key, "_salt")
        .drop("_salt")
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, keys, how)
    right_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [
        F.col(key) == F.col(alias) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, condition], how
    )


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: Column,
    hot_keys: Mapping[Any, int],
    side: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``skewed_df`` and replicate the matching rows of ``other_df`` to every salt bucket."""
    salt_col = f"{side}_salt"
    bucket_count_col = f"{side}_pieces"
    all_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(bucket_count_col, F.lit(1)) - 1)
    )
    return _add_salt(skewed_df, key, hot_keys, salt_col), _add_salt_bucket_count(
        other_df, key, hot_keys, bucket_count_col
    ).withColumn(salt_col, all_salts)


def _add_salt(
    df: DataFrame, key: Column, hot_keys: Mapping[Any, int], name: str
) -> DataFrame:
    """Add a salt column derived from each row's hash and source partition ID.

    The hash spreads rows from the same partition, and the partition ID spreads identical rows. Unlike a
    random salt, the value stays the same when a failed task is retried.
    """
    row_hash = F.hash(
        *(column for column, dtype in df.dtypes if "map<" not in dtype)
    ).cast("bigint")
    salt = F.pmod(row_hash + F.spark_partition_id(), F.coalesce(name, F.lit(1)))
    return _add_salt_bucket_count(df, key, hot_keys, name).withColumn(
        name, salt.cast("int")
    )


def _add_salt_bucket_count(
    df: DataFrame, key: Column, hot_keys: Mapping[Any, int], name: str
) -> DataFrame:
    """Add the salt bucket count for each row's key, or null if the key is not hot."""
    records = [
        {"_hot_key": value, name: num_buckets}
        for value, num_buckets in hot_keys.items()
    ]
    lookup = create_local_dataframe(
        df.sparkSession, records, f"_hot_key {df.select(key).dtypes[0][1]}, {name} int"
    )
    return df.join(F.broadcast(lookup), key.eqNullSafe(F.col("_hot_key")), "left").drop(
        "_hot_key"
    )
