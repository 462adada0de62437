"""Lookup joins and referential integrity checks. Null join keys never match."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.relational import union_all
from cupel.operators.skew import (
    skew_join,
    fits_broadcast,
    is_broadcast_safe,
    build_join_key,
    sample_hot_keys,
)
from cupel.session import broadcast_limit, estimate_size_in_bytes
from cupel.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Sample fraction for finding frequent keys, and the maximum sample size as a multiple of the broadcast threshold.
_USAGE_SHARE, _USAGE_LIMITS = 0.1, 4
# Estimates of a lookup's stored bytes per key, tried in order.
_BYTES_PER_KEY = (24, 96)
# A partial broadcast must match at least this fraction of the rows to justify the extra scan.
_MIN_BROADCAST_COVERAGE = 0.2


def join_lookups(
    base_df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Left join each lookup table to ``base_df``, given ``(lookup, join key)`` pairs.

    Unmatched rows get nulls. A row with multiple matches produces one output row per match.
    """
    _presample_hot_keys(base_df, lookups)
    joined_df = base_df
    for lookup, key in lookups:
        joined_df = skew_join(joined_df, lookup, key, "left", left_keys=base_df)
    return joined_df


def join_lookups_partial_broadcast(
    base_df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Like :func:`join_lookups`, for two or three lookups and a large, cheap-to-scan input such as a fact table.

    If a lookup is too large to broadcast, its most frequently used rows are broadcast, up to the session's threshold.
    Only base rows with no match in that subset are shuffled. Each split lookup doubles the scans of ``base_df``.
    """
    threshold = broadcast_limit(base_df.sparkSession)
    base_bytes = estimate_size_in_bytes(base_df)
    split_flags = [
        0 < threshold < estimate_size_in_bytes(lookup) < base_bytes
        for lookup, _ in lookups
    ]
    if not any(split_flags):
        return join_lookups(base_df, lookups)
    keys_df = base_df.select(*dict.fromkeys(key for _, key in lookups))
    sample_df, sample_count = materialize_with_count(
        keys_df.sample(
            min(_USAGE_SHARE, _USAGE_LIMITS * threshold / base_bytes), seed=0
        )
    )
    _presample_hot_keys(sample_df, lookups)
    subsets = [
        _select_frequent_key_rows(*lookup, sample_df, sample_count) if split else None
        for lookup, split in zip(lookups, split_flags)
    ]

    branches = []
    for subset_flags in product(
        *((False,) if subset_df is None else (True, False) for subset_df in subsets)
    ):
        branch_df, branch_lookups = base_df, []
        for (lookup, key), subset_df, use_subset in zip(lookups, subsets, subset_flags):
            if subset_df is not None:
                branch_df = branch_df.join(
                    F.broadcast(subset_df.select(key)),
                    key,
                    "left_semi" if use_subset else "left_anti",
                )
            branch_lookups.append((subset_df if use_subset else lookup, key))
        # Run broadcast joins last so that the columns they add are not shuffled.
        for lookup, key in sorted(
            branch_lookups, key=lambda pair: fits_broadcast(pair[0])
        ):
            branch_df = skew_join(branch_df, lookup, key, "left", left_keys=sample_df)
        branches.append(branch_df)
    lookup_columns = (
        name for lookup, key in lookups for name in lookup.columns if name != key
    )
    return union_all(branches).select(*base_df.columns, *lookup_columns)


def _select_frequent_key_rows(
    lookup: DataFrame, key: str, sample_df: DataFrame, sample_count: int
) -> DataFrame | None:
    """Return the lookup rows for the most frequent keys, or None if they are too large to broadcast or match too few rows."""
    key_counts_df = (
        sample_df.groupBy(key)
        .agg(F.count("*").alias("_uses"))
        .orderBy(F.desc("_uses"), key)
    )
    for bytes_per_key in _BYTES_PER_KEY:
        top_keys_df = key_counts_df.limit(
            broadcast_limit(lookup.sparkSession) // bytes_per_key
        )
        # Discount each key's first occurrence to avoid selection bias: only repeats predict coverage outside the sample.
        subset_df, covered_count = materialize_with_metric(
            lookup.join(F.broadcast(top_keys_df), key), F.sum(F.col("_uses") - 1)
        )
        if not covered_count or covered_count < _MIN_BROADCAST_COVERAGE * sample_count:
            break
        if fits_broadcast(subset_df):
            return subset_df.drop("_uses")
    return None


def inner_join_lookups(
    base_df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Like :func:`join_lookups`, but drop unmatched rows. For lookups with few rows per key, such as aggregates."""
    _presample_hot_keys(base_df, lookups)
    joined_df = base_df
    for lookup, key in lookups:
        joined_df = skew_join(
            joined_df, lookup, key, left_keys=base_df, right_may_be_hot=False
        )
    return joined_df


def _presample_hot_keys(
    base_df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]
) -> None:
    keys = [
        build_join_key(base_df, [key])
        for lookup, key in lookups
        if len(lookups) > 1 and not fits_broadcast(lookup)
    ]
    sample_hot_keys(base_df, keys)


def resolve_surrogate_keys(
    fact_df: DataFrame, dimensions: Sequence[tuple[DataFrame, str, str]]
) -> DataFrame:
    """Replace natural keys with surrogate keys, given ``(dimension, natural key, surrogate key)`` triples."""
    lookups = [
        (dim_df.select(natural_key, surrogate_key), natural_key)
        for dim_df, natural_key, surrogate_key in dimensions
    ]
    return join_lookups(fact_df, lookups).drop(
        *(natural_key for _, natural_key in lookups)
    )


def prefilter_lookup(lookup: DataFrame, base_df: DataFrame, key: str) -> DataFrame:
    """Filter a large lookup to the keys of a much smaller ``base_df``, if that is possible without shuffling the lookup."""
    if fits_broadcast(lookup):
        return lookup
    keys_df = materialize(base_df.select(key).distinct())
    return (
        materialize(lookup.join(keys_df, key, "left_semi"))
        if fits_broadcast(keys_df)
        else lookup
    )


def flag_orphans(
    child_df: DataFrame,
    key: str,
    parent_df: DataFrame,
    parent_key: str,
    flag_col: str,
    child_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether the row's ``key`` is null or missing from the parent table.

    For a large parent, only the distinct keys are shuffled. The missing keys, usually few,
    are materialized and joined back to avoid shuffling the wide child rows.
    ``child_keys_df`` is a cheaper DataFrame with the same keys as ``child_df``.
    """
    parent_keys_df = parent_df.select(F.col(parent_key).alias(key))
    if is_broadcast_safe(parent_keys_df):
        flagged_df = skew_join(
            child_df,
            parent_keys_df.distinct().withColumn(flag_col, F.lit(False)),
            key,
            "left",
        )
        return flagged_df.withColumn(flag_col, F.col(flag_col).isNull())
    keys_df = (child_df if child_keys_df is None else child_keys_df).select(key)
    # A single aggregation holds each key once. An anti join would aggregate and then sort both sides.
    all_keys_df = union_all(
        [
            keys_df.withColumn(flag_col, F.lit(True)),
            parent_keys_df.withColumn(flag_col, F.lit(False)),
        ]
    )
    orphan_keys_df = materialize(
        all_keys_df.groupBy(key)
        .agg(F.bool_and(flag_col).alias(flag_col))
        .filter(F.col(flag_col))
    )
    flagged_df = skew_join(
        child_df, orphan_keys_df, key, "left", left_keys=keys_df, right_may_be_hot=False
    )
    return flagged_df.withColumn(
        flag_col, F.col(flag_col).isNotNull() | F.col(key).isNull()
    )


def find_orphans(
    child_df: DataFrame, key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose key is null or missing from the parent table, including duplicates."""
    return (
        flag_orphans(child_df, key, parent_df, parent_key, "_orphan")
        .filter("_orphan")
        .drop("_orphan")
    )


def count_orphan_keys(
    child_df: DataFrame, key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each orphaned key, including null, with its number of child rows as ``row_count``."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias(key)).distinct()
    return (
        child_df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .join(parent_keys_df, key, "left_anti")
    )
