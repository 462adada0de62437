"""Row numbers and running totals over a global sort order, without a single-partition window.

Rows are range-partitioned, sorted and materialized. Each partition is then processed independently,
offset by the total of the preceding partitions. Computing the offsets collects one small row per partition.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null, total
from cupel.operators.skew import skew_join, fits_broadcast
from cupel.sources.scratch import materialize

# monotonically_increasing_id stores the position within the partition in its lower 33 bits.
POSITION_MASK = (1 << 33) - 1
_SAMPLES_PER_PARTITION = 60


def add_surrogate_key(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend a ``bigint`` column that numbers the rows consecutively, starting at ``first``.

    Rows that tie on ``order_by`` get consecutive numbers, so the result is deterministic as long as
    only identical rows tie.
    """
    sorted_df = _materialize_sorted_partitions(df, order_by)
    offset = _compute_partition_offsets(sorted_df, {output_col: F.lit(1)})[output_col]
    return sorted_df.select(
        (offset + F.col("_position") + first).alias(output_col), *df.columns
    )


def add_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Append a 1-based row number within each non-null group. Groups may be of any size."""
    numbered_df = add_surrogate_key(df, [group_col, *order_by], output_col)
    starts_df = numbered_df.groupBy(group_col).agg(F.min(output_col).alias("_start"))
    starts_df = starts_df if fits_broadcast(starts_df) else materialize(starts_df)
    joined_df = skew_join(numbered_df, starts_df, group_col, right_may_be_hot=False)
    return joined_df.select(
        *df.columns, (F.col(output_col) - F.col("_start") + 1).alias(output_col)
    )


def compute_range_boundaries(
    df: DataFrame, key: Column, num_partitions: int
) -> list[str]:
    """Return sorted boundaries of a non-null string key for roughly equal partitions. Hot keys may repeat."""
    sample_size = num_partitions * _SAMPLES_PER_PARTITION
    sample_df = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0).select(
        key
    )
    sorted_keys = sorted(value for (value,) in sample_df.collect())
    return sorted_keys[_SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION]


def range_partition_id(key: Column, boundaries: Sequence[str]) -> Column:
    """Return the number of sorted boundaries less than or equal to the key, using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(list(boundaries))), "array<string>")
    strides = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def search_step(acc: Column, stride: Column) -> Column:
        next_count = acc["count"] + stride
        return F.when(
            F.get(boundary_array, next_count - 1) <= acc["key"],
            acc.withField("count", next_count),
        ).otherwise(acc)

    return F.aggregate(
        strides, F.struct(key.alias("key"), F.lit(0).alias("count")), search_step
    )["count"]


def add_surrogate_key_from_sizes(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    partition_id: Column,
    row_counts: Sequence[int],
) -> DataFrame:
    """Like :func:`add_surrogate_key` without materializing, given exact ``row_counts`` per range partition of ``order_by``."""
    offsets = F.expr(
        f"array({', '.join(f'{offset}L' for offset in accumulate(row_counts, initial=0))})"
    )
    position = F.monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    partitioned_df = df.withColumn("_slice", partition_id).repartitionById(
        len(row_counts), "_slice"
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    return sorted_df.select(
        (offsets[F.col("_slice")] + position + 1).alias(output_col), *df.columns
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer expression."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    offsets = _compute_partition_offsets(sorted_df, measures)
    window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.select(
        *df.columns,
        *(
            (offsets[name] + zero_if_null(F.sum(value).over(window))).alias(name)
            for name, value in measures.items()
        ),
    )


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Materialize the sorted rows with their partition ID (``_slice``) and ``_position`` within it.

    Range boundaries are sampled, so all downstream reads must use the same materialized copy. Including
    the source partition ID lets a boundary fall inside a large group of identical rows.
    """
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id()
            .bitwiseAND(POSITION_MASK)
            .alias("_position"),
        )
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each named expression's sum over all partitions preceding the current row's partition."""
    sums_df = sorted_df.groupBy("_slice").agg(
        *(total(value).alias(name) for name, value in measures.items())
    )
    partition_sums = {row["_slice"]: row for row in sums_df.collect()}
    offset_exprs = {}
    for name in measures:
        subtotals = (
            partition_sums[index][name] if index in partition_sums else 0
            for index in range(max(partition_sums, default=0))
        )
        offsets = ", ".join(f"{offset}L" for offset in accumulate(subtotals, initial=0))
        offset_exprs[name] = F.expr(f"array({offsets})[_slice]")
    return offset_exprs
