"""Aggregations that need more care at scale than a plain ``groupBy``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.functions.measures import total
from cupel.operators.relational import union_all
from cupel.operators.skew import aggregate_in_bounded_partitions
from cupel.sources.scratch import materialize

_MERGE_GROUPS = 256
_MEDIAN_BUCKET_BITS = 16


def sketch_merge_salt() -> Column:
    """Return a salt column for a two-stage sketch merge, so that no task receives a sketch from every scan task."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def fill_calendar(
    metrics: DataFrame, period_col: str, step: str, last: date | None = None
) -> DataFrame:
    """Return one row per day or month across the range of ``period_col``, summing the other columns.

    Missing periods are filled with zeros. ``last`` extends the calendar beyond the data.
    """
    metrics = materialize(metrics)
    end = F.max(period_col) if last is None else F.lit(last)
    calendar = metrics.select(
        F.explode(
            F.sequence(F.min(period_col), end, F.expr(f"INTERVAL 1 {step}"))
        ).alias(period_col)
    )
    sums = (total(name).alias(name) for name in metrics.columns if name != period_col)
    return union_all([metrics, calendar]).groupBy(period_col).agg(*sums)


def lower_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact lower ``median`` of a non-null integer column and the ``row_count`` per non-null key.

    The median is first narrowed down to a bucket of 65,536 values and then located within it. For
    32-bit values, no task sorts more than that many counts per key, regardless of the key's row count.
    """

    def filter_to_median(counts: DataFrame, window: WindowSpec) -> DataFrame:
        """Keep the row that contains the ``rank``-th value, and make ``rank`` relative to that row."""
        rank = F.col("rank") - F.sum("count").over(window) + F.col("count")
        return counts.withColumn("rank", rank).filter("rank BETWEEN 1 AND count")

    value_counts = materialize(df.groupBy(key, value_col).count()).withColumn(
        "band", F.shiftright(value_col, _MEDIAN_BUCKET_BITS)
    )
    bucket_counts = (
        value_counts.groupBy(key, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("row_count", F.sum("count").over(Window.partitionBy(key)))
        .withColumn("rank", F.expr("(row_count + 1) div 2"))
    )
    median_buckets = filter_to_median(
        bucket_counts, Window.partitionBy(key).orderBy("band")
    ).drop("count")
    medians = filter_to_median(
        value_counts.join(median_buckets, [key, "band"]),
        Window.partitionBy(key, "band").orderBy(value_col),
    )
    return medians.select(key, F.col(value_col).alias("median"), "row_count")


def aggregate_with_distinct_counts(
    df: DataFrame,
    key: str,
    distinct: Mapping[str, str],
    metrics: Mapping[str, tuple[Callable, Column]],
) -> DataFrame:
    """Compute exact distinct counts of several columns, plus additional metrics, per non-null key.

    Each metric pairs a function that supports re-aggregation (``sum``, ``min`` or ``max``) with a column.
    A plain aggregation holds a copy of each file split in memory for every counted column. Here each row
    is shuffled once and replicated only within a task of bounded size.
    """
    copy_index = F.col("_copy")
    distinct_cols = [
        F.when(copy_index == i, F.col(distinct[name])).alias(name)
        for i, name in enumerate(distinct)
    ]
    partial_aggs = [
        agg_func(F.when(copy_index == 0, value)).alias(name)
        for name, (agg_func, value) in metrics.items()
    ]
    counts = [F.count(name).alias(name) for name in distinct]
    final_aggs = [agg_func(name).alias(name) for name, (agg_func, _) in metrics.items()]

    def aggregate(input_df: DataFrame) -> DataFrame:
        exploded_df = input_df.withColumn(
            "_copy", F.explode(F.lit(list(range(len(distinct)))))
        )
        return (
            exploded_df.groupBy(key, *distinct_cols)
            .agg(*partial_aggs)
            .groupBy(key)
            .agg(*counts, *final_aggs)
        )

    return aggregate_in_bounded_partitions(
        materialize(df.filter(F.isnotnull(key))), [key], aggregate, len(distinct)
    )


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    distinct: Mapping[str, str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute sums and exact distinct counts for every subset of the dimensions, with the grouping id as ``rolled_up``.

    A plain cube shuffles every counted value once per subset. However, a value that occurs in only one
    cell at the finest grain adds exactly 1 to every rollup of that cell, so such values are
    pre-aggregated to a count. Only values that span multiple cells are passed to the cube.
    """
    distinct_cols = list(distinct.values())
    cell_values = df.groupingSets(
        [[*dimensions, name] for name in distinct_cols], *dimensions, *distinct_cols
    ).agg(
        *(
            F.when(F.grouping(distinct_cols[0]) == 0, F.sum(value)).alias(name)
            for name, value in sums.items()
        )
    )
    spans_cells = F.col("_cells") > 1
    cells = (
        cell_values.withColumn(
            "_cells", F.count("*").over(Window.partitionBy(*distinct_cols))
        )
        .groupBy(
            *dimensions,
            *(
                F.when(spans_cells, F.col(name)).alias(f"_shared_{name}")
                for name in distinct_cols
            ),
        )
        .agg(
            *(
                F.count_if(~spans_cells & F.isnotnull(column)).alias(name)
                for name, column in distinct.items()
            ),
            *(F.sum(name).alias(name) for name in sums),
        )
    )
    return cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(
            (F.sum(name) + F.count_distinct(f"_shared_{column}")).alias(name)
            for name, column in distinct.items()
        ),
        *(total(name).alias(name) for name in sums),
    )
