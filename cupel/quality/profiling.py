"""Data profiling: column statistics, heavy hitters and price outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cupel.functions.measures import zero_if_null, total
from cupel.functions.rules import rule_trimmed
from cupel.operators.aggregates import lower_median, sketch_merge_salt
from cupel.operators.relational import union_all
from cupel.operators.skew import skew_join
from cupel.session import create_local_dataframe
from cupel.sources.scratch import materialize


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact row, null and distinct counts, and the count of its most frequent value.

    String columns also get blank and padded value counts and a maximum length. Each table is
    scanned once and aggregated to value counts, from which all statistics are derived.
    """
    column_metadata, value_count_dfs = [], []
    for table_name, df in tables.items():
        value_count_dfs.append(_count_values(df, first_slot=len(column_metadata)))
        for name, dtype in df.dtypes:
            column_metadata.append(
                {
                    "slot": len(column_metadata),
                    "table_name": table_name,
                    "column_name": name,
                    "kind": dtype,
                }
            )

    value_count = F.col("count")
    text_value = F.col("text")
    has_value = text_value.isNotNull() | F.isnotnull("number")
    stats_df = (
        union_all(value_count_dfs)
        .groupBy("slot")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(F.when(~has_value, value_count)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.max(F.when(has_value, value_count)).alias("top_count"),
            F.sum(F.when(F.trim(text_value) == "", value_count)).alias("blank_count"),
            F.sum(F.when(rule_trimmed(text_value), value_count)).alias("padded_count"),
            F.max(F.length(text_value)).alias("max_length"),
        )
    )
    schema = "slot int, table_name string, column_name string, kind string"
    metadata_df = create_local_dataframe(stats_df.sparkSession, column_metadata, schema)
    is_string = F.col("kind") == "string"
    return metadata_df.join(F.broadcast(stats_df), "slot", "left").select(
        "table_name",
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_count")
        ),
        *(
            F.when(is_string, zero_if_null(name)).alias(name)
            for name in ("blank_count", "padded_count")
        ),
        F.when(is_string, F.col("max_length")).alias("max_length"),
    )


def _count_values(df: DataFrame, first_slot: int) -> DataFrame:
    """Return the ``count`` of each value in each column, with columns indexed by ``slot``.

    Integer values are stored in ``number`` rather than ``text`` to avoid casting them to string.
    """
    stack_args = []
    for slot, field in enumerate(df.schema, start=first_slot):
        if isinstance(field.dataType, IntegralType):
            stack_args.append(f"{slot}, string(NULL), bigint(`{field.name}`)")
        else:
            stack_args.append(f"{slot}, string(`{field.name}`), bigint(NULL)")
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, text, number)"
    )
    return unpivoted_df.groupBy("slot", "text", "number").count()


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that account for a large share of all rows, in one pass using frequent-items sketches.

    Values in at least ``min_share`` of the rows are always reported; those below half of that never are.
    Estimated counts are accurate to within ``min_share / 10`` of the total row count.
    """
    max_items_tracked = int(40 / min_share)
    top_k = int(2 / min_share)
    sketches_df = (
        df.groupBy(sketch_merge_salt())
        .agg(
            F.count("*").alias("total_lines"),
            *(
                F.expr(f"approx_top_k_accumulate({name}, {max_items_tracked})").alias(
                    name
                )
                for name in columns
            ),
        )
        # Without a grouping key, tasks that receive no sketches would try to combine empty input and fail.
        .groupBy(F.lit(True))
        .agg(
            total("total_lines").alias("total_lines"),
            *(
                F.expr(f"approx_top_k_combine({name}, {max_items_tracked})").alias(name)
                for name in columns
            ),
        )
    )
    estimate_exprs = (
        F.expr(
            f"transform(approx_top_k_estimate({name}, {top_k}), top -> named_struct("
            f"'column_name', '{name}', 'key_value', CAST(top.item AS string), 'estimated_lines', top.count))"
        )
        for name in columns
    )
    return sketches_df.select(
        F.inline(F.concat(*estimate_exprs)), "total_lines"
    ).filter(
        F.isnotnull("key_value")
        & (F.col("estimated_lines") >= F.col("total_lines") * min_share * 0.75)
    )


def find_price_outliers(
    sales_df: DataFrame, factor: int = 3, min_lines: int = 10
) -> DataFrame:
    """Find order lines priced more than ``factor`` times above or below their product's exact lower median."""
    priced_df = sales_df.filter("sls_prd_key IS NOT NULL AND sls_price > 0")
    medians_df = (
        lower_median(priced_df, "sls_prd_key", "sls_price")
        .filter(F.col("row_count") >= min_lines)
        .select("sls_prd_key", F.col("median").alias("median_price"))
    )
    price = F.col("sls_price")
    median_price = F.col("median_price")
    direction = F.when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    return (
        skew_join(
            priced_df, materialize(medians_df), "sls_prd_key", right_may_be_hot=False
        )
        .select(
            "sls_ord_num",
            "sls_prd_key",
            "sls_order_dt",
            "sls_price",
            "median_price",
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )
