"""Projections, filters and counts shared by all layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.rules import rule_not_null


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a source-to-target mapping, in mapping order."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows in which any of the keys is null."""
    return df.filter(~rule_not_null(*map(F.col, keys)))


def add_load_timestamp(df: DataFrame, as_of: datetime, output_col: str) -> DataFrame:
    """Add the load time as a ``timestamp_ntz`` column, which is independent of the session time zone."""
    return df.withColumn(output_col, F.lit(as_of.isoformat()).cast("timestamp_ntz"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], skip_null: bool = False
) -> DataFrame:
    """Return duplicate keys with their ``duplicate_count``. Nulls compare equal unless ``skip_null`` excludes them."""
    filtered_df = drop_null_keys(df, keys) if skip_null else df
    return (
        filtered_df.groupBy(*keys)
        .agg(F.count("*").alias("duplicate_count"))
        .filter("duplicate_count > 1")
    )


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column in ascending order."""
    return df.select(column).distinct().orderBy(column)
