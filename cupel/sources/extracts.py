"""Readers for a directory of Parquet extracts: the six raw tables, an incremental CRM extract, and the line archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.schemas import FEED_LINES, Feed, Layer, Table

# Fixed reference timestamp that the predefined queries over extracts use as the current time.
AS_OF = datetime(2025, 1, 1)
TODAY = AS_OF.date()


def get_extract_path(data_dir: str, table: Table, suffix: str = "") -> str:
    """Return the path of a table's extract, which may be a single file or a directory."""
    return f"{data_dir}/{table.name.partition('.')[2]}{suffix}.parquet"


def read_extracts(spark: SparkSession, data_dir: str) -> Layer:
    """Read the six raw tables as a bronze layer."""
    return Layer(
        lambda feed: spark.read.schema(feed.bronze.schema).parquet(
            get_extract_path(data_dir, feed.bronze)
        )
    )


def read_later_extract(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw incremental rows that the CRM sent after its full extract."""
    return spark.read.schema(feed.bronze.schema).parquet(
        get_extract_path(data_dir, feed.bronze, "_next")
    )


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of all delivered CSV files, one row per line."""
    return spark.read.schema(FEED_LINES.schema).parquet(
        get_extract_path(data_dir, FEED_LINES)
    )
