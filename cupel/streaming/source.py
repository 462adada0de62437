"""Streaming Parquet sources that watch a landing folder or replay an existing extract."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cupel.schemas import Table
from cupel.sources.scratch import new_scratch_path

_MIN_ROWS_PER_FILE = 25_000


def watch_folder(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that land in a folder, with the table's declared schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(
    spark: SparkSession, path: str, table: Table, num_batches: int = 3
) -> DataFrame:
    """Stream an existing extract in roughly ``num_batches`` micro-batches to backfill a streaming job.

    A file cannot be split across batches, so an extract with too few files is first rewritten,
    unchanged and without a shuffle, into enough files to keep the cores busy in every batch.
    """
    extract_df = spark.read.schema(table.schema).parquet(path)
    if len(extract_df.inputFiles()) < num_batches:
        path = new_scratch_path(spark)
        rows_per_batch = extract_df.count() / num_batches
        files_per_batch = max(
            1,
            min(
                spark.sparkContext.defaultParallelism,
                rows_per_batch // _MIN_ROWS_PER_FILE,
            ),
        )
        extract_df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(path)
        extract_df = spark.read.schema(table.schema).parquet(path)
    num_files = len(extract_df.inputFiles())
    return watch_folder(
        spark,
        path,
        table,
        math.ceil(num_files / num_batches) if num_files >= 2 * num_batches else 1,
    )
