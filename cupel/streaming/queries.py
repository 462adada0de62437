"""Entry points that run the streaming jobs on a folder of extracts.

Each replays an extract into a temporary warehouse in several micro-batches and returns the stored result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.queries import silver_layer
from cupel.session import estimate_size_in_bytes, get_shuffle_partitions
from cupel.sources.extracts import TODAY, get_extract_path
from cupel.sources.warehouse import Warehouse
from cupel.streaming.jobs import JOBS
from cupel.streaming.sink import WarehouseSink
from cupel.streaming.source import replay

# A replay's input size is known up front, so small inputs can avoid opening a state store per shuffle partition.
_MIN_BYTES_PER_STATE_PARTITION = 1 << 20


def _replay_job(
    spark: SparkSession, data_dir: str, job_name: str, **options: object
) -> DataFrame:
    job = JOBS[job_name]
    warehouse = Warehouse.temporary(spark)
    path = get_extract_path(data_dir, job.source)
    input_bytes = estimate_size_in_bytes(
        spark.read.schema(job.source.schema).parquet(path)
    )
    num_partitions = min(
        get_shuffle_partitions(spark),
        math.ceil(input_bytes / _MIN_BYTES_PER_STATE_PARTITION),
    )
    job.prepare(warehouse, silver_layer(spark, data_dir))
    sink = WarehouseSink(warehouse, partitions=num_partitions)
    job.start(sink, replay(spark, path, job.source), **options).awaitTermination()
    return job.result(warehouse)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CSV lines and return accepted, rejected and skipped counts per delivery and feed."""
    return _replay_job(spark, data_dir, "feed_ingest")


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver customers from a stream of CRM records, with the number of records seen per customer."""
    return _replay_job(spark, data_dir, "latest_customers")


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of order lines and return the cleaned result."""
    return _replay_job(spark, data_dir, "sales_dedup")


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table by joining each micro-batch to the stored dimensions."""
    return _replay_job(spark, data_dir, "fact_sales")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales totals from a stream, updating past dates when lines arrive late."""
    return _replay_job(spark, data_dir, "daily_sales")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of sales rule violations per order month."""
    return _replay_job(spark, data_dir, "quality_monitor", today=TODAY)
