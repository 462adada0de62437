"""SparkSession helpers: session setup, concurrent actions, and small local DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# In seconds. Cancellation is retried because an action may still be planning its next job.
_CANCEL_INTERVAL = 0.5


def build_session(
    master: str | None = None, conf: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a SparkSession. On a cluster, leave ``master`` and resource sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName("cupel").config(
        "spark.sql.session.timeZone", "UTC"
    )
    if master:
        builder = builder.master(master).config("spark.ui.enabled", "false")
    return builder.config(map=dict(conf or {})).getOrCreate()


def configure_local_checkpoint_dir(spark: SparkSession) -> str:
    """Set and return a temporary checkpoint directory in local mode. Cluster sessions must configure their own."""
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.gettempdir())
    return sc.getCheckpointDir()


def clone_session(spark: SparkSession, conf: Mapping[str, Any]) -> SparkSession:
    """Clone the session with config overrides, which apply to any files read through the clone."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_settings(df: DataFrame, conf: Mapping[str, Any]) -> DataFrame:
    """Rebind ``df`` to a session from :func:`clone_session`, leaving the caller's session config unchanged."""
    spark = df.sparkSession
    view_name = f"cupel_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return clone_session(spark, conf).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but far too high after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def started(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    The actions inherit the caller's job group. Exiting the context cancels the jobs of any
    unfinished actions, so a failure can propagate without waiting for the others to complete.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def run_with_tag(action: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for action in actions
        ]
        try:
            yield futures
        finally:
            while wait(futures, timeout=_CANCEL_INTERVAL).not_done:
                sc.cancelJobsWithTag(job_tag)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with started(spark, actions) as futures:
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so that it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
