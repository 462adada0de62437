"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.session import configure_local_checkpoint_dir
from cupel.sources.files import TemporaryFolder

_roots: dict[tuple[str, str], TemporaryFolder] = {}
_roots_lock = Lock()
_scope: ContextVar[TemporaryFolder] = ContextVar("scratch_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return configured_dir or configure_local_checkpoint_dir(spark)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage, valid until the current :func:`scratch_scope` or application ends."""
    folder = _scope.get(None)
    if folder is None:
        checkpoint_dir = _get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        with _roots_lock:
            if cache_key not in _roots:
                _roots[cache_key] = TemporaryFolder(spark, checkpoint_dir)
        folder = _roots[cache_key]
    return folder.path(uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote within the block. Meant for long-running applications."""
    with closing(TemporaryFolder(spark, _get_checkpoint_dir(spark))) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Uses Parquet rather than an RDD checkpoint so that readers can prune columns and the
    planner knows the actual size when deciding whether to broadcast.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("figure")))
    return materialized_df, observation.get["figure"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return materialize_with_metric(df, F.count("*"))
