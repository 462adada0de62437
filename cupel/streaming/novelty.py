"""Detect first-seen groups in a streaming aggregation.

This is an alternative to ``dropDuplicates``. Partial aggregation combines duplicates before the
shuffle, so a heavily duplicated row does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp to each row. Spark reuses the same timestamp if it replays the batch."""
    return stream.withColumn("_batch_time", F.current_timestamp())


def is_first_seen() -> Column:
    """Return an aggregate expression that is true if the group first appeared in the current batch.

    Requires :func:`with_batch_time` and update mode, which only emits groups that received rows in the
    current batch. If all of a group's rows share one batch time, that batch must be the current one.
    """
    return F.min("_batch_time") == F.max("_batch_time")
