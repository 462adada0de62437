"""Operators for versioned records with effective dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.relational import drop_null_keys
from cupel.operators.skew import skew_join
from cupel.sources.scratch import materialize

_SAME_DAY_SHARDS = 256
# Maximum number of versions compared with each event. Longer histories are split into buckets of this many days.
_VERSIONS_PER_BUCKET = 128


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 on the map side, so even a very large group shuffles
    at most ``limit`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tiebreakers: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest record for each key, ranking null ``order_by`` values last.

    Ties are broken by ``tiebreakers`` in ascending order, which default to all other columns.
    """
    if tiebreakers is None:
        tiebreakers = [name for name in df.columns if name not in (*keys, order_by)]
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(order_by), *tiebreakers], 1, "_rank"
    ).drop("_rank")


def with_next_start(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the start date of the key's next version, ordered by ``start_col`` and ``tiebreakers``.

    This computes ``lead`` in two stages so that no task sorts all of a long history. If a row has a
    successor in the same day and shard, its next start date is that day. Only the last row of each
    day and shard goes into the window over the key's full history.
    """
    order_by = [start_col, *tiebreakers]
    shard_window = Window.partitionBy(*keys, "_day", "_shard").orderBy(*order_by)
    sharded_df = df.withColumns(
        {
            "_day": F.col(start_col).cast("date"),
            "_shard": F.pmod(
                F.hash(F.spark_partition_id(), *order_by), _SAME_DAY_SHARDS
            ),
        }
    ).withColumn("_settled", F.lead("_shard").over(shard_window).isNotNull())
    history_window = Window.partitionBy(
        *keys, F.when(F.col("_settled"), F.hash("_day", "_shard"))
    ).orderBy(*order_by)
    next_start = F.when(F.col("_settled"), F.col("_day")).otherwise(
        F.lead("_day").over(history_window)
    )
    return sharded_df.withColumn(output_col, next_start).drop(
        "_day", "_shard", "_settled"
    )


def close_versions(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    tiebreakers: Sequence[str],
    end_col: str,
) -> DataFrame:
    """Set ``end_col`` to the day before the next version starts, or null for the latest version."""
    return with_next_start(df, keys, start_col, tiebreakers, end_col).withColumn(
        end_col, F.date_sub(end_col, 1)
    )


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the versions with a null end date."""
    return df.filter(F.col(end_col).isNull())


def find_version_gaps(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Return versions that do not end the day before the next one starts (``next_start_dt``). Open versions are ignored."""
    next_start_df = with_next_start(df, keys, start_col, tiebreakers, "next_start_dt")
    return next_start_df.filter(F.col(end_col) != F.date_sub("next_start_dt", 1))


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    priority: Sequence[Column | str],
) -> DataFrame:
    """Join each event to the latest version of its ``key`` that starts on or before its ``date_col``.

    If several versions start on the same day, the first in ``priority`` order is used. Each event is
    returned exactly once, with nulls if no version applies. The work per event is bounded regardless
    of history length.
    """
    daily_df = top_n_per_group(
        drop_null_keys(versions_df, [key, start_col]),
        [key, start_col],
        priority,
        1,
        "_rank",
    ).drop("_rank")
    history_window = Window.partitionBy(key)
    periods_df = materialize(
        daily_df.select(
            "*",
            F.lead(start_col).over(history_window.orderBy(start_col)).alias("_until"),
            (F.count("*").over(history_window) > _VERSIONS_PER_BUCKET).alias(
                "_is_long"
            ),
        )
    )
    join_keys = [key]
    if not periods_df.filter("_is_long").isEmpty():
        events_df, periods_df = _add_time_buckets(
            events_df, periods_df, key, date_col, start_col
        )
        join_keys.append("_span")

    is_effective = (F.col(start_col) <= F.col(date_col)) & (
        F.col("_until").isNull() | (F.col(date_col) < F.col("_until"))
    )
    joined_df = skew_join(
        events_df,
        periods_df.drop("_is_long"),
        join_keys,
        "left",
        condition=is_effective,
    )
    return joined_df.drop("_until", "_span")


def _add_time_buckets(
    events_df: DataFrame, periods_df: DataFrame, key: str, date_col: str, start_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_span`` as an extra join key: the time bucket for long histories, otherwise 0.

    Each period is replicated to every bucket it overlaps. An open-ended period goes only into the
    bucket where it starts, and later events are assigned to that bucket.
    """

    def to_bucket(date: Column | str) -> Column:
        return F.floor(F.unix_date(date) / _VERSIONS_PER_BUCKET)

    bucket_range = F.sequence(
        to_bucket(start_col), to_bucket(F.coalesce(F.date_sub("_until", 1), start_col))
    )
    period_buckets = F.explode(
        F.when(F.col("_is_long"), bucket_range).otherwise(F.lit([0]))
    )
    last_buckets_df = periods_df.filter("_is_long AND _until IS NULL").select(
        key, to_bucket(start_col).alias("_span")
    )
    event_bucket = F.when(F.isnull("_span"), 0).otherwise(
        F.least(to_bucket(date_col), "_span")
    )
    events_df = skew_join(
        events_df, materialize(last_buckets_df), key, "left", right_may_be_hot=False
    )
    return events_df.withColumn("_span", event_bucket), periods_df.withColumn(
        "_span", period_buckets
    )
