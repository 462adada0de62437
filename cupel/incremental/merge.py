"""Replace rows by key in a partitioned table, rewriting only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.sieve import split_by_bloom_filter
from cupel.operators.skew import skew_join, repartition_for_write
from cupel.schemas import Table
from cupel.sources.warehouse import StagedChange, Warehouse


def stage_replacement(
    warehouse: Warehouse,
    table: Table,
    key: str,
    incoming: DataFrame,
    delete_keys: DataFrame | None = None,
) -> StagedChange:
    """Stage a change that deletes all stored rows whose ``key`` is in ``delete_keys`` and inserts ``incoming``.

    ``delete_keys`` defaults to ``incoming``. Both are read more than once, so they should be materialized
    or cheap to recompute. Partitions with no deletes or inserts keep their files.
    """
    partition_col = table.partition_by
    incoming = incoming.select(*table.columns)
    if not warehouse.holds(table):
        return warehouse.stage(
            table, repartition_for_write(incoming, partition_col, like=incoming)
        )

    stored = warehouse.read(table)
    keys = (incoming if delete_keys is None else delete_keys).select(key).distinct()
    deleted_rows = skew_join(
        split_by_bloom_filter(stored.select(key, partition_col), keys, key)[0],
        keys,
        key,
        "left_semi",
    )
    affected_partitions = [
        row[0]
        for row in deleted_rows.select(partition_col)
        .union(incoming.select(partition_col))
        .distinct()
        .collect()
    ]
    partition_filter = F.col(partition_col).isin(
        [value for value in affected_partitions if value is not None]
    )
    if None in affected_partitions:
        partition_filter |= F.isnull(partition_col)
    affected_rows = stored.filter(partition_filter)
    candidates, non_candidates = split_by_bloom_filter(affected_rows, keys, key)
    retained_rows = non_candidates.union(skew_join(candidates, keys, key, "left_anti"))
    rewritten = repartition_for_write(
        retained_rows.union(incoming), partition_col, like=affected_rows.union(incoming)
    )
    return warehouse.stage(table, rewritten).replacing_partitions(affected_partitions)
