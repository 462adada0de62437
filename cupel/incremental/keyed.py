"""Merge-on-read tables, where the cost of an upsert scales with the change rather than the table.

The new rows of each changed key are appended to a change log with a batch number. Readers take a
key's rows from its latest batch, or from the base table if the key is not in the log. The log is
periodically compacted into the base table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.relational import union_all
from cupel.operators.sieve import split_by_bloom_filter
from cupel.schemas import Table
from cupel.sources import compaction
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import StagedChange, Warehouse

# A fragmented log is compacted into the base table once it reaches this fraction of the base table's size.
_COMPACTION_RATIO = 0.25


class KeyedTable:
    """A table in which all rows with the same non-null ``key`` are replaced together."""

    def __init__(self, name: str, columns: Mapping[str, str], key: str):
        self.key = key
        self.base = Table(f"{name}_base", columns)
        self.log = Table(
            f"{name}_log",
            {**columns, "batch": "bigint", "is_removal": "boolean"},
            incremental=True,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current rows. Base rows are shuffled only if the log may replace them."""
        base, log = warehouse.at_one_commit(
            lambda: (warehouse.read(self.base), warehouse.read(self.log))
        )
        latest_batches = log.groupBy(self.key).agg(F.max("batch").alias("batch"))
        changed = log.join(latest_batches, [self.key, "batch"], "left_semi").filter(
            "is_removal IS NULL"
        )
        candidates, non_candidates = split_by_bloom_filter(
            base, log.select(self.key), self.key
        )
        unchanged = candidates.join(
            latest_batches.select(self.key), self.key, "left_anti"
        )
        return union_all([non_candidates, unchanged, changed]).select(
            *self.base.columns
        )

    def stage_all(self, warehouse: Warehouse, df: DataFrame) -> list[StagedChange]:
        """Stage a full overwrite of the table with ``df``."""
        return [warehouse.stage(self.base, df), StagedChange(self.log, (), 0)]

    def stage_upsert(
        self, warehouse: Warehouse, df: DataFrame, cleared: DataFrame | None = None
    ) -> StagedChange:
        """Stage an upsert of ``df`` by key, also deleting the stored rows of the keys in ``cleared``."""
        tombstones = (df.limit(0) if cleared is None else cleared).select(
            self.key, F.lit(True).alias("is_removal")
        )
        entries = union_all([df, tombstones]).withColumn(
            "batch", F.lit(warehouse.version)
        )
        return warehouse.stage(self.log, entries).appended()

    def stage_difference(
        self, warehouse: Warehouse, before: DataFrame, after: DataFrame
    ) -> StagedChange:
        """Compare the ``before`` and ``after`` rows of a set of keys, and stage only the keys that changed.

        ``after`` is read twice, so it should be materialized.
        """
        signed = union_all(
            [before.withColumn("sign", F.lit(-1)), after.withColumn("sign", F.lit(1))]
        )
        diff = (
            signed.groupBy(*self.base.columns)
            .agg(F.sum("sign").alias("surplus"))
            .filter("surplus <> 0")
        )
        changed_keys = materialize(diff.select(self.key).distinct())
        return self.stage_upsert(
            warehouse,
            after.join(changed_keys, self.key, "left_semi"),
            cleared=changed_keys,
        )

    def tidy(self, warehouse: Warehouse) -> None:
        """Compact a fragmented log: merge it into the base table if it is large, otherwise merge its small writes."""
        if (
            len(compaction.group_folders_by_write(warehouse, self.log))
            <= compaction.MAX_WRITES
        ):
            return
        log_bytes, base_bytes = (
            compaction.get_stored_bytes(warehouse, warehouse.folders(table))
            for table in (self.log, self.base)
        )
        if log_bytes >= _COMPACTION_RATIO * base_bytes:
            warehouse.commit(*self.stage_all(warehouse, self.read(warehouse)))
        else:
            compaction.compact_if_fragmented(warehouse, self.log)
