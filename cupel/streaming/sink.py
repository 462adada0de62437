"""Exactly-once streaming sink for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel.session import get_shuffle_partitions
from cupel.sources.compaction import compact_if_fragmented
from cupel.sources.scratch import scratch_scope
from cupel.sources.warehouse import StagedChange, Warehouse

# Unbounded state must be stored on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = Lock()


@dataclass(frozen=True)
class WarehouseSink:
    """The target warehouse and trigger settings for streaming jobs.

    Without a trigger ``interval`` such as ``"1 minute"``, a job processes the available data and stops.
    ``partitions`` sets the number of state partitions, which is fixed at a job's first start. It
    defaults to the session's number of shuffle partitions.
    """

    warehouse: Warehouse
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        stage_batch: Callable[[DataFrame], Sequence[StagedChange]],
        mode: str = "append",
        large_state: bool = False,
        tidy: Callable[[Warehouse], None] = lambda warehouse: None,
    ) -> StreamingQuery:
        """Start or resume the named job, committing the changes ``stage_batch`` returns for each micro-batch.

        The batch ID is stored in the same commit as the rows, so a batch that Spark replays after a
        crash is not applied twice. After each batch, the ``tidy`` maintenance callback runs and any
        fragmented output tables are compacted.
        """
        batch_id_key = f"stream:{name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = self.warehouse.mark(batch_id_key, -1)
            if batch_id > last_batch_id:
                with scratch_scope(self.warehouse.spark):
                    changes = stage_batch(batch_df)
                    self.warehouse.commit(*changes, marks={batch_id_key: batch_id})
                    tidy(self.warehouse)
                    for change in changes:
                        compact_if_fragmented(self.warehouse, change.table)
            elif batch_id == last_batch_id:
                # Stateful operators only commit their state once the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The checkpoint of {name} is at batch {batch_id}, but its tables are at {last_batch_id}"
                )

        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.warehouse.root.path(f"streams/{name}"))
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        spark = stream.sparkSession
        settings = {
            "spark.sql.shuffle.partitions": str(
                self.partitions or get_shuffle_partitions(spark)
            )
        }
        with _stream_start_lock, _override_settings(
            spark, settings | (_ROCKSDB_STATE_STORE_SETTINGS if large_state else {})
        ):
            return writer.start()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
