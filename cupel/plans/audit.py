"""Load multiple tables as a single audited, restartable batch."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Literal

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.schemas import Table
from cupel.session import create_local_dataframe, started
from cupel.sources.compaction import compact_if_fragmented
from cupel.sources.warehouse import StagedChange, Warehouse

logger = logging.getLogger(__name__)

OnError = Literal["raise", "report"]

# One row per table per run, plus a run summary row with a null step and table name.
LOAD_AUDIT = Table(
    "audit.loads",
    {
        "run_id": "string",
        "layer": "string",
        "batch": "string",
        "attempt": "int",
        "step": "int",
        "table_name": "string",
        "status": "string",
        "rows_read": "bigint",
        "rows_written": "bigint",
        "started_at": "timestamp_ntz",
        "duration_ms": "bigint",
        "error_class": "string",
        "error_message": "string",
    },
    incremental=True,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the logs."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class StagedResult:
    """The staged output of a load step.

    ``objection`` is an error that fails the step even though its rows were staged. ``notes`` are
    auxiliary changes, such as quarantined lines, that are committed either way.
    """

    change: StagedChange
    rows_read: int | None = None
    notes: Sequence[StagedChange] = ()
    objection: Exception | None = None


@dataclass(frozen=True)
class LoadStep:
    """A target table in a batch and the function that stages its new rows."""

    table: Table
    stage: Callable[[], StagedResult]

    @classmethod
    def writing(
        cls, warehouse: Warehouse, table: Table, build_df: Callable[[], DataFrame]
    ) -> LoadStep:
        """Create a step that overwrites the table with the result of ``build_df``."""
        return cls(table, lambda: StagedResult(warehouse.stage(table, build_df())))


@dataclass
class _AuditRecord:
    """Status, metrics and error details for a single step or a whole run."""

    status: str
    started_at: datetime = field(default_factory=utc_now)
    duration_ms: int = 0
    rows_read: int | None = None
    rows_written: int = 0
    error_class: str | None = None
    error_message: str | None = None

    @contextmanager
    def timed(self) -> Iterator[None]:
        start = time.monotonic()
        try:
            yield
        finally:
            self.duration_ms = int((time.monotonic() - start) * 1000)

    def fail(self, error: Exception) -> None:
        condition = (
            error.getCondition() if isinstance(error, PySparkException) else None
        )
        self.status, self.error_class, self.error_message = (
            "failed",
            condition or type(error).__name__,
            str(error),
        )


def get_last_batch(warehouse: Warehouse, layer: str) -> str | None:
    """Return the label of the layer's most recently started batch."""
    return warehouse.mark(f"load:{layer}", {}).get("batch")


def run_audited_load(
    warehouse: Warehouse,
    layer: str,
    batch: str,
    steps: Sequence[LoadStep],
    on_error: OnError = "raise",
    resume: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Load tables in order until one fails, write the audit log, and return one audit row per table.

    Tables are staged concurrently but committed sequentially. Tables before a failure are
    ``loaded``, while the ``failed`` table and the ``skipped`` ones after it are left unchanged.
    With ``resume``, tables committed by an earlier attempt at the same batch are ``kept``.
    Pass a ``run_id`` if the steps write rows that reference this run.
    """
    checkpoint = _BatchCheckpoint(warehouse, f"load:{layer}", batch, resume)
    step_records = {
        step: _AuditRecord("kept" if checkpoint.has_loaded(step.table) else "skipped")
        for step in steps
    }
    run_record = _AuditRecord("loaded")
    with run_record.timed():
        pending = {
            step: record
            for step, record in step_records.items()
            if record.status != "kept"
        }
        error = _run_steps(warehouse.spark, pending, checkpoint)
    run_record.rows_read = sum(
        record.rows_read or 0 for record in step_records.values()
    )
    run_record.rows_written = sum(
        record.rows_written for record in step_records.values()
    )
    if error:
        run_record.fail(error)

    run_metadata = {
        "run_id": run_id or uuid.uuid4().hex,
        "layer": layer,
        "batch": batch,
        "attempt": checkpoint.attempt,
    }
    step_rows = [
        {
            **run_metadata,
            "step": step_number,
            "table_name": step.table.name,
            **asdict(step_records[step]),
        }
        for step_number, step in enumerate(steps, start=1)
    ]
    audit_df = create_local_dataframe(
        warehouse.spark,
        [*step_rows, {**run_metadata, **asdict(run_record)}],
        LOAD_AUDIT.schema,
    )
    warehouse.commit(warehouse.stage(LOAD_AUDIT, audit_df.coalesce(1)).appended())
    compact_if_fragmented(warehouse, LOAD_AUDIT)
    if error and on_error == "raise":
        raise error
    return warehouse.read(LOAD_AUDIT).filter(
        (F.col("run_id") == run_metadata["run_id"]) & F.col("step").isNotNull()
    )


class _BatchCheckpoint:
    """Tracks a batch's loaded tables. Committed atomically with each table, so it stays consistent after a crash."""

    def __init__(
        self, warehouse: Warehouse, checkpoint_key: str, batch: str, resume: bool
    ):
        previous_state = warehouse.mark(checkpoint_key, {})
        if not resume or previous_state.get("batch") != batch:
            previous_state = {"attempt": 0, "loaded": []}
        self.attempt: int = previous_state["attempt"] + 1
        self._warehouse = warehouse
        self._mark = checkpoint_key
        self._batch = batch
        self._loaded = previous_state["loaded"]
        self.commit()

    def has_loaded(self, table: Table) -> bool:
        return table.name in self._loaded

    def commit(self, *changes: StagedChange, completing: Table | None = None) -> None:
        loaded_tables = [*self._loaded, completing.name] if completing else self._loaded
        state = {"batch": self._batch, "attempt": self.attempt, "loaded": loaded_tables}
        self._warehouse.commit(*changes, marks={self._mark: state})
        self._loaded = loaded_tables


def _run_steps(
    spark: SparkSession,
    pending: Mapping[LoadStep, _AuditRecord],
    checkpoint: _BatchCheckpoint,
) -> Exception | None:
    """Stage and commit the steps, update their audit records, and return the error that stopped them, if any."""

    def stage(step: LoadStep) -> StagedResult:
        with pending[step].timed():
            return step.stage()

    with started(spark, [partial(stage, step) for step in pending]) as futures:
        for (step, record), future in zip(pending.items(), futures):
            try:
                staged = future.result()
                record.rows_read = staged.rows_read
                if staged.objection:
                    checkpoint.commit(*staged.notes)
                    raise staged.objection
                checkpoint.commit(staged.change, *staged.notes, completing=step.table)
            except Exception as error:
                record.fail(error)
                logger.warning("%s failed: %s", step.table.name, record.error_class)
                return error
            record.status, record.rows_written = "loaded", staged.change.rows
            logger.info(
                "%s loaded: %d rows in %d ms",
                step.table.name,
                record.rows_written,
                record.duration_ms,
            )
    return None
