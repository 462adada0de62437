"""Parquet tables with staged writes and atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, every write goes
to a new folder under ``data/``, and a small versioned manifest under ``commits/`` then records which
folders make up each table. As a result, a failed job leaves all tables unchanged, a commit can span
several tables, and in-flight reads stay valid. Nothing is ever deleted.

A warehouse supports one writing application at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from threading import RLock
from typing import Any, TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.functions.rules import any_of
from cupel.schemas import Table
from cupel.session import create_local_dataframe, with_settings
from cupel.sources.catalog import Catalog
from cupel.sources.files import Folder
from cupel.sources.scratch import new_scratch_path

T = TypeVar("T")

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# By default a task sorts all of its rows by partition before writing. With concurrent writers it writes rows
# as they arrive, and falls back to sorting the remainder once this many files are open.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}

_commit_locks: defaultdict[str, RLock] = defaultdict(RLock)


class TableDefinitionError(ValueError):
    """Raised when rows or a change conflict with the table's declared or stored definition."""


@dataclass(frozen=True)
class StagedChange:
    """Rows that are written but not yet visible. By default, committing the change overwrites the table."""

    table: Table
    folders: tuple[str, ...]
    rows: int
    keeps: Callable[[str], bool] | None = None

    def appended(self) -> StagedChange:
        """Return a copy of this change that appends to the table."""
        return replace(self, keeps=lambda folder: True)

    def replacing_partitions(self, values: Iterable[Any]) -> StagedChange:
        """Return a copy of this change that overwrites only the partitions with the given values."""
        replaced_partitions = {
            _NULL_PARTITION if value in (None, "") else str(value) for value in values
        }
        return replace(
            self,
            keeps=lambda folder: unquote(folder.rpartition("=")[2])
            not in replaced_partitions,
        )


class Warehouse:
    """A collection of tables stored under one root folder.

    Tables are also registered in Spark's catalog, unless they are both incremental and partitioned.
    Namespaces start with ``prefix``, so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root)
        self.catalog = Catalog(spark, self.root, prefix)
        self._lock = _commit_locks[self.root.location]
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "marks": {}}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, with a unique catalog prefix."""
        return cls(spark, new_scratch_path(spark), f"cupel_{uuid.uuid4().hex[:12]}_")

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse with no cached state, as after an application restart."""
        return Warehouse(self.spark, self.root.location, self.catalog.prefix)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest()["version"]

    def at_one_commit(self, read_tables: Callable[[], T]) -> T:
        """Read several tables from a consistent snapshot, retrying if a concurrent commit occurs."""
        while True:
            version, snapshot = self.version, read_tables()
            if self.version == version:
                return snapshot

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders as of the latest commit."""
        metadata = self._latest()["tables"].get(table.name)
        if metadata and metadata["definition"] != _format_table_definition(table):
            raise TableDefinitionError(
                f"{table.name} is stored as {metadata['definition']}; recreate it to change that"
            )
        return metadata["folders"] if metadata else []

    def read(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, or only the given ``folders``. Later commits do not affect the result."""
        folders = self.folders(table) if folders is None else folders
        if not folders:
            return create_local_dataframe(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self.root.path("data")
        )
        return reader.parquet(*map(self.root.path, folders)).select(*table.columns)

    def require(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but raise ``LookupError`` if the table does not exist."""
        if not self.holds(table):
            raise LookupError(
                f"{table.name} has not been loaded in {self.root.location}"
            )
        return self.read(table)

    def holds(self, table: Table) -> bool:
        """Return whether the table has been created or written."""
        return table.name in self._latest()["tables"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that a job stored with a commit, such as its last applied batch ID."""
        return self._latest()["marks"].get(name, default)

    def create(self, *tables: Table, recreate: bool = False) -> None:
        """Create missing tables and register them in the catalog. ``recreate`` redefines and truncates existing ones."""
        with self._lock:
            tables_to_create = [
                table for table in tables if recreate or not self.holds(table)
            ]
            if tables_to_create:
                self._save({table: [] for table in tables_to_create}, {})
            for table in tables:
                self._register(table, redefine=table in tables_to_create)

    def full_refresh(self, table: Table, df: DataFrame, recreate: bool = False) -> int:
        """Overwrite a table, creating it if missing, and return the number of rows written.

        With ``recreate``, the table's schema may differ from the stored one.
        """
        change = self.stage(table, df)
        with self._lock:
            if recreate:
                self._save({table: change.folders}, {})
                self._register(table, redefine=True)
            else:
                self.commit(change)
        return change.rows

    def stage(self, table: Table, df: DataFrame) -> StagedChange:
        """Write rows with the table's declared column order and types, without committing them."""
        observation = Observation()
        metrics = [F.count("*").alias("rows")]
        if table.widths:
            is_too_long = any_of(
                F.length(name) > width for name, width in table.widths.items()
            )
            metrics.append(F.count_if(is_too_long).alias("too_long"))
        output_df = df.selectExpr(*_build_cast_expressions(table.types)).observe(
            observation, *metrics
        )
        batch_folder = _new_batch_folder()
        output_df.write.parquet(
            self.root.path(f"{batch_folder}/table={table.name}"),
            partitionBy=table.partition_by,
        )
        counts = observation.get
        if counts.get("too_long"):
            raise TableDefinitionError(
                f"{counts['too_long']} rows hold text that is too long for {table.name}"
            )
        return self._staged(table, batch_folder, counts["rows"])

    def stage_routed(
        self, df: DataFrame, target_table: Column, tables: Sequence[Table]
    ) -> list[StagedChange]:
        """Route rows to several tables with the same partition column, staging them in a single pass.

        ``target_table`` evaluates to each row's table name, and ``df`` must contain the columns of every table.
        """
        observation = Observation()
        column_types = {
            name: data_type
            for table in tables
            for name, data_type in table.types.items()
        }
        output_df = with_settings(
            df.withColumn("table", target_table).selectExpr(
                "table", *_build_cast_expressions(column_types)
            ),
            _CONCURRENT_WRITER_SETTINGS,
        )
        metrics = (
            F.count_if(F.col("table") == table.name).alias(table.name)
            for table in tables
        )
        batch_folder = _new_batch_folder()
        partition_cols = ["table", *filter(None, [tables[0].partition_by])]
        output_df.observe(observation, *metrics).write.parquet(
            self.root.path(batch_folder), partitionBy=partition_cols
        )
        counts = observation.get
        return [
            self._staged(table, batch_folder, counts[table.name]) for table in tables
        ]

    def commit(
        self, *changes: StagedChange, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically publish staged changes and store ``marks`` as commit metadata."""
        with self._lock:
            folders_by_table = {}
            for change in changes:
                if change.keeps and not change.table.incremental:
                    raise TableDefinitionError(
                        f"{change.table.name} can only be replaced whole"
                    )
                existing_folders = folders_by_table.get(
                    change.table, self.folders(change.table)
                )
                folders_by_table[change.table] = [
                    *(filter(change.keeps, existing_folders) if change.keeps else []),
                    *change.folders,
                ]
            changed_tables = [
                table
                for table in folders_by_table
                if not self.holds(table)
                or folders_by_table[table] != self.folders(table)
            ]
            self._save(folders_by_table, marks or {})
            for table in changed_tables:
                self._register(table)

    def compact(self, table: Table, folders: Sequence[str] | None = None) -> None:
        """Compact the given folders (default: all) of an incremental table into one. Concurrent appends are safe."""
        source_folders = set(self.folders(table) if folders is None else folders)
        df = self.read(table, sorted(source_folders))
        change = self.stage(
            table, df.hint("rebalance", *filter(None, [table.partition_by]))
        )
        with self._lock:
            if source_folders <= set(self.folders(table)):
                self.commit(
                    replace(change, keeps=lambda folder: folder not in source_folders)
                )

    def unused_folders(self) -> list[str]:
        """List folders of replaced or uncommitted data, which a retention job can delete while no load is running."""
        referenced = {
            folder
            for metadata in self._latest()["tables"].values()
            for folder in metadata["folders"]
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        table_folders = [
            folder
            for folder in self.root.glob("data/*/table=*")
            if folder not in referenced_parents
        ]
        partition_folders = [
            folder
            for folder in self.root.glob("data/*/table=*/*=*")
            if folder.rpartition("/")[0] in referenced_parents
        ]
        return [
            self.root.path(folder)
            for folder in (*table_folders, *partition_folders)
            if folder not in referenced
        ]

    def _staged(self, table: Table, batch_folder: str, row_count: int) -> StagedChange:
        folder = f"{batch_folder}/table={table.name}"
        if not row_count:
            return StagedChange(table, (), 0)
        return StagedChange(
            table,
            tuple(self.root.glob(f"{folder}/*=*")) if table.partition_by else (folder,),
            row_count,
        )

    def _latest(self) -> dict[str, Any]:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing all commits."""
        with self._lock:
            version, step = self._state["version"], 1
            while step:
                if self.root.exists(_get_commit_path(version + step)):
                    version, step = version + step, step * 2
                else:
                    step //= 2
            if version > self._state["version"]:
                self._state = json.loads(self.root.read_text(_get_commit_path(version)))
            return self._state

    def _save(
        self, folders_by_table: Mapping[Table, Sequence[str]], marks: Mapping[str, Any]
    ) -> None:
        state = self._latest()
        updated_tables = {
            table.name: {
                "definition": _format_table_definition(table),
                "folders": list(folders),
            }
            for table, folders in folders_by_table.items()
        }
        state = {
            "version": state["version"] + 1,
            "tables": {**state["tables"], **updated_tables},
            "marks": {**state["marks"], **marks},
        }
        self.root.write_new_text(
            _get_commit_path(state["version"]), json.dumps(state, indent=1)
        )
        self._state = state

    def _register(self, table: Table, redefine: bool = False) -> None:
        if table.incremental and table.partition_by:
            return
        folders = self.folders(table)
        if len(folders) > 1 and not table.partition_by:
            # A table location may be a glob pattern.
            location = f"data/{{{','.join(folder.split('/')[1] for folder in folders)}}}/table={table.name}"
        elif folders:
            location = (
                folders[0].rpartition("/")[0] if table.partition_by else folders[0]
            )
        else:
            location = f"empty/{table.name}"
            self.root.make(location)
        self.catalog.point_table(table, self.root.path(location), redefine)


def _build_cast_expressions(column_types: Mapping[str, str]) -> list[str]:
    return [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    ]


def _format_table_definition(table: Table) -> str:
    return f"({table.schema})" + (
        f" partitioned by {table.partition_by}" if table.partition_by else ""
    )


def _get_commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _new_batch_folder() -> str:
    return f"data/write={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
