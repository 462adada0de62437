"""Test that table writes are atomic and scratch data stays in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cupel.schemas import Table
from cupel.sources import compaction
from cupel.sources.catalog import publish_view
from cupel.sources.scratch import materialize, scratch_scope
from cupel.sources.warehouse import TableDefinitionError, Warehouse
from tests.support import to_multiset, create_dataframe

NAMES_TABLE = Table("test.names", {"id": "bigint", "name": "varchar(3)"})
PARTITIONED_TABLE = Table(
    "test.parts", {"part": "string", "id": "int"}, partition_by="part", incremental=True
)


def names(spark, *rows):
    return create_dataframe(spark, "name string, id int", rows)


def test_full_refresh_overwrites_rows_and_applies_declared_schema(spark, warehouse):
    assert warehouse.read(NAMES_TABLE).collect() == []
    warehouse.full_refresh(NAMES_TABLE, names(spark, ("a", 1)))
    snapshot_df = warehouse.read(NAMES_TABLE)
    assert warehouse.full_refresh(NAMES_TABLE, names(spark, ("b", 2), ("b", 2))) == 2
    for current_df in (
        warehouse.reopened().read(NAMES_TABLE),
        spark.table(warehouse.catalog.name(NAMES_TABLE.name)),
    ):
        assert current_df.dtypes == [("id", "bigint"), ("name", "string")]
        assert to_multiset(current_df) == to_multiset([(2, "b")] * 2)
    assert to_multiset(snapshot_df) == to_multiset([(1, "a")])


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.full_refresh(NAMES_TABLE, names(spark, ("a", 1)))
    with pytest.raises(TableDefinitionError, match="too long"):
        warehouse.full_refresh(NAMES_TABLE, names(spark, ("long", 2)))
    with pytest.raises(PySparkException):
        warehouse.full_refresh(
            NAMES_TABLE,
            spark.range(9).withColumn(
                "name", F.expr("if(id = 8, raise_error('lost'), 'x')")
            ),
        )
    assert (
        to_multiset(warehouse.read(NAMES_TABLE))
        == to_multiset(spark.table(warehouse.catalog.name(NAMES_TABLE.name)))
        == to_multiset([(1, "a")])
    )


def test_schema_change_requires_recreate(spark, warehouse):
    warehouse.full_refresh(NAMES_TABLE, names(spark, ("a", 1)))
    warehouse.create(NAMES_TABLE)
    assert warehouse.read(NAMES_TABLE).count() == 1

    id_only_table = Table(NAMES_TABLE.name, {"id": "int"})
    with pytest.raises(TableDefinitionError, match="recreate"):
        warehouse.full_refresh(id_only_table, names(spark, ("b", 2)))
    warehouse.full_refresh(id_only_table, names(spark, ("b", 2)), recreate=True)
    assert to_multiset(
        spark.table(warehouse.catalog.name(NAMES_TABLE.name))
    ) == to_multiset([(2,)])
    warehouse.create(NAMES_TABLE, recreate=True)
    assert warehouse.read(NAMES_TABLE).isEmpty()


def test_overwrites_only_specified_partitions(spark, warehouse):
    initial_rows = [("kept", 1), ("a=b/c: 1%", 2), (None, 3), ("emptied", 4)]
    warehouse.full_refresh(
        PARTITIONED_TABLE,
        create_dataframe(spark, PARTITIONED_TABLE.schema, initial_rows),
    )
    change = warehouse.stage(
        PARTITIONED_TABLE,
        create_dataframe(
            spark, PARTITIONED_TABLE.schema, [("a=b/c: 1%", 5), (None, 6)]
        ),
    )
    assert warehouse.read(PARTITIONED_TABLE).count() == 4
    warehouse.commit(
        change.replacing_partitions(["a=b/c: 1%", None, "emptied"]), marks={"done": 1}
    )
    assert to_multiset(warehouse.read(PARTITIONED_TABLE)) == to_multiset(
        [("kept", 1), ("a=b/c: 1%", 5), (None, 6)]
    )
    assert warehouse.reopened().mark("done") == 1
    assert len(warehouse.unused_folders()) == 3


def test_multi_table_commit_is_atomic(spark, warehouse):
    change = warehouse.stage(
        PARTITIONED_TABLE, create_dataframe(spark, PARTITIONED_TABLE.schema, [("a", 1)])
    )
    with pytest.raises(TableDefinitionError, match="replaced whole"):
        warehouse.commit(
            change.appended(),
            warehouse.stage(NAMES_TABLE, names(spark, ("a", 1))).appended(),
        )
    assert not warehouse.holds(PARTITIONED_TABLE)


def test_compaction_preserves_concurrent_appends(spark, warehouse, monkeypatch):
    concurrent_writer = warehouse.reopened()

    def append_row(row_id: int) -> None:
        concurrent_writer.commit(
            concurrent_writer.stage(
                PARTITIONED_TABLE,
                create_dataframe(spark, PARTITIONED_TABLE.schema, [("a", row_id)]),
            ).appended()
        )

    def stage_with_concurrent_append(table, df):
        append_row(3)
        return concurrent_writer.stage(table, df)

    for row_id in range(3):
        append_row(row_id)
    monkeypatch.setattr(warehouse, "stage", stage_with_concurrent_append)
    warehouse.compact(PARTITIONED_TABLE)
    assert to_multiset(concurrent_writer.read(PARTITIONED_TABLE)) == to_multiset(
        ("a", row_id) for row_id in range(4)
    )
    assert len(concurrent_writer.read(PARTITIONED_TABLE).inputFiles()) == 2


def test_compacts_only_small_writes_and_keeps_catalog_in_sync(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_WRITES", 3)
    log_table = Table("test.log", {"id": "bigint"}, incremental=True)
    large_write = warehouse.stage(log_table, spark.range(100_000))
    warehouse.commit(large_write)
    warehouse.stage(log_table, spark.range(7))
    for append_count in range(1, 5):
        warehouse.commit(warehouse.stage(log_table, spark.range(1)).appended())
        compaction.compact_if_fragmented(warehouse, log_table)
        assert (
            spark.table(warehouse.catalog.name(log_table.name)).count()
            == 100_000 + append_count
        )
    assert len(warehouse.folders(log_table)) == 3 and large_write.folders[
        0
    ] in warehouse.folders(log_table)


def test_reopened_warehouse_reads_latest_commit(warehouse):
    for commit_number in range(40):
        warehouse.commit(marks={"number": commit_number})
        assert warehouse.reopened().mark("number") == commit_number


def test_create_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    warehouse.create(Table("test.neighbour", {"id": "int"}))
    spark.range(3).write.saveAsTable(warehouse.catalog.name(NAMES_TABLE.name))
    with pytest.raises(FileExistsError, match="prefix"):
        warehouse.create(NAMES_TABLE, recreate=True)
    assert spark.table(warehouse.catalog.name(NAMES_TABLE.name)).count() == 3


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's data"), prefix="spaced_")
    for row_id in (1, 2):
        warehouse.full_refresh(NAMES_TABLE, names(spark, ("a", row_id)))
        assert (
            to_multiset(spark.table("spaced_test.names"))
            == to_multiset(warehouse.reopened().read(NAMES_TABLE))
            == to_multiset([(row_id, "a")])
        )


def test_publish_view_replaces_existing_view(spark):
    publish_view(spark.range(1), "published_twice")
    publish_view(spark.range(2), "published_twice")
    assert spark.sql("SELECT * FROM published_twice").count() == 2


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir()))
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = [
            Path(urlparse(file).path) for file in materialize(unscoped_df).inputFiles()
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert materialize(unscoped_df).count() == 3
