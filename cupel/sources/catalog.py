"""Register tables and views in the Spark catalog so SQL users and reporting tools can query the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.schemas import Table
from cupel.sources.files import Folder


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view of ``df`` and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class Catalog:
    """The catalog namespaces of a warehouse. All tables are external, so these operations only change metadata."""

    def __init__(self, spark: SparkSession, root: Folder, prefix: str):
        self._spark = spark
        self._root = root
        self.prefix = prefix
        self._namespaces: set[str] = set()

    def name(self, name: str) -> str:
        """Return the prefixed catalog name for this warehouse's ``namespace.table``."""
        return f"{self.prefix}{name}"

    def lists(self, name: str) -> bool:
        """Return whether this warehouse's table or view ``namespace.name`` exists in the catalog."""
        return self._spark.catalog.tableExists(self.name(name))

    def point_table(self, table: Table, location: str, recreate: bool = False) -> None:
        """Register an external table at ``location``, creating the table and its namespace if missing."""
        name = self._claim(table.name)
        if self.lists(table.name):
            # Dropping or relocating a managed table would lose data that this warehouse does not own.
            if self._spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"The catalog name {name} is taken; give the warehouse another prefix"
                )
            if not recreate and not table.partition_by:
                self._spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}"
                )
                return
            self._spark.sql(f"DROP TABLE {name}")
        columns_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in table.columns.items()
        )
        partition_ddl = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_ddl} LOCATION {_quote_sql_string(location)}"
        )
        if table.partition_by:
            self._spark.catalog.recoverPartitions(name)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a persistent view."""
        self._spark.sql(f"CREATE OR REPLACE VIEW {self._claim(name)} AS {query}")

    def _claim(self, name: str) -> str:
        namespace = name.partition(".")[0]
        if namespace not in self._namespaces:
            location = self._root.path(f"namespaces/{namespace}")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name(namespace)} LOCATION {_quote_sql_string(location)}"
            )
            self._namespaces.add(namespace)
        return self.name(name)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
