"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel import sql
from cupel.schemas import CUSTOMERS, FEED_LINES, FEEDS, PRODUCTS, SALES, Feed
from cupel.session import create_local_dataframe

TABLES = {
    **{feed.name: feed.bronze for feed in FEEDS},
    **{f"{feed.name}_next": feed.bronze for feed in (CUSTOMERS, PRODUCTS, SALES)},
    "feed_lines": FEED_LINES,
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_local_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, rounding floats to 10 significant digits so summation order does not matter."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLES[name].types.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def read_table(folder: str | Path, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def write_extracts(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write one Parquet extract per table. Omitted tables are written with no rows."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_delivery(folder: Path, lines_by_feed: dict[Feed, Sequence[str]]) -> str:
    """Write one CSV file per feed. Omitted feeds get a header-only file."""
    for feed in FEEDS:
        path = folder / f"{feed.location}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\n".join([",".join(feed.bronze.columns), *lines_by_feed.get(feed, [])])
            + "\n",
            "utf-8",
        )
    return str(folder)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract in the folder."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def run_reference_sql(folder: str | Path, name: str, columns: str = "*") -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return (
        connect_duckdb(folder)
        .execute(f"SELECT {columns} FROM ({sql.statement(name)})")
        .fetchall()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_on_disk(folder: str) -> int:
    """Count the rows in all Parquet files under a local folder, including files no table references."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(urlparse(folder).path).rglob("*.parquet")
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
