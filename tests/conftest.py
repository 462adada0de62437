"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cupel.session import build_session
from cupel.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import TABLES, get_physical_plan, write_extracts


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample extracts with edge-case rows appended to every table, and return their path."""
    edge_cases = generate_edge_case_tables()
    tables = {}
    for name in TABLES:
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        tables[name] = [tuple(row.values()) for row in sample] + edge_cases[name]
    return write_extracts(tmp_path_factory.mktemp("extracts"), **tables)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.fixture
def like_a_cluster(settings) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate cluster-scale data."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
