"""Test the physical plan properties and skew handling that matter at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cupel.llm import queries
from cupel.llm.mixing import cyclic_weights, mix_sources
from cupel.llm.simhash import find_near_duplicate_groups
from cupel.llm.token_store import write_tokens
from cupel.llm.warc import read_warc, write_warc
from cupel.sources.extracts import AS_OF
from tests.support import largest_partition_share, get_physical_plan

ROW_COUNT = 24_000


@pytest.fixture
def copies(spark, settings, like_a_cluster):
    """Return a skewed DataFrame in which a third of the documents have the same text and source."""
    settings("spark.sql.shuffle.partitions", "16")
    text_expr = "string(if(id % 3 = 0, 0, id))"
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"right({text_expr}, 1) AS source"
    )


def largest_group_share(df, column: str) -> float:
    return df.groupBy(column).count().agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.license_findings,
        queries.quality_verdicts,
        queries.source_mix,
    ],
)
def test_queries_scan_documents_once_using_built_in_expressions(
    spark, corpus, settings, written_plans, query
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plans = [get_physical_plan(query(spark, corpus.folder)), *written_plans]
    (scan_plan,) = (plan for plan in plans if "documents.parquet" in plan)
    assert scan_plan.count("documents.parquet") == 1
    assert "Exchange" not in scan_plan.partition("documents.parquet")[0]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_large_duplicate_group_is_distributed_across_partitions(copies):
    groups_df = find_near_duplicate_groups(copies)
    assert (
        largest_group_share(groups_df, "component_id") == pytest.approx(1 / 3)
        and largest_partition_share(groups_df) < 0.15
    )


def test_large_source_is_scheduled_across_partitions(copies):
    schedule_df = mix_sources(copies, cyclic_weights([9, *[1] * 9])).schedule
    assert largest_partition_share(schedule_df.where("doc.source = '0'")) < 0.3


def test_duplicate_rows_are_distributed_across_token_shards(spark, copies, tmp_path):
    write_tokens(
        copies.withColumn("doc_id", F.col("text")),
        str(tmp_path),
        queries.tokenizer_file(),
        2,
    )
    assert largest_group_share(spark.read.orc(f"{tmp_path}/tokens"), "shard") < 0.15


def test_revisit_records_for_one_payload_are_distributed_across_archives(
    spark, copies, tmp_path
):
    write_warc(
        copies.toDF("page_id", "html", "url"),
        f"{tmp_path}/archives",
        AS_OF,
        min_revisit_bytes=1,
    )
    records_df = read_warc(spark, f"{tmp_path}/archives")
    assert (
        records_df.where(f"refers_to = {ROW_COUNT - 3}").count() == ROW_COUNT // 3 - 1
    )
    assert largest_group_share(records_df, "archive") < 0.15
