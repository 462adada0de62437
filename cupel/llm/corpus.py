"""Helpers for reading the text tables and joining intermediate results back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.text import plain_words

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Sentinel position of the document-level row in :func:`explode_word_positions`.
WHOLE_DOCUMENT = -1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a text table from a Parquet file or directory under ``data_dir``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def document_key(*extra_columns: str) -> Column:
    """Build the composite key that identifies a document, named ``doc`` in intermediate results.

    ``doc_id`` alone is insufficient, as it may be null or duplicated. Structs with null fields still match in joins.
    """
    # Keep the hash nullable to match stored keys. A cast between the two would add a second shuffle to joins.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash"), *extra_columns)


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return each distinct key as ``doc``, with one of its input rows as the struct ``row``."""
    return docs.select(key.alias("doc"), F.struct("*").alias("row")).dropDuplicates(
        ["doc"]
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows whose document key is in the ``doc`` column of ``exclusions``, preserving all columns."""
    keys = exclusions.select("doc")
    return docs.join(keys, document_key() == keys["doc"], "left_anti")


def explode_word_positions(docs: DataFrame) -> DataFrame:
    """Return ``doc``, its plain ``words`` and a ``position`` for each word, plus one document-level row.

    Generated code passes ``words`` by reference, so follow this with broadcast joins and filters
    only, and drop the column before anything is shuffled or stored.
    """
    tokenized = docs.select(
        document_key().alias("doc"), plain_words(F.col("text")).alias("words")
    )
    return tokenized.withColumn(
        "position", F.explode(F.sequence(F.lit(WHOLE_DOCUMENT), F.size("words") - 1))
    )
