"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

Every stage takes a session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve the input schema, including extra
columns. Texts are never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.corpus import read_table
from cupel.llm.decontamination import drop_contaminated
from cupel.llm.mixing import cyclic_weights, mix_sources
from cupel.llm.quality import drop_low_quality
from cupel.llm.queries import END_ID, SOURCE_WEIGHTS, tokenizer_file
from cupel.llm.simhash import drop_near_duplicates
from cupel.llm.token_store import ids_checksum, read_tokens, write_tokens
from cupel.sources.scratch import materialize, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight. Each row appears up to three times; rows with no words are dropped."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def encode(
    spark: SparkSession, docs: DataFrame, data_dir: str, store: str | None = None
) -> DataFrame:
    """Tokenize all rows, including duplicates, into a token store and return the stored ids, offsets and checksums.

    A null or empty text encodes to just the end token. Without a ``store`` path, the files are
    temporary and last for the lifetime of the application.
    """
    store = store or new_scratch_path(spark)
    write_tokens(docs, store, tokenizer_file(), END_ID)
    checksum = ids_checksum(F.col("token_ids")).alias("ids_crc32")
    return read_tokens(spark, store).select(
        "doc_id", "start", "n_tokens", checksum, "token_ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is stored as Parquet in the shared scratch space."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
