"""Report queries that run each text operator with production settings on Parquet tables, one row per input row."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.context_tree import score_with_context_tree
from cupel.llm.corpus import read_table
from cupel.llm.decontamination import find_contamination
from cupel.llm.license_templates import KEY_PHRASES
from cupel.llm.licenses import scan_licenses
from cupel.llm.mixing import cyclic_weights, mix_sources
from cupel.llm.quality import evaluate_quality
from cupel.llm.secret_scan import CORE_RULES, FORMAT_RULES, find_secrets
from cupel.llm.simhash import find_near_duplicate_groups
from cupel.llm.token_store import ids_checksum, read_tokens, write_tokens
from cupel.llm.unigram import score_with_unigrams
from cupel.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_classifier,
)
from cupel.llm.warc import read_warc, write_warc
from cupel.sources.extracts import AS_OF
from cupel.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
END_ID = 2


def tokenizer_file() -> str:
    """Return the path of the production tokenizer, located via the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed. URLs that match a rule are the classifier's training data."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, URL_RULES, train_url_classifier(apply_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license key phrase positions, detected licenses and highest similarity score."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter(
        "spans",
        lambda span: span["template"].isin([phrase.name for phrase in KEY_PHRASES]),
    )
    return scanned.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        _array_size("phrases").alias("n_base"),
        F.array_min("phrases.start").cast("bigint").alias("first_word"),
        F.array_max("phrases.start").cast("bigint").alias("last_word"),
        _join_sorted_distinct(F.col("phrases.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def token_store_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a temporary token store and read back each one's offset, length and checksum."""
    path = new_scratch_path(spark)
    write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer_file(), END_ID
    )
    checksum = ids_checksum(F.col("token_ids")).alias("ids_crc32")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", checksum)


def warc_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to temporary WARC archives and read back the record metadata."""
    path = new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), path, AS_OF)
    records = read_warc(spark, path, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under context-tree weighting and word unigrams, with a 1/7 holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    baseline = score_with_unigrams(docs, ~held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    return (
        score_with_context_tree(docs, ~held_out)
        .join(baseline.dropDuplicates(["doc"]), "doc")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            F.col("log10_probability").alias("score"),
            "bits_per_byte",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it passes the thresholds certified for its language."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = _join_sorted_distinct(F.col("failed_rules")).alias("failed_rules")
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", failed_rules
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document in a corpus-sized mix, with source weights cycling through 1, 2 and 3."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).usage()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of the core rule matches.

    Core rule spans cover the whole match, so an assignment's span starts at the credential name.
    """

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    core_kinds = [rule.kind for rule in CORE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in CORE_RULES), *FORMAT_RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            _array_size(filter_spans_by_kind(kind)).alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(*core_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("bigint")


def _join_sorted_distinct(strings: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(strings)), ",")
