"""Test the corpus pipeline on known bad documents, and every query and stage on edge-case and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cupel.llm import queries
from cupel.llm.corpus import SCHEMAS, read_table
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import to_multiset, create_dataframe


def test_drops_bad_documents_and_tokenizes_clean_documents(spark, tmp_path):
    """After the bad documents are dropped, the sources have a 1:2 weight ratio but a 2:1 word count ratio."""
    clean_rows = [
        (doc_id, generate_text(doc_id, 600), "en", "b" if doc_id % 3 == 0 else "a", 0)
        for doc_id in range(90)
    ]
    bad_texts = {
        100: "too short",
        101: generate_text(101, 50).upper(),
        102: clean_rows[3][1],
        103: clean_rows[6][1] + " more",
        104: f"{generate_text(104, 30)} {generate_text(999, 12)}",
    }
    folder = write_tables(
        tmp_path,
        documents=clean_rows
        + [(doc_id, text, "en", "b", 0) for doc_id, text in bad_texts.items()],
        labels=[(row[0], 1, 0) for row in clean_rows],
        benchmark=[(1, generate_text(999, 40))],
    )
    rows = corpus_pipeline.run(spark, folder).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert doc_counts.keys().isdisjoint(bad_texts)
    assert Counter(
        (clean_rows[doc_id][3], count) for doc_id, count in doc_counts.items()
    ) == {("a", 1): 30, ("b", 2): 30}
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    assert all(
        tokenizer.decode(row.token_ids[:-1]) == clean_rows[row.doc_id][1]
        for row in rows
    )


@pytest.mark.parametrize(
    ("stage", "lost_ids"),
    [
        (
            corpus_pipeline.filter_quality,
            [1000, 1001, 1002, 1003, 1004, 1005, 1008, None],
        ),
        (corpus_pipeline.deduplicate, [1001, 1002, 2000, 2000, None, None]),
        (corpus_pipeline.decontaminate, [1004, 1009, 2**63 - 1]),
    ],
)
def test_filters_drop_expected_rows_and_preserve_the_rest(
    spark, corpus, stage, lost_ids
):
    docs = with_conflicting_columns(
        create_dataframe(spark, SCHEMAS["documents"], make_edge_case_documents())
    )
    filtered_df = stage(spark, docs, corpus.folder)
    before = to_multiset(docs)
    after = to_multiset(filtered_df)
    assert filtered_df.dtypes == docs.dtypes and after <= before
    assert Counter(row[0] for row in (before - after).elements()) == Counter(lost_ids)


def test_mixes_and_encodes_edge_case_rows(spark, corpus):
    docs = with_conflicting_columns(
        create_dataframe(spark, SCHEMAS["documents"], make_edge_case_documents())
    )
    mixed_df = corpus_pipeline.mix(spark, docs, corpus.folder)
    assert mixed_df.dtypes == docs.dtypes and set() < set(to_multiset(mixed_df)) <= set(
        to_multiset(docs.filter("trim(text) <> ''"))
    )
    assert to_multiset(
        corpus_pipeline.encode(spark, docs, corpus.folder).select("doc_id")
    ) == to_multiset(docs.select("doc_id"))


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.license_findings,
        queries.token_store_listing,
        queries.warc_listing,
        queries.simhash_groups,
        queries.language_model_scores,
        queries.quality_verdicts,
        queries.source_mix,
        queries.secret_findings,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert read_table(spark, empty_folder, "documents").isEmpty()
    assert query(spark, empty_folder).collect() == []
