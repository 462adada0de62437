"""Test decontamination against a brute-force n-gram search."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from cupel.llm import decontamination, queries
from cupel.llm.corpus import SCHEMAS
from cupel.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import documents, tokenize_normalized, with_conflicting_columns
from tests.support import to_multiset, create_dataframe

TEXTS = ["« Keep this. A b, C; d! And this: e f", "a b c x a b c d", "c b a", None]


def benchmark(spark):
    return with_conflicting_columns(
        create_dataframe(
            spark, SCHEMAS["benchmark"], [(1, "a b c d"), (2, "E-F"), (3, "b c d")]
        )
    )


def test_finds_all_benchmark_ngram_occurrences(spark, corpus):
    items_by_ngram = defaultdict(set)
    for item_id, text in corpus.benchmark:
        words = tokenize_normalized(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[tuple(words[start : start + 10])].add(item_id)
    expected = []
    for doc_id, text, *_ in corpus.documents:
        words = tokenize_normalized(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if matches := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    item_ids |= matches - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert sum(row[-1] for row in expected) > 3
    assert to_multiset(
        queries.benchmark_contamination(spark, corpus.folder)
    ) == to_multiset(expected)


def collect_contaminated_spans(spark, **options):
    rows = find_contamination(
        with_conflicting_columns(documents(spark, TEXTS)),
        benchmark(spark),
        3,
        **options,
    ).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.spans], row.item_ids) for row in rows
    }


def test_hash_collisions_and_benchmark_chunking_do_not_affect_results(
    spark, like_a_cluster, monkeypatch
):
    expected = {
        0: ([(3, 7), (9, 11)], [1, 2, 3]),
        1: ([(0, 3), (4, 8)], [1, 3]),
        2: ([], []),
        3: ([], []),
    }
    assert collect_contaminated_spans(spark, max_broadcast_hashes=1) == expected
    monkeypatch.setattr(
        decontamination, "window_hash", lambda *_: F.lit(7).cast("bigint")
    )
    assert collect_contaminated_spans(spark) == expected


def test_removes_contaminated_spans_or_documents(spark):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    cleaned_df = cut_contaminated_spans(docs, benchmark(spark), 3)
    assert (
        to_multiset(cleaned_df.drop("text")) == to_multiset(docs.drop("text"))
        and cleaned_df.columns == docs.columns
    )
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
        "« Keep this. And this: ",
        "x ",
        "c b a",
        None,
    ]
    assert to_multiset(drop_contaminated(docs, benchmark(spark), 3)) == to_multiset(
        docs.filter("doc_id >= 2")
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, TEXTS)
    assert to_multiset(
        drop_contaminated(docs, benchmark(spark).limit(0))
    ) == to_multiset(docs)
