"""Test license phrase matching against a brute-force search, and fuzzy matching on edited notices."""

from __future__ import annotations

import pytest

from cupel.llm import queries
from cupel.llm.license_templates import TEMPLATES, Template
from cupel.llm.licenses import scan_licenses
from tests.llm.support import (
    documents,
    tokenize_normalized,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import to_multiset

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_finds_all_key_phrase_occurrences(spark, corpus, tmp_path):
    texts = [
        "CC BY-NC, cc by nc; cc-by-nc",
        "under the MIT, the MIT license; under the under the mit license",
        "apache license version 3, license version 2",
        f"{generate_text(8, 30_000)} Apache License, Version 2",
    ]
    rows = corpus.documents + [(3000, text, None, None, None) for text in texts * 2]
    expected = []
    for doc_id, text, *_ in rows:
        words = tokenize_normalized(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    findings = queries.license_findings(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert to_multiset(row[:6] for row in findings) == to_multiset(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in findings
    )
    assert all(row.score == (1 if row.labels else 0) for row in findings)
    assert any(row.labels != row.base_labels for row in findings)


def test_fuzzy_match_tolerates_edits_with_reduced_similarity(spark):
    words = [f"w{i}" for i in range(40)]
    variants = [
        words,
        [*words[:10], "one", "two", *words[10:25], *words[26:]],
        words[20:] + words[:20],
        words[:25],
        words + words,
    ]
    docs = documents(
        spark,
        [f"some text before {' '.join(variant)} and after" for variant in variants],
    )
    findings_df = scan_licenses(
        with_conflicting_columns(docs), [Template("whole", "made-up", " ".join(words))]
    )
    spans = {
        row.doc_id: [(span.start, span.end, span.similarity) for span in row.spans]
        for row in findings_df.collect()
    }
    assert spans == {
        0: [(3, 43, 1)],
        1: [(3, 44, 38 / 41)],
        2: [],
        3: [],
        4: [(3, 43, 1), (43, 83, 1)],
    }


def test_detects_each_built_in_template_in_code_comment(spark):
    docs = documents(
        spark,
        ["# " + template.text.upper().replace(", ", ",\n# ") for template in TEMPLATES],
    )
    for row in scan_licenses(docs).collect():
        assert (TEMPLATES[row.doc_id].name, 1) in [
            (span.template, span.similarity) for span in row.spans
        ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [Template("short", "short", "two words")])
