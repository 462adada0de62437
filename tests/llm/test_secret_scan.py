"""Test the indexed secret scan against a full regex scan. All credentials are fake test data."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from cupel.llm import queries
from cupel.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_spans,
    search_secrets,
)
from cupel.llm.trigram_index import build_index, search_index
from cupel.llm.trigram_query import MATCH_ALL, AllOf, build_trigram_query
from tests.llm.support import (
    documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import to_multiset, get_physical_plan

CORE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def test_core_rule_spans_match_full_scan(spark, corpus, tmp_path):
    parts = [
        "PassWord",
        "passwd",
        "ſecret",
        "token",
        "API_key",
        "apikey",
        "AKIA",
        "X7" * 4,
        "0f" * 6,
    ]
    parts += [*"==:'\"  é😀\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(1500)] + [
        f"{generate_text(0, 300_000)} secret: 'at-the-end'"
    ]
    rows = corpus.documents + [
        (3000 + i, text, None, None, None) for i, text in enumerate(texts)
    ]
    expected = []
    for doc_id, text, *_ in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in CORE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind in CORE_RULES)
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert all(sum(row[column] for row in expected) > 5 for column in (1, 2, 3))
    findings_df = queries.secret_findings(spark, write_tables(tmp_path, documents=rows))
    assert to_multiset(findings_df) == to_multiset(
        expected
    ) and "Exchange" not in get_physical_plan(findings_df)


def test_assignment_rule_reports_full_span_and_checks_value_length(spark, tmp_path):
    rows = [
        (1, "é Token = 'abcdef'", None, None, None),
        (2, "password = abcde", None, None, None),
    ]
    findings_df = queries.secret_findings(spark, write_tables(tmp_path, documents=rows))
    assert to_multiset(
        findings_df.select("doc_id", "n_assign", "spans")
    ) == to_multiset([(1, 1, "assign:2:17"), (2, 0, "")])


def matches_query(text: str, query) -> bool:
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


def test_trigram_queries_have_no_false_negatives():
    rng = random.Random(1)

    def generate_pattern(depth: int) -> str:
        atoms = [
            "a",
            "b",
            "B",
            "ab",
            "é",
            "[ab]",
            "[^a]",
            "[A-B]",
            ".",
            r"\w",
            r"\b",
            "(?=a)",
            "(?!b)",
        ]
        parts = []
        for _ in range(rng.randint(1, 4)):
            nested = depth and rng.random() < 0.3
            atom = (
                f"{generate_pattern(depth - 1)}|{generate_pattern(depth - 1)}"
                if nested
                else rng.choice(atoms)
            )
            quantifier = rng.choice(
                ["", "", "", "", "", "?", "*", "+", "{2}", "{2,3}", "{4}", "+?"]
            )
            parts.append(
                f"(?{rng.choice(['', '', 'i', 'iu'])}:{atom}){'' if nested and '*' in quantifier else quantifier}"
            )
        return "".join(parts)

    texts = ["".join(rng.choices("aaabbABéÉ ", k=9)) for _ in range(150)]
    num_pruned = 0
    for pattern in (generate_pattern(1) for _ in range(1500)):
        query = build_trigram_query(pattern)
        for text in (text for text in texts if not matches_query(text, query)):
            num_pruned += 1
            assert not re.search(pattern, text, re.ASCII), pattern
    assert num_pruned > 10_000


def test_index_search_flags_exactly_the_matching_texts(spark, corpus):
    texts = [row[1] or "" for row in corpus.documents] + [
        "tok",
        "en to",
        "ken",
        "a ToKen",
        "broken tok",
    ]
    trigram_queries = [build_trigram_query(rule.pattern) for rule in RULES]
    assert [
        rule.kind
        for rule, query in zip(RULES, trigram_queries, strict=True)
        if query == MATCH_ALL
    ] == ["hex"]
    rows = search_index(
        build_index(documents(spark, texts).coalesce(1)), trigram_queries
    ).collect()
    for row in rows:
        assert row.candidate_for == [
            i
            for i, query in enumerate(trigram_queries)
            if matches_query(row.text, query)
        ]
    assert len(rows) == len(texts) and 0 < sum(
        0 in row.candidate_for for row in rows
    ) < 0.1 * len(texts)


def test_stored_index_supports_new_rules(spark, tmp_path):
    build_index(documents(spark, ["pin 1234", "nothing"]), [b"xyz"]).write.parquet(
        str(tmp_path / "index")
    )
    findings_df = search_secrets(
        spark.read.parquet(str(tmp_path / "index")),
        [SecretRule("pin", r"pin (\d+)", group=1)],
    )
    assert to_multiset(findings_df.select("doc_id", "spans")) == to_multiset(
        [(0, [("pin", 4, 8)]), (1, [])]
    )


def test_detects_and_redacts_known_secret_formats(spark):
    samples = {
        "private_key": (
            "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----",
            "bm90\nYWtleQ==",
        ),
        "jwt": ("{} é", "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9),
        "url_password": ("😀 ftp://user:{}@host.example/", "made-up"),
        "bearer": ("Authorization: Bearer {}", "x" * 20),
        "github": ("token={} and more", "ghp_" + "x" * 36),
        "slack": ("({0}, {0})", "xoxb-" + "x" * 12),
        "stripe": ("{}", "sk_live_" + "x" * 20),
        "google": ("key {}.", "AIza" + "x" * 35),
    }
    assert list(samples) == [rule.kind for rule in FORMAT_RULES]
    docs = with_conflicting_columns(
        documents(
            spark, [template.format(secret) for template, secret in samples.values()]
        )
    )
    findings_df = (
        find_secrets(docs)
        .withColumn("masked", redact_spans(F.col("text"), F.col("spans"), "#"))
        .orderBy("doc_id")
    )
    for row, (kind, (template, _)) in zip(
        findings_df.collect(), samples.items(), strict=True
    ):
        assert kind in [
            span.kind for span in row.spans
        ] and row.masked == template.format("#")
