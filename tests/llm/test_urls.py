"""Test URL rules against a reference implementation, and the classifier on held-out URLs."""

from __future__ import annotations

import random
import re

import pytest

from cupel.llm import queries
from cupel.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, train_url_classifier
from tests.llm.support import lower, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_dataframe, get_physical_plan

LABELLED_SCHEMA = "page_id bigint, url string, verdict string"


def test_longest_matching_rule_takes_precedence(spark, corpus):
    rules = {
        "com/": ALLOW,
        "example.com/en/": BLOCK,
        "www.example.com/en/": ALLOW,
        "net/es/": BLOCK,
        "net/fr/": BLOCK,
    }
    expected = []
    for page_id, url, _ in corpus.pages:
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path, labels = lower(host), slash + rest, lower(host).split(".")
        url_suffixes = [".".join(labels[start:]) + path for start in range(len(labels))]
        matching_rules = [
            rule
            for rule in rules
            if any(suffix.startswith(rule) for suffix in url_suffixes)
        ]
        expected.append(
            (page_id, host, path, max(matching_rules, key=len, default=None))
        )
    actual = queries.url_verdicts(spark, corpus.folder).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(expected) and {
        row.rule for row in actual
    } == {None, *rules}
    assert all(
        row.verdict
        == rules.get(row.rule, BLOCK if row.block_probability > 0.5 else ALLOW)
        for row in actual
    )


def test_unseen_hosts_and_paths_are_classified(spark):
    """The URLs are synthetic."""
    rng = random.Random(0)

    def make_example(page_id: int) -> tuple:
        subdomain, path = generate_text(page_id, 2).split()
        if page_id % 4 == 0:
            subdomain = f"{rng.choice(['casino', 'pills', 'bets'])}-{subdomain}"
        if page_id % 4 == 1:
            path = f"{rng.choice(['adclick', 'tracker'])}/{path}"
        return (
            page_id,
            f"https://{subdomain}.example.org/{path}",
            BLOCK if page_id % 4 < 2 else ALLOW,
        )

    examples = [make_example(page_id) for page_id in range(900)]
    classifier = train_url_classifier(
        with_conflicting_columns(
            create_dataframe(spark, LABELLED_SCHEMA, examples[:600])
        ),
        max_examples=500,
    )
    classified_df = classify_urls(
        with_conflicting_columns(
            create_dataframe(spark, LABELLED_SCHEMA, examples[600:])
        ),
        [],
        classifier,
    )
    assert (
        sum(row.verdict == examples[row.page_id][2] for row in classified_df.collect())
        >= 0.98 * 300
    )
    assert "Exchange" not in get_physical_plan(classified_df)


@pytest.mark.parametrize(
    ("verdicts", "learned"),
    [([], ALLOW), ([None, ALLOW], ALLOW), ([BLOCK, "other"], BLOCK)],
)
def test_single_class_model_predicts_its_class_when_no_rule_matches(
    spark, verdicts, learned
):
    classifier = train_url_classifier(
        create_dataframe(
            spark, LABELLED_SCHEMA, [(0, None, verdict) for verdict in verdicts]
        )
    )
    pages = create_dataframe(
        spark,
        "page_id bigint, url string",
        [(1, "http://a.test/"), (2, "http://b.example/")],
    )
    classified_df = classify_urls(
        pages, [UrlRule(ALLOW, "test"), UrlRule(BLOCK, "test")], classifier
    )
    assert dict(classified_df.select("page_id", "verdict").collect()) == {
        1: BLOCK,
        2: learned,
    }
