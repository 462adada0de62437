"""Test source targets against iterative budget redistribution, and source proportions in the mixed stream."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cupel.llm import queries
from cupel.llm.mixing import mix_sources, named_weights
from tests.llm.support import split_on_whitespace, with_conflicting_columns
from tests.support import to_multiset, create_dataframe

SCHEMA = "doc_id bigint, text string, source string"


def test_source_usage_approximates_capped_target(spark, corpus):
    sizes = Counter()
    for _, text, _, source, _ in corpus.documents:
        sizes[source] += len(split_on_whitespace(text))
    weights = {
        name: 1 + rank % 3
        for rank, name in enumerate(
            sorted(sizes, key=lambda name: (name is None, name))
        )
    }
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        if not (
            newly_capped := {
                name: 3.0 * sizes[name]
                for name in uncapped
                if scale * uncapped[name] > 3 * sizes[name]
            }
        ):
            break
        capped |= newly_capped
    targets = capped | {name: scale * weight for name, weight in uncapped.items()}

    rows = queries.source_mix(spark, corpus.folder).collect()
    expected = [
        (row[0], len(split_on_whitespace(row[1])), sizes[row[3]], targets[row[3]])
        for row in corpus.documents
    ]
    assert capped and to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    assert sum(row.taken for row in rows) <= sizes.total()
    for name, target in targets.items():
        source_rows = [row for row in rows if row.source == name]
        assert (
            target - max(row.size for row in source_rows)
            <= sum(row.taken for row in source_rows)
            <= 1.25 * target
        )


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(["web", "books", None, "spam"], [70, 15, 10, 5], k=3000)
    rows = [
        (doc_id, "w " * rng.randrange(10), source)
        for doc_id, source in enumerate(sources)
    ]
    return with_conflicting_columns(create_dataframe(spark, SCHEMA, rows + rows[:50]))


def test_every_stream_prefix_has_target_proportions(docs, like_a_cluster):
    shares = {"web": 0.5, "books": 0.3, None: 0.2}
    mix = mix_sources(docs, named_weights(shares), budget_share=0.8)
    stream = mix.documents("start").orderBy("start").collect()
    word_counts = Counter()
    for row in stream:
        assert row.start == word_counts.total()
        word_counts[row.source] += len(split_on_whitespace(row.text))
        assert all(
            abs(word_counts[name] - share * word_counts.total()) < 15
            for name, share in shares.items()
        )
    usage = mix.usage().collect()
    assert (
        0 <= 0.8 * sum(row.size for row in usage) - word_counts.total() < 10
        and "spam" not in word_counts
    )
    expected_counts = Counter(
        row.doc_id for row in usage for _ in range(row.taken // max(1, row.size))
    )
    assert Counter(row.doc_id for row in stream) == expected_counts
    web_ids = [row.doc_id for row in stream if row.source == "web"]
    assert web_ids != sorted(web_ids) and 1300 < sum(web_ids) / len(web_ids) < 1700


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_mix(df, seed):
        return to_multiset(
            mix_sources(
                df, named_weights({"web": 1, "books": 1}), seed=seed
            ).documents()
        )

    assert (
        collect_mix(docs.repartition(5), 1)
        == collect_mix(docs.coalesce(1), 1)
        != collect_mix(docs, 2)
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = create_dataframe(
        spark, SCHEMA, [(1, "a b", "x"), (2, "c", "y"), (3, None, "z")]
    )
    usage_df = mix_sources(
        docs, named_weights({"x": 1, "y": 5, "z": 9}), budget_share=10, max_epochs=2
    ).usage()
    assert to_multiset(usage_df.select("doc_id", "target", "taken")) == to_multiset(
        [(1, 4.0, 4), (2, 2.0, 2), (3, 0.0, 0)]
    )
