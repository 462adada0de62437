"""Test both language models against textbook reference implementations and on held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cupel.llm import queries
from cupel.llm.context_tree import score_with_context_tree
from cupel.llm.unigram import score_with_unigrams
from tests.llm.support import (
    documents,
    lower,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import to_multiset

TEXTS = ["Abab abba", "", "bébé ab", "ab" * 9, "a", "baba zz", None, "abab"]
TRAINING_ROWS = 5


def extract_bit_contexts(text: str | None, depth: int) -> list[tuple[bytes, str, int]]:
    """Return each bit's preceding bytes (most recent first), its prefix within the current byte, and its value."""
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    return [
        (
            data[offset - depth : offset][::-1],
            f"{data[offset]:08b}"[:bit_index],
            data[offset] >> 7 - bit_index & 1,
        )
        for offset in range(depth, len(data))
        for bit_index in range(8)
    ]


def weighted_probability(observations: list[tuple[bytes, int]]) -> Fraction:
    """Compute the exact context tree weighting (CTW) probability of a sequence of (remaining context, bit) pairs."""
    estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in observations:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else estimate
    )


@pytest.mark.parametrize(("depth", "max_broadcast"), [(0, 1000), (2, 0), (4, 5)])
def test_context_tree_scores_match_exact_ctw_probabilities(spark, depth, max_broadcast):
    trees = defaultdict(list)
    for text in TEXTS[:TRAINING_ROWS]:
        for context, prefix, bit in extract_bit_contexts(text, depth):
            trees[prefix].append((context, bit))
    expected = [
        sum(
            math.log10(
                weighted_probability([*trees[prefix], (context, bit)])
                / weighted_probability(trees[prefix])
            )
            for context, prefix, bit in extract_bit_contexts(text, depth)
        )
        for text in TEXTS
    ]
    docs = with_conflicting_columns(documents(spark, TEXTS))
    scores_df = score_with_context_tree(
        docs, F.col("doc_id") < TRAINING_ROWS, depth, max_broadcast
    ).orderBy("doc_id")
    assert [row.log10_probability for row in scores_df.collect()] == pytest.approx(
        expected, rel=1e-9
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = score_with_context_tree(
        documents(spark, TEXTS), F.lit(None), depth=1
    ).collect()
    assert [row.bits_per_byte for row in scores] == pytest.approx([8] * len(TEXTS))


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark, corpus):
    english_texts = (
        text for _, text, lang, *_ in corpus.documents[:200] if lang == "en"
    )
    texts = [text for text in dict.fromkeys(english_texts) if len(text) > 999]
    shuffled = [
        "".join(random.Random(0).sample(text, len(text))) for text in texts[:10]
    ]
    scores = (
        score_with_context_tree(
            documents(spark, shuffled + texts), F.col("doc_id") >= 20
        )
        .orderBy("doc_id")
        .collect()
    )
    bits_per_byte = [row.bits_per_byte for row in scores]
    assert sum(bits_per_byte[10:20]) / 10 < 3 and min(bits_per_byte[:10]) > 5


def test_baseline_matches_laplace_smoothed_unigram_model(spark, corpus):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            [*split_on_whitespace(lower(text)), None],
        )
        for doc_id, text, *_ in corpus.documents
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    expected = []
    for doc_id, held_out, tokens in rows:
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    scores = queries.language_model_scores(spark, corpus.folder).collect()
    assert to_multiset(row[:6] for row in scores) == to_multiset(expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_broadcast_limit_does_not_affect_unigram_scores(spark, like_a_cluster):
    docs = with_conflicting_columns(documents(spark, ["a a a b", " b c ", "d a", None]))
    is_training = F.col("doc_id") < 2
    assert to_multiset(
        score_with_unigrams(docs, is_training, max_broadcast=2)
    ) == to_multiset(score_with_unigrams(docs, is_training))
