"""Test quality signals against pure-Python counts, and the false rejection bound of the calibrated cutoffs."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cupel.llm import queries
from cupel.llm.corpus import SCHEMAS
from cupel.llm.quality import (
    QualityPolicy,
    QualityRule,
    binomial_lower_tail,
    calibrate_cutoffs,
    drop_low_quality,
)
from cupel.llm.quality_signals import with_signals
from tests.llm.support import (
    documents,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
    write_tables,
)
from tests.support import to_multiset, create_dataframe, read_table


def test_signals_are_computed_over_full_text(spark, corpus, tmp_path):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices("abc", k=length)) for length in range(1, 80)
    ]
    rows = corpus.documents + [
        (3000, text, "en", None, None) for text in repetitive_texts
    ]
    expected = []
    for doc_id, text, *_ in rows:
        words, lines = split_on_whitespace(text), [
            line for line in (text or "").split("\n") if split_on_whitespace(line)
        ]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        num_repeated = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        )
        num_symbols = sum(char in "#*$%&|<>" for char in text or "")
        counts = (
            len(words),
            len("".join(words)),
            num_symbols,
            len(lines) - len(set(lines)),
            num_repeated,
        )
        expected.append(
            (doc_id, *counts, len(words) < 10 or 100 * num_repeated > 20 * len(words))
        )
    actual = queries.quality_verdicts(
        spark, write_tables(tmp_path, documents=rows, labels=corpus.labels)
    ).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(expected)
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in actual
    )


def test_hash_collisions_do_not_count_as_repeated_ngrams(spark, monkeypatch):
    monkeypatch.setattr(
        "cupel.llm.quality_signals.window_hash", lambda *_: F.lit(-1).cast("bigint")
    )
    docs = documents(
        spark, [generate_text(0, 30), "a b c d e x y a b c d e", "a b c d e", None]
    )
    assert to_multiset(
        with_signals(docs, "doc_id").select("doc_id", "n_repeat_words")
    ) == to_multiset(enumerate([0, 10, 0, 0]))


def test_only_ascii_characters_count_as_symbols_capitals_and_digits(spark):
    signals_df = with_signals(
        documents(spark, ["AZ Ä az 0-9 ٣ 5\n#*$%&|<> && ^[]\\ 😀"])
    )
    assert to_multiset(
        signals_df.select("n_symbols", "n_capitals", "n_digits")
    ) == to_multiset([(10, 2, 3)])


def test_error_rates_are_low_on_held_out_documents(spark, data_root, tmp_path):
    labels = read_table(data_root / "sf0.1", "labels")
    label_by_id = {doc_id: label for doc_id, label, _ in labels}
    labeled_rows = [
        row
        for row in read_table(data_root / "sf0.1", "documents")
        if row[0] in label_by_id
    ]
    folder = write_tables(tmp_path, documents=labeled_rows, labels=labels[::2])
    predictions = dict(
        queries.quality_verdicts(spark, folder).select("doc_id", "kept").collect()
    )
    confusion_matrix = Counter(
        (label, predictions[doc_id]) for doc_id, label, _ in labels[1::2]
    )
    assert (
        confusion_matrix[1, False] < 0.05 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    )


def test_binomial_lower_tail_matches_exact_value(spark):
    cases = [(0, 1), (0, 59), (3, 200), (40, 1000), (149, 3000), (10, 200), (0, 0)]
    tail = binomial_lower_tail(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in (
        create_dataframe(spark, "k bigint, n bigint", cases)
        .withColumn("tail", tail)
        .collect()
    ):
        exact = Fraction(
            sum(math.comb(n, count) * 19 ** (n - count) for count in range(k + 1)),
            20**n,
        )
        assert actual == pytest.approx(float(exact) if 20 * k < n else 1, rel=1e-9)


def test_no_stratum_exceeds_max_false_rejection_rate(spark):
    """Good documents have ratios uniform on [0, 1], so a cutoff's true risk is known. Bad documents lower the cutoff."""
    df = spark.range(100 * 2000).select(
        F.col("id").alias("doc_id"),
        (F.col("id") % 100).cast("string").alias("stratum"),
        (F.col("id") < 100 * 500).cast("int").alias("quality"),
        (F.pmod(F.xxhash64("id"), 10**6) / 10**6).alias("noise"),
    )
    signals_df = df.selectExpr(
        "struct(doc_id, doc_id AS text_hash) AS doc",
        "stratum",
        "noise",
        "1 AS one",
        "false AS base_failed",
    )
    policy = QualityPolicy(
        [QualityRule("noise", "noise", "one", 1.0, 0.8)],
        max_false_rejection=0.1,
        steps=41,
    )
    calibrated_strata = calibrate_cutoffs(
        signals_df, df.select("doc_id", "quality"), policy
    ).collect()
    risks = [1 - stratum.cutoffs.noise for stratum in calibrated_strata]
    assert len(risks) == 100 and max(risks) <= 0.1 and sum(risks) / 100 > 0.04
    assert max(stratum.p_value for stratum in calibrated_strata) <= 0.05 / 100


def test_rules_apply_only_to_strata_with_enough_distinct_labeled_texts(
    spark, like_a_cluster
):
    good_rows = [(doc_id, generate_text(doc_id, 30), "en") for doc_id in range(100)]
    good_rows += [(doc_id, generate_text(100, 30), "de") for doc_id in range(100, 300)]
    good_rows += [
        (doc_id, generate_text(doc_id, 30).upper(), None) for doc_id in range(300, 400)
    ]
    uppercase_rows = [
        (1000, generate_text(1000, 30).upper(), lang)
        for lang in ("en", "en", "de", None, "fr")
    ]
    docs = with_conflicting_columns(
        create_dataframe(
            spark, "doc_id bigint, text string, lang string", good_rows + uppercase_rows
        )
    )
    labels_df = with_conflicting_columns(
        create_dataframe(
            spark, SCHEMAS["labels"], [(row[0], 1, 0) for row in good_rows]
        )
    )
    assert to_multiset(drop_low_quality(docs, labels_df)) == to_multiset(
        docs.filter("NOT (doc_id = 1000 AND lang <=> 'en')")
    )
    assert to_multiset(drop_low_quality(docs, labels_df.limit(0))) == to_multiset(docs)
