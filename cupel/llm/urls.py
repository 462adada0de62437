"""URL filtering with hand-written rules, falling back to a trained classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and the path.
Classification is a projection of the pages and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.text import lower_ascii, empty_if_null
from cupel.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_ITERATIONS = 25
# Round weights for reproducibility: further digits only reflect floating-point summation order.
_ROUND_DIGITS = 6


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on a lower-case ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A logistic regression model for the log odds of blocking, with one weight per hashed feature."""

    intercept: float
    weights: np.ndarray

    def block_probability(self, host: Column, path: Column) -> Column:
        @F.arrow_udf("double")
        def sum_weights(indices: pa.Array) -> pa.Array:
            row_ids = pc.list_parent_indices(indices).to_numpy()
            return pa.array(
                np.bincount(
                    row_ids, self.weights[indices.flatten().to_numpy()], len(indices)
                ),
                pa.float64(),
            )

        # For numeric input, ``hash`` matches the function ``HashingTF`` used to index the features in training.
        indices = F.transform(
            _hash_ngrams(host, path),
            lambda ngram: F.pmod(F.hash(ngram), len(self.weights)),
        )
        return 1 / (1 + F.exp(-self.intercept - sum_weights(F.array_distinct(indices))))


def train_url_classifier(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    num_features: int = 1 << 17,
    regularization: float = 1e-3,
) -> UrlClassifier:
    """Train the classifier on a DataFrame of ``url`` and ``verdict`` (allow or block).

    At most ``max_examples`` distinct examples are used, sampled deterministically by hash. Rows
    with any other verdict, including null, are ignored. If all examples have the same verdict, the
    classifier predicts it for every URL. With no examples, it allows every URL.
    """
    valid_df = labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
    sample_key = F.shiftrightunsigned(F.xxhash64("host", "path"), 11) / float(1 << 53)
    examples = materialize(
        valid_df.select(
            *_extract_host_and_path(),
            (F.col("verdict") == BLOCK).cast("double").alias("label"),
        )
        # Downsample first to avoid shuffling a large table.
        .filter(sample_key * valid_df.count() < 2 * max_examples)
        .distinct()
        .orderBy(sample_key, "label")
        .limit(max_examples)
    )
    block_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if block_rate in (0.0, 1.0):
        return UrlClassifier(math.inf if block_rate else -math.inf, np.zeros(1))
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    )
    features_df = hashing_tf.transform(
        examples.withColumn("grams", _hash_ngrams(F.col("host"), F.col("path")))
    )
    model = LogisticRegression(
        regParam=regularization, maxIter=_ITERATIONS, standardization=False
    ).fit(features_df)
    return UrlClassifier(
        round(model.intercept, _ROUND_DIGITS),
        model.coefficients.toArray().round(_ROUND_DIGITS),
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, longest matching ``rule`` and its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. Block rules take precedence among rules of equal length.
    """
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return pages.select("page_id", "url", *_extract_host_and_path()).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the columns of :func:`apply_rules` plus ``block_probability``, with a ``verdict`` for every page.

    A page that matches no rule is blocked if its probability is above ``threshold``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased, and
    the path from there to the next ``?`` or ``#``, with no length limit. Both are empty if the URL is
    null, empty or has no ``://``. Each input row produces one output row, including duplicates and
    rows with a null id, so empty input produces empty output. Other columns are ignored.
    """
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    probability = classifier.block_probability(F.col("host"), F.col("path"))
    scored_df = apply_rules(pages, rules).withColumn("block_probability", probability)
    return scored_df.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _extract_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(empty_if_null("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash the character n-grams of host and path, with boundary markers and a separate namespace for each part."""

    def hash_part(name: str, part: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(name), ngram))

    parts = {"host": host, "path": path}
    return F.concat(
        *(
            hash_part(name, part, length)
            for name, part in parts.items()
            for length in _NGRAM_LENGTHS
        )
    )
