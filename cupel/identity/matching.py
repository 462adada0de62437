"""Unsupervised record linkage: estimate the probability that two records describe the same person.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969) with frequency-based
weights. Each field of a pair has a comparison level, or null. The field multiplies the match odds
by m / u, where m is the probability of that level among matches and u is the probability that a
non-match would agree as closely with these specific values. A rare name therefore remains strong
evidence regardless of population size.

Pairs are counted per comparison pattern on the cluster, so the driver iterates over only a few counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The comparison level of each field, followed by the pair's rounded rarity.
ComparisonPattern = tuple[int | None, ...]

DIFFERENT = 0
# Prior probability that a field differs between matching records, and the prior's weight as a pseudo-count.
_INITIAL_ERROR_RATE = 0.02
_INITIAL_MATCH_COUNT = 10
_ITERATIONS = 50


@dataclass(frozen=True)
class MatchModel:
    """Model parameters: the prior log odds of a match and the log m-probability of each field and level."""

    prior: float
    weights: Mapping[str, Mapping[int, float]]

    def odds(self) -> Column:
        """Compute the match odds from each field's comparison level column and the pair's ``rarity``."""
        log_odds = F.col("rarity") + self.prior
        for field, level_weights in self.weights.items():
            weight_exprs = (
                F.when(F.col(field) == level, weight)
                for level, weight in level_weights.items()
            )
            log_odds += F.coalesce(*weight_exprs, F.lit(0))
        return F.exp(log_odds)

    def probability_of(self, pattern: ComparisonPattern) -> float:
        """Return the match probability for a comparison pattern."""
        weights = (
            level_weights.get(level, 0)
            for level_weights, level in zip(self.weights.values(), pattern)
        )
        return 1 / (1 + math.exp(-self.prior - pattern[-1] - sum(weights)))


def add_comparison_levels(
    pairs: DataFrame, comparisons: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Add each field's comparison level and the pair's ``rarity``, given a (level, u-probability) per field."""
    neg_log_u_probs = (
        F.when(level.isNotNull(), -F.log(u_prob)).otherwise(0)
        for level, u_prob in comparisons.values()
    )
    return pairs.withColumns(
        {name: level for name, (level, _) in comparisons.items()}
        | {"rarity": sum(neg_log_u_probs)}
    )


def count_patterns(
    pairs: DataFrame, level_counts: Mapping[str, int]
) -> dict[ComparisonPattern, int]:
    """Count the pairs with each comparison pattern."""
    return {
        tuple(row[:-1]): row[-1]
        for row in pairs.groupBy(*level_counts, F.round("rarity")).count().collect()
    }


def fit_match_model(
    level_counts: Mapping[str, int],
    pattern_counts: Mapping[ComparisonPattern, int],
    total_pairs: float,
) -> MatchModel:
    """Fit the model by expectation maximization, given each field's number of levels.

    ``pattern_counts`` covers the candidate pairs, which are assumed to include all matches among ``total_pairs``.
    """
    expected_matches: dict[ComparisonPattern, float] = {}
    total_matches = sum(pattern_counts.values()) / 2
    for _ in range(_ITERATIONS):
        weights = {
            field: _estimate_log_m_probabilities(expected_matches, field_index, count)
            for field_index, (field, count) in enumerate(level_counts.items())
        }
        model = MatchModel(
            math.log(
                (total_matches + 0.5) / (max(total_pairs - total_matches, 0) + 0.5)
            ),
            weights,
        )
        expected_matches = {
            pattern: count * model.probability_of(pattern)
            for pattern, count in pattern_counts.items()
        }
        total_matches = math.fsum(expected_matches.values())
    return model


def _estimate_log_m_probabilities(
    expected_matches: Mapping[ComparisonPattern, float],
    field_index: int,
    level_count: int,
) -> dict[int, float]:
    """Estimate the log m-probability of each level of a field, ignoring null levels and smoothing with the prior."""
    match_counts = Counter(
        dict.fromkeys(
            range(level_count),
            _INITIAL_MATCH_COUNT * (1 - _INITIAL_ERROR_RATE) / (level_count - 1),
        )
    )
    match_counts[DIFFERENT] = _INITIAL_MATCH_COUNT * _INITIAL_ERROR_RATE
    for pattern, count in sorted(expected_matches.items(), key=repr):
        if pattern[field_index] is not None:
            match_counts[pattern[field_index]] += count
    return {
        level: math.log(count / match_counts.total())
        for level, count in match_counts.items()
    }
