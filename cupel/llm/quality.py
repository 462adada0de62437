"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate.

The method is Learn then Test (Angelopoulos et al., 2021). All rules tighten together along a grid
of steps that is fixed before any label is seen, so the labelled documents are a true holdout. In
each stratum, a step is certified if an exact binomial test rejects the null hypothesis that its
false rejection rate exceeds the limit. Steps are nested, so fixed-sequence testing needs no
correction; the significance level is split across strata (Bonferroni). Any cutoffs no stricter
than a certified step share its guarantee, so each rule uses its best-performing certified cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.corpus import document_key
from cupel.llm.quality_signals import with_signals
from cupel.llm.text import empty_if_null
from cupel.operators.sieve import add_candidate_key
from cupel.operators.skew import skew_join
from cupel.sources.scratch import materialize, materialize_with_metric

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class QualityRule:
    """Rejects texts whose ratio of two signals exceeds a cutoff chosen between ``lenient`` and ``strict``."""

    name: str
    signal: str
    per: str
    lenient: float
    strict: float

    def __post_init__(self) -> None:
        if self.strict > self.lenient:
            raise ValueError(
                f"The strict cutoff of {self.name} must not be above its lenient one"
            )

    def cutoff(self, step: Column, steps: int) -> Column:
        """Return the cutoff at ``step``, which ranges from 1 (most lenient) to ``steps``."""
        return self.lenient + (self.strict - self.lenient) * (step - 1) / max(
            1, steps - 1
        )

    def fails(self, cutoff: Column) -> Column:
        """Return whether the ratio exceeds the cutoff. A null cutoff disables the rule."""
        return F.coalesce(F.col(self.signal) > cutoff * F.col(self.per), F.lit(False))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 1.0, 0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.35),
    QualityRule("capitals", "n_capitals", "word_chars", 0.6, 0.2),
    QualityRule("digits", "n_digits", "word_chars", 0.8, 0.3),
    QualityRule("stutter", "n_stutters", "n_words", 0.5, 0.15),
    QualityRule("word_length", "word_chars", "n_words", 40.0, 12.0),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Limits each ``stratum``'s false rejection rate to ``max_false_rejection`` at the given ``confidence``."""

    rules: Sequence[QualityRule] = RULES
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    steps: int = 20


DEFAULT_POLICY = QualityPolicy()


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the :func:`measure` columns plus ``doc_id``, ``failed_rules`` and ``kept`` for each row of ``docs``.

    ``labels`` must have ``doc_id`` and ``quality`` (1 good, 0 bad). A document is kept unless it fails the
    fixed base rules or a rule at the cutoffs that :func:`calibrate_cutoffs` selects for its stratum.

    Null and empty texts have no words and fail the base rules; long texts are not truncated. A null
    stratum is treated as the empty string. If there are no labels, or too few to certify a step, only
    the base rules apply. A ratio equal to its cutoff passes. Duplicate rows and rows with null or
    duplicate ids are each evaluated on their own text. Other columns are ignored, and empty input
    produces an empty result.
    """
    signals = materialize(measure(docs, policy))
    results = _apply_quality_rules(
        signals, calibrate_cutoffs(signals, labels, policy), policy, strata=signals
    )
    return results.withColumn("doc_id", F.col("doc.doc_id"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Drop the rows that :func:`evaluate_quality` rejects, preserving all columns.

    The first scan measures only the labelled texts. The second evaluates each row map-side, so no text is shuffled.
    """
    labelled_ids = labels.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    flagged_docs = add_candidate_key(
        docs.select("doc_id", "text", policy.stratum),
        labelled_ids,
        "doc_id",
        "rated_id",
    )
    calibration = calibrate_cutoffs(
        measure(flagged_docs.filter("rated_id IS NOT NULL"), policy), labels, policy
    )
    signals = measure(docs, policy, F.struct("*").alias("row"))
    return (
        _apply_quality_rules(
            signals, calibration, policy, strata=docs.select(_stratum(policy))
        )
        .filter("kept")
        .select("row.*")
    )


def measure(
    docs: DataFrame, policy: QualityPolicy = DEFAULT_POLICY, *passthrough_cols: Column
) -> DataFrame:
    """Compute each row's ``doc`` key, ``stratum``, quality signals and ``base_failed`` (too short or too repetitive)."""
    signals = with_signals(
        docs, document_key().alias("doc"), _stratum(policy), *passthrough_cols
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the per-rule ``cutoffs`` and test statistics for each ``stratum`` with a certified step.

    The statistics are ``n_good``, and the ``false_rejections`` and ``p_value`` of the strictest certified
    step. Each rule uses the certified cutoff that maximizes bad documents rejected minus good documents
    rejected. Ties resolve to the most lenient cutoff.
    """
    step_stats = _evaluate_cutoff_steps(_build_holdout(signals, labels), policy)
    step_stats, num_strata = materialize_with_metric(
        step_stats, F.count_if(F.col("step") == 1)
    )
    p_value = binomial_lower_tail(
        F.col("false_rejections"), F.col("n_good"), policy.max_false_rejection
    )
    alpha = (1 - policy.confidence) / max(1, num_strata)
    certified_steps = step_stats.withColumn("p_value", p_value).filter(
        F.col("p_value") <= alpha
    )

    def select_best_cutoff(index: int, rule: QualityRule) -> Column:
        best_step = F.max_by("step", F.struct(F.col("gains")[index], -F.col("step")))
        return rule.cutoff(best_step, policy.steps).alias(rule.name)

    return certified_steps.groupBy("stratum").agg(
        F.struct(
            *(
                select_best_cutoff(index, rule)
                for index, rule in enumerate(policy.rules)
            )
        ).alias("cutoffs"),
        *(
            F.max(name).alias(name)
            for name in ("n_good", "false_rejections", "p_value")
        ),
    )


def binomial_lower_tail(
    successes: Column, trials: Column, probability: float
) -> Column:
    """Return the exact binomial CDF at ``successes``, or 1 at or above the expected count, where no test rejects."""

    def add_term(acc: Column, k: Column) -> Column:
        ratio = (trials - k) / (k + 1) * (probability / (1 - probability))
        return F.array(acc[0] + F.exp(acc[1]), acc[1] + F.log(ratio))

    sum_and_log_term = F.array(F.lit(0.0), trials * math.log1p(-probability))
    tail = F.aggregate(F.sequence(F.lit(0), successes), sum_and_log_term, add_term)[0]
    return F.when(successes < trials * probability, tail).otherwise(1.0)


def _stratum(policy: QualityPolicy) -> Column:
    return empty_if_null(F.col(policy.stratum).cast("string")).alias("stratum")


def _apply_quality_rules(
    signals: DataFrame, calibration: DataFrame, policy: QualityPolicy, strata: DataFrame
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. ``strata`` is a cheap-to-compute DataFrame with every row's ``stratum``."""
    cutoffs = materialize(calibration.select("stratum", "cutoffs"))
    failures = (
        F.when(rule.fails(F.col("cutoffs")[rule.name]), rule.name)
        for rule in policy.rules
    )
    return (
        skew_join(
            signals,
            cutoffs,
            "stratum",
            "left",
            left_keys=strata,
            right_may_be_hot=False,
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _build_holdout(signals: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled texts that pass the base rules, with an ``is_good`` flag.

    Duplicates are not independent samples, so texts are deduplicated within each stratum. A text with
    conflicting labels counts as good, and labels other than 0 and 1 are ignored.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    signal_cols = [name for name in signals.columns if name != "doc"]
    labelled = signals.filter(~F.col("base_failed")).join(
        doc_labels, F.col("doc.doc_id") == F.col("doc_id")
    )
    return labelled.groupBy("doc.text_hash", *signal_cols).agg(
        (F.max("quality") == 1).alias("is_good")
    )


def _evaluate_cutoff_steps(holdout: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Compute ``n_good``, combined ``false_rejections`` and per-rule ``gains`` for each ``stratum`` and ``step``."""
    failures = [
        rule.fails(rule.cutoff(F.col("step"), policy.steps)) for rule in policy.rules
    ]
    gain = F.when(F.col("is_good"), -1).otherwise(1)
    return (
        holdout.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(policy.steps))))
        .groupBy("stratum", "step")
        .agg(
            F.count_if("is_good").alias("n_good"),
            F.count_if(F.col("is_good") & reduce(or_, failures)).alias(
                "false_rejections"
            ),
            F.array(
                *(F.sum(F.when(fails, gain).otherwise(0)) for fails in failures)
            ).alias("gains"),
        )
    )
