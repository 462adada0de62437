"""Language model scoring using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions, most significant bit first. A tree node represents
a context of preceding bytes plus a bit prefix of the current byte, and counts the zeros and ones
that follow. Its weighted probability is the mean of its own Krichevsky-Trofimov estimate and the
product of the weighted probabilities of its children, whose contexts are one byte longer.
Predictions mix the estimates of all depths by their share of that mean, so long contexts carry
weight only where the training data supports them.

The tree is stored as one DataFrame per depth, built bottom-up and mixed top-down. It is never
collected to the driver, and no node has more than 256 children, so none of its joins has a hot key.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import byte_windows, text_bytes
from cupel.llm.units import MAX_BROADCAST_UNITS, TextSplitter, count_units, sum_values
from cupel.sources.scratch import materialize

DEPTH = 4
# A context and the next byte must fit into a positive ``bigint``.
MAX_DEPTH = 6
# Sentinel byte that never occurs in UTF-8. It terminates every text and pads the context before its start.
BOUNDARY = 0xFF

_LN2 = math.log(2)
_STIRLING_FROM = 8


def score_with_context_tree(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    max_broadcast: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Score each row, returning its key ``doc``, ``doc_id``, ``n_bytes``, ``log10_probability`` and ``bits_per_byte``.

    The model is trained on rows where ``is_training`` is true, with contexts of up to ``depth`` bytes,
    and is not updated during scoring. To train on one corpus and score another, pass their union.
    Text is encoded as UTF-8 with A-Z lower-cased, followed by an end-of-text byte.

    Null and empty texts consist of that byte alone, and long texts are not truncated. Duplicate rows
    are counted and scored individually, regardless of ID. Other columns are ignored. Without training
    rows every byte costs eight bits. Empty input produces an empty result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    splitter = TextSplitter("bigint", partial(_extract_ngrams, depth=depth))
    counts = count_units(docs, splitter, is_training)
    ngram_probabilities = materialize(
        _with_probabilities(
            counts, _compute_bit_probabilities(_build_tree_levels(counts, depth))
        )
    )
    return sum_values(
        docs, splitter, ngram_probabilities, ["log10_probability"], max_broadcast
    ).select(
        "doc",
        "doc.doc_id",
        F.col("n_units").alias("n_bytes"),
        "log10_probability",
        (-F.col("log10_probability") * math.log2(10) / F.col("n_units")).alias(
            "bits_per_byte"
        ),
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Encode each byte and its ``depth`` preceding bytes as one big-endian integer."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    ngrams = byte_windows(np.insert(data, offsets[1:], BOUNDARY), depth + 1)
    offsets = offsets + np.arange(len(offsets))
    for position in range(depth):
        indices = offsets[:-1] + position
        # The boundary byte has all bits set, so the OR overwrites any context left by the previous text.
        ngrams[indices[indices < offsets[1:]]] |= (1 << 8 * (depth + 1)) - (
            1 << 8 * (position + 1)
        )
    return pa.array(ngrams), offsets


def _bit_decision(bit_index: int) -> tuple[Column, Column]:
    """Return the first ``bit_index`` bits of ``unit``'s last byte, prefixed with 1, and whether the next bit is set."""
    marked_byte = F.col("unit").bitwiseAND(0xFF).bitwiseOR(0x100)
    return (
        F.shiftright(marked_byte, 8 - bit_index),
        F.shiftright(marked_byte, 7 - bit_index).bitwiseAND(1) == 1,
    )


def _parent_node(depth: int) -> Column:
    """Return the parent key by dropping the oldest byte of ``node`` (context bytes plus one bit-prefix byte)."""
    return F.col("node").bitwiseAND((1 << 8 * depth) - 1)


def _build_tree_levels(counts: DataFrame, depth: int) -> list[DataFrame]:
    """Build the nodes of each depth from 0, with ``zeros``, ``ones`` and their mixing weight ``own_share``.

    N-grams that occur only outside the training rows add zero-count nodes. These have probability 1
    and do not affect the result, but give every n-gram a path to the deepest level.
    """
    decisions = [
        F.struct(prefix.alias("so_far"), is_one.alias("is_one"))
        for prefix, is_one in map(_bit_decision, range(8))
    ]
    nodes = (
        counts.withColumn("context", F.shiftright("unit", 8))
        .repartition("context")
        .select("context", "count", F.inline(F.array(*decisions)))
        .groupBy("context", "so_far")
        .agg(
            F.expr("sum(if(is_one, 0, count)) AS zeros"),
            F.expr("sum(if(is_one, count, 0)) AS ones"),
        )
        .select(
            (F.shiftleft("context", 8) + F.col("so_far")).alias("node"), "zeros", "ones"
        )
    )
    levels = [
        materialize(nodes).withColumns(
            {"log_weighted": _log_kt_estimate(), "own_share": F.lit(1.0)}
        )
    ]
    for child_depth in range(depth, 0, -1):
        parents = levels[0].groupBy(_parent_node(child_depth).alias("node"))
        sums = parents.agg(
            *(F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
        )
        log_estimate = F.col("log_estimate")
        log_children = F.col("log_weighted")
        log_sum = F.greatest(log_estimate, log_children) + F.log1p(
            F.exp(-F.abs(log_estimate - log_children))
        )
        weight_columns = {
            "log_weighted": log_sum - _LN2,
            "own_share": 1 / (1 + F.exp(log_children - log_estimate)),
        }
        level = (
            sums.withColumn("log_estimate", _log_kt_estimate())
            .withColumns(weight_columns)
            .drop("log_estimate")
        )
        levels.insert(0, materialize(level))
    return levels


def _log_kt_estimate() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability for the counts ``zeros`` and ``ones``."""
    zeros_term, ones_term, total_term = map(
        _log_gamma, ("zeros + 0.5D", "ones + 0.5D", "zeros + ones + 1D")
    )
    return F.expr(f"{zeros_term} + {ones_term} - {total_term} - ln(pi())")


def _log_gamma(value: str) -> str:
    """Build SQL for log-gamma using Stirling's series, shifting the argument up for eleven-digit accuracy."""
    rising_factorial = " * ".join(
        f"({value} + {step})" for step in range(_STIRLING_FROM)
    )
    x = f"({value} + {_STIRLING_FROM})"
    series = f"(1D / 12 - (1D / 360 - (1D / 1260 - 1D / 1680 / ({x} * {x})) / ({x} * {x})) / ({x} * {x})) / {x}"
    return f"(({x} - 0.5D) * ln({x}) - {x} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"


def _compute_bit_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute the mixed next-bit probabilities ``of_zeros`` and ``of_ones`` for each leaf ``node``."""

    def mix_level(nodes: DataFrame) -> DataFrame:
        weight = (
            F.col("unspent") * F.col("own_share") / (F.col("zeros") + F.col("ones") + 1)
        )
        return nodes.select(
            "node",
            (F.col("of_zeros") + weight * (F.col("zeros") + 0.5)).alias("of_zeros"),
            (F.col("of_ones") + weight * (F.col("ones") + 0.5)).alias("of_ones"),
            (F.col("unspent") * (1 - F.col("own_share"))).alias("unspent"),
        )

    mixture = mix_level(
        levels[0].withColumns(
            {"of_zeros": F.lit(0.0), "of_ones": F.lit(0.0), "unspent": F.lit(1.0)}
        )
    )
    for depth, nodes in enumerate(levels[1:], start=1):
        mixture = mix_level(
            nodes.join(
                mixture.withColumnRenamed("node", "parent"),
                _parent_node(depth) == F.col("parent"),
            )
        )
    return mixture


def _with_probabilities(counts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each n-gram with the ``log10_probability`` of its last byte, combining its eight bit probabilities."""
    entry = F.struct(F.col("node").bitwiseAND(0xFF), F.struct("of_zeros", "of_ones"))
    contexts = predictions.groupBy(F.shiftright("node", 8).alias("context"))
    context_lookup = contexts.agg(
        F.map_from_entries(F.collect_list(entry)).alias("next_bit")
    )

    def get_bit_probability(bit_index: int) -> Column:
        prefix, is_one = _bit_decision(bit_index)
        prediction = F.col("next_bit")[prefix]
        return F.when(is_one, prediction["of_ones"]).otherwise(prediction["of_zeros"])

    log10_probability = F.log10(math.prod(map(get_bit_probability, range(8))))
    joined = counts.join(context_lookup, F.shiftright("unit", 8) == F.col("context"))
    return joined.select(
        "unit", "occurrences", log10_probability.alias("log10_probability")
    )
