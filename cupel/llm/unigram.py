"""A word unigram model with add-one smoothing, the baseline for language-model scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import total
from cupel.llm.units import MAX_BROADCAST_UNITS, TextSplitter, count_units, sum_values


def score_with_unigrams(
    docs: DataFrame, train_filter: Column, max_broadcast: int = MAX_BROADCAST_UNITS
) -> DataFrame:
    """Return the key ``doc``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``log10_probability`` for each row.

    Tokens are whitespace-delimited words with A-Z lowercased, plus one end token. The model is trained on
    rows where ``train_filter`` is true. Given ``N`` training tokens and vocabulary size ``V``, a token seen
    ``c`` times has probability ``(c + 1) / (N + V + 1)`` and counts as known if ``c`` is positive.

    Null and empty texts contain only the end token, and long texts are not truncated. Duplicate rows
    are counted and scored separately, regardless of id. Other columns are ignored. With no training
    rows, every token has probability 1. Empty input gives empty output.
    """
    splitter = TextSplitter("string", _tokenize)
    counts = count_units(docs, splitter, train_filter)
    is_known = F.col("count") > 0
    train_tokens, vocab_size = counts.agg(
        total(F.col("count")), F.count_if(is_known)
    ).first()
    probability = (F.col("count") + 1) / (train_tokens + vocab_size + 1)
    token_scores = counts.withColumns(
        {"log10_probability": F.log10(probability), "known": is_known.cast("double")}
    )
    return sum_values(
        docs, splitter, token_scores, ["log10_probability", "known"], max_broadcast
    ).select(
        "doc",
        F.col("n_units").alias("n_tokens"),
        F.col("known").cast("bigint").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "log10_probability",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return tokens and per-text offsets. An appended space yields a trailing empty string, used as the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    parts = pc.ascii_split_whitespace(padded)
    offsets = parts.offsets.to_numpy()
    is_token = pc.binary_length(parts.values).to_numpy() > 0
    is_token[offsets[1:] - 1] = True
    token_indices = np.flatnonzero(is_token)
    return parts.values.take(token_indices), np.searchsorted(token_indices, offsets)
