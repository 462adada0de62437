"""Bloom filters for cheaply ruling out rows that cannot match a key set of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.skew import fits_broadcast

# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast size at about 100 MB.
_WORDS = 1 << 22
_BITS_PER_KEY = 2


def add_candidate_key(
    df: DataFrame, keys_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a column containing the row's ``key`` if it might be in ``keys_df``, or null if it definitely is not.

    The keys are broadcast as a Bloom filter of bounded size. Grouping by the new column collapses non-matches,
    leaving the candidates to be verified by an exact join. Overfilling the filter only adds false positives.
    """
    probed_df = df.join(
        _build_bloom_filter(keys_df, key),
        _bloom_word_index(key) == F.col("_word"),
        "left",
    )
    return probed_df.select(
        *df.columns, F.when(_might_contain(key), F.col(key)).alias(output_col)
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that might match ``keys_df`` and rows that definitely do not.

    Only the candidates need shuffling. If ``keys_df`` can be broadcast, there is no shuffle and all rows are candidates.
    """
    if fits_broadcast(keys_df):
        return df, df.limit(0)
    bloom_df = _build_bloom_filter(
        keys_df.select(F.col(key).cast(df.schema[key].dataType)), key
    )
    is_candidate = (_bloom_word_index(key) == F.col("_word")) & _might_contain(key)
    return df.join(bloom_df, is_candidate, "left_semi"), df.join(
        bloom_df, is_candidate, "left_anti"
    )


def _build_bloom_filter(keys_df: DataFrame, key: str) -> DataFrame:
    return F.broadcast(
        keys_df.groupBy(_bloom_word_index(key).alias("_word")).agg(
            F.bit_or(_bloom_bit_mask(key)).alias("_bits")
        )
    )


def _might_contain(key: str) -> Column:
    return F.col("_bits").bitwiseAND(_bloom_bit_mask(key)) == _bloom_bit_mask(key)


def _bloom_word_index(key: str) -> Column:
    return F.pmod(F.xxhash64(key), _WORDS)


def _bloom_bit_mask(key: str) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, {key}))" for seed in range(_BITS_PER_KEY)
        )
    )
