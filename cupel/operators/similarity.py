"""An exact edit-distance self-join that avoids an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.skew import skew_join
from cupel.sources.scratch import materialize, materialize_with_metric

# For blocks of up to this many rows, pairwise comparison is faster than generating deletion variants.
SMALL_BLOCK_THRESHOLD = 128


def find_similar_pairs(
    df: DataFrame,
    key: str,
    blocking_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return key pairs ``a`` < ``b`` whose texts share a block and are within ``max_edits``, with their minimum ``distance``.

    Two strings within that distance become equal after deleting up to ``max_edits`` characters from each.
    Large blocks are joined on these deletion variants, which finds every pair at a cost that
    scales with the number of matches rather than quadratically with the block size.
    """
    records_df = df.select(
        F.col(key).alias("key"),
        F.struct(*blocking_keys).alias("block"),
        F.col(text_col).alias("text"),
    )
    records_df = records_df.withColumn("block_id", F.xxhash64("block"))
    block_sizes_df, max_block_size = materialize_with_metric(
        records_df.groupBy("block_id").count().filter("count > 1"), F.max("count")
    )
    candidates_df = materialize(
        skew_join(records_df, block_sizes_df, "block_id", right_may_be_hot=False)
    )

    is_small = F.col("count") <= small_block_threshold
    small_blocks_df = candidates_df.filter(is_small)
    pairs_df = (
        _alias_pair_side(small_blocks_df, "a")
        .join(_alias_pair_side(small_blocks_df, "b"), ["block_id", "block"])
        .filter("a < b")
    )
    pairs_df = _filter_by_edit_distance(pairs_df, max_edits).select(
        "a", "b", "distance"
    )
    if max_block_size and max_block_size > small_block_threshold:
        pairs_df = pairs_df.union(
            _match_large_blocks(candidates_df.filter(~is_small), max_edits)
        )
    return pairs_df.groupBy("a", "b").agg(F.min("distance").alias("distance"))


def _match_large_blocks(df: DataFrame, max_edits: int) -> DataFrame:
    """Match distinct texts on their deletion variants, then join back to the record keys."""
    texts_df = materialize(df.groupBy("block_id", "block", "text").count())
    variants_df = texts_df.select(
        "block_id",
        "text",
        F.explode(deletion_variants(F.col("text"), max_edits)).alias("variant"),
    )
    signatures_df = variants_df.select(
        "block_id", F.xxhash64("variant").alias("signature"), "text"
    )
    # Force a sort-merge join: the planner underestimates the exploded variants and might broadcast them.
    candidates_df = signatures_df.withColumnRenamed("text", "text_a").join(
        signatures_df.withColumnRenamed("text", "text_b").hint("merge"),
        ["block_id", "signature"],
    )
    similar_df = _filter_by_edit_distance(
        candidates_df.filter("text_a < text_b").drop("signature"), max_edits
    ).distinct()
    identical_df = texts_df.filter("count > 1").select(
        "block_id", "text", "text", F.lit(0)
    )

    pairs_df = skew_join(
        materialize(similar_df.union(identical_df)),
        _alias_pair_side(df, "a"),
        ["block_id", "text_a"],
    )
    pairs_df = skew_join(
        pairs_df, _alias_pair_side(df, "b"), ["block_id", "block", "text_b"]
    )
    return pairs_df.filter("a <> b").select(
        F.least("a", "b"), F.greatest("a", "b"), "distance"
    )


def _alias_pair_side(df: DataFrame, side: str) -> DataFrame:
    return df.select(
        "block_id",
        "block",
        F.col("key").alias(side),
        F.col("text").alias(f"text_{side}"),
    )


def _filter_by_edit_distance(pairs_df: DataFrame, max_edits: int) -> DataFrame:
    distances_df = pairs_df.withColumn(
        "distance", F.levenshtein("text_a", "text_b", max_edits)
    )
    return distances_df.filter("distance >= 0")


def deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return all distinct strings produced by deleting up to ``max_deletions`` characters."""

    def delete_one_char(variant: Column) -> Column:
        # The position past the end deletes nothing, which keeps the variant itself.
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda position: F.overlay(variant, F.lit(""), position, 1)
        )

    variants = F.array(text)
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return variants
