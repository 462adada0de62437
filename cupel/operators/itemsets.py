"""Exact frequent pair and frequent itemset mining.

MLlib's FP-growth holds every frequent item in one process and every basket in one array, so it
fails on a large catalog or a catch-all order number. Here only baskets within a size limit are collected
into arrays. Oversized baskets stay as rows, and are mostly probed for candidate pairs rather than self-joined.

Itemsets grow one item at a time. Two frequent itemsets in the same basket that share a prefix of all
but their last item (the ``stem`` column) form one occurrence of the next larger itemset. Infrequent
itemsets are pruned before they are extended.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cupel.operators.joins import inner_join_lookups
from cupel.operators.relational import drop_null_keys, union_all
from cupel.operators.skew import (
    skew_join,
    aggregate_in_bounded_partitions,
    estimate_task_count,
)
from cupel.operators.versions import top_n_per_group
from cupel.session import get_shuffle_partitions
from cupel.sources.scratch import materialize

# Approximate limit on how many other items of the same basket one task pairs an item with.
BLOCK_SIZE = 256

_PAIR_COLUMNS = ["stem", "item", "partner"]


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for frequent itemset mining.

    ``ordinary`` has one row per basket and prefix, with its sorted ``items``. ``oversized``, if
    present, has one row per basket, prefix and ``item``, with the basket's ``size``. ``member_count``
    is an upper bound on their combined item count, and determines the number of partitions.
    """

    count: int
    ordinary: DataFrame
    oversized: DataFrame | None
    block_size: int
    member_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        block_size: int = BLOCK_SIZE,
        min_support: int = 1,
    ) -> Baskets:
        """Collect the distinct non-null items of each non-null basket.

        Items in fewer than ``min_support`` rows cannot belong to a frequent itemset, so they are pruned.
        """
        basket_items = drop_null_keys(df, [basket_col, item_col]).select(
            F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
        )
        observation = Observation()
        is_oversized = F.isnotnull("basket") & (F.col("count") > block_size)
        is_infrequent = F.isnotnull("item") & (F.col("count") < min_support)
        basket_counts = aggregate_in_bounded_partitions(
            basket_items.select("basket"),
            ["basket"],
            lambda input_df: input_df.groupBy("basket").count(),
        )
        row_count = F.sum(F.when(F.isnotnull("basket"), F.col("count"))).alias("rows")
        outliers = materialize(
            union_all([basket_counts, basket_items.groupBy("item").count()])
            .observe(
                observation,
                F.count("basket").alias("baskets"),
                F.count_if(is_oversized).alias("large"),
                row_count,
            )
            .filter(is_oversized | is_infrequent)
        )
        oversized_ids = outliers.filter(is_oversized).select("basket")
        oversized_count = observation.get["large"]
        infrequent_items = outliers.filter(is_infrequent).select("item")
        member_count = observation.get["rows"] or 0
        basket_items = skew_join(
            basket_items, infrequent_items, "item", "left_anti", left_rows=member_count
        )

        empty_prefix = F.array().cast(f"array<{dict(basket_items.dtypes)['item']}>")
        oversized = None
        if oversized_count:
            oversized_items = materialize(
                skew_join(basket_items, oversized_ids, "basket", "left_semi").distinct()
            )
            sizes = materialize(
                oversized_items.groupBy("basket").agg(F.count("*").alias("size"))
            )
            oversized = materialize(
                inner_join_lookups(oversized_items, [(sizes, "basket")]).withColumn(
                    "stem", empty_prefix
                )
            )
            basket_items = skew_join(basket_items, oversized_ids, "basket", "left_anti")
        ordinary = materialize(
            _collect_item_arrays(basket_items, ["basket"], member_count)
        )
        return cls(
            observation.get["baskets"],
            ordinary.withColumn("stem", empty_prefix),
            oversized,
            block_size,
            member_count,
        )

    def item_supports(self) -> DataFrame:
        """Return each ``item`` with its ``support``, the number of baskets that contain it."""
        items = self.ordinary.select(F.explode("items").alias("item"))
        if self.oversized is not None:
            items = items.union(self.oversized.select("item"))
        return items.groupBy("item").agg(F.count("*").alias("support"))

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return each pair in at least ``min_support`` baskets as ``item``, a greater ``partner``, and ``support``."""
        occurrences = union_all(
            [_generate_pairs(self.ordinary), *self._oversized_occurrences(min_support)]
        )
        return (
            _count_support(occurrences)
            .filter(F.col("support") >= min_support)
            .drop("stem")
        )

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return each frequent itemset of two or more items as sorted ``items``, ``support`` and ``is_maximal``."""
        is_frequent = F.col("support") >= min_support
        metrics = [
            F.count_if(is_frequent).alias("sets"),
            F.sum("support").alias("occurrences"),
            F.sum(F.when(is_frequent, F.col("support"))).alias("kept"),
        ]
        baskets, levels = self, []
        while True:
            oversized_occurrences = [
                materialize(df) for df in baskets._oversized_occurrences(min_support)
            ]
            occurrences = union_all(
                [_generate_pairs(baskets.ordinary), *oversized_occurrences]
            )
            observation = Observation()
            frequent_df = materialize(
                _count_support(occurrences)
                .observe(observation, *metrics)
                .filter(is_frequent)
            )
            levels.append(
                frequent_df.select(
                    F.concat("stem", F.array("item", "partner")).alias("items"),
                    "support",
                )
            )
            # A frequent itemset of size n requires n frequent subsets of size n - 1 (the Apriori property).
            if observation.get["sets"] < len(levels) + 2:
                return _flag_maximal_itemsets(union_all(levels))
            frequent_items = frequent_df.select(
                F.explode(F.array("item", "partner")).alias("item")
            )
            candidates = union_all(
                [
                    _generate_pairs(baskets._restricted(frequent_items)),
                    *oversized_occurrences,
                ]
            )
            pairs = frequent_df.select(*_PAIR_COLUMNS)
            max_rows = observation.get["occurrences"]
            frequent_occurrences = skew_join(
                candidates,
                pairs,
                _PAIR_COLUMNS,
                "left_semi",
                left_keys=occurrences,
                left_rows=max_rows,
            )
            baskets = baskets._extended(frequent_occurrences, observation.get["kept"])

    def _oversized_occurrences(self, min_support: int) -> list[DataFrame]:
        """Find pair occurrences in oversized baskets, if any. The result is complete for potentially frequent pairs.

        An item's *tail* is its ``min_support - 1`` largest oversized baskets. The smallest basket
        containing a frequent pair is in neither item's tail, so generating pairs outside the tails
        finds every frequent pair. Its remaining occurrences are found by probing the two tails.
        Ordinary baskets only contribute candidates whose items each occur in some oversized basket.
        """
        if self.oversized is None:
            return []
        ordinary_pairs = _generate_pairs(self._restricted(self.oversized))
        largest_first = [F.desc("size"), "basket"]
        tails = materialize(
            top_n_per_group(
                self.oversized, ["stem", "item"], largest_first, min_support - 1, "rank"
            )
        )
        heads = materialize(
            self.oversized.join(tails, ["basket", "stem", "item"], "left_anti")
        )
        head_pairs = _generate_pairs_in_blocks(heads, self.block_size)
        candidates = materialize(
            ordinary_pairs.select(*_PAIR_COLUMNS)
            .union(head_pairs.select(*_PAIR_COLUMNS))
            .distinct()
        )
        item_tail_matches = _probe_candidates(
            candidates, tails, "item", self.oversized, "partner"
        )
        partner_tail_only_matches = _probe_candidates(
            candidates, tails, "partner", heads, "item"
        )
        return [union_all([head_pairs, item_tail_matches, partner_tail_only_matches])]

    def _restricted(self, allowed_items: DataFrame) -> DataFrame:
        """Return the ordinary baskets, keeping only the items that occur in ``allowed_items``."""
        # Spark drops constants, such as the initial empty prefix, from grouping and join keys, and would then reshuffle
        # the repartitioned rows. Appending an empty slice leaves the prefix unchanged but prevents constant folding.
        prefix = F.concat("stem", F.slice("items", 1, 0)).alias("stem")
        basket_items = self.ordinary.select(
            "basket", prefix, F.explode("items").alias("item")
        )
        distinct_items = materialize(allowed_items.select("item").distinct())
        filtered_df = skew_join(
            basket_items,
            distinct_items,
            "item",
            "left_semi",
            left_rows=self.member_count,
        )
        return _collect_item_arrays(filtered_df, ["basket", "stem"], self.member_count)

    def _extended(self, occurrences: DataFrame, row_count: int) -> Baskets:
        """Build the baskets for the next level by appending each occurrence's item to its prefix."""
        extended_df = occurrences.withColumns(
            {"stem": F.array_append("stem", F.col("item")), "item": F.col("partner")}
        )
        oversized = None
        if self.oversized is not None:
            extended_df = materialize(extended_df.drop("partner"))
            extended_df, oversized = extended_df.filter(
                "size IS NULL"
            ), extended_df.filter("size IS NOT NULL")
        ordinary = materialize(
            _collect_item_arrays(extended_df, ["basket", "stem"], row_count).filter(
                "size(items) > 1"
            )
        )
        return replace(
            self, ordinary=ordinary, oversized=oversized, member_count=row_count
        )


def _generate_pairs(baskets: DataFrame) -> DataFrame:
    """Explode item arrays into rows of ``basket``, ``stem``, ``item`` and a greater ``partner``."""
    items = baskets.selectExpr("*", "posexplode(items) AS (position, item)")
    return items.selectExpr(
        "basket",
        "stem",
        "item",
        "explode(slice(items, position + 2, size(items))) partner",
    )


def _collect_item_arrays(
    basket_items: DataFrame, keys: list[str], row_count: int
) -> DataFrame:
    """Collect the distinct, sorted ``items`` per key. ``row_count`` is an upper bound on the number of input rows.

    A task sorts all of its rows to collect arrays, so repartition first instead of aggregating the input partitions.
    """
    repartitioned_df = basket_items.repartition(
        estimate_task_count(basket_items.sparkSession, row_count), *keys
    )
    return repartitioned_df.groupBy(keys).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def _count_support(occurrences: DataFrame) -> DataFrame:
    counts = aggregate_in_bounded_partitions(
        occurrences.select(*_PAIR_COLUMNS),
        ["item", "partner"],
        lambda df: df.groupBy(_PAIR_COLUMNS).count(),
    )
    return counts.withColumnRenamed("count", "support")


def _generate_pairs_in_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate the pairs within each basket, splitting partners into blocks to spread the self-join across tasks."""
    join_keys = ["basket", "stem", "block"]
    num_blocks = F.ceil(F.col("size") / block_size)
    items = basket_items.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    partners = basket_items.withColumn(
        "block", F.pmod(F.xxhash64("item"), num_blocks)
    ).selectExpr(*join_keys, "item AS partner")
    repartitioned_df = items.repartition(
        get_shuffle_partitions(basket_items.sparkSession), *join_keys
    )
    return (
        repartitioned_df.join(partners, join_keys)
        .filter("item < partner")
        .drop("block")
    )


def _probe_candidates(
    candidates: DataFrame,
    tails: DataFrame,
    tail_col: str,
    basket_items: DataFrame,
    probe_col: str,
) -> DataFrame:
    """Find candidate pair occurrences in the tail baskets of ``tail_col``, looking up ``probe_col`` in ``basket_items``."""
    tail_df = tails.selectExpr("basket", "size", "stem", f"item AS {tail_col}")
    candidate_baskets = skew_join(
        candidates, tail_df, ["stem", tail_col], right_may_be_hot=False
    )
    lookup_df = basket_items.selectExpr("basket", "stem", f"item AS {probe_col}")
    return skew_join(candidate_baskets, lookup_df, lookup_df.columns, "left_semi")


def _flag_maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Add ``is_maximal``, which is true for itemsets that have no immediate superset."""
    subsets = itemsets.selectExpr("items", "explode(items) AS item").selectExpr(
        "array_remove(items, item) AS items"
    )
    agg_exprs = [
        F.max("support").alias("support"),
        (F.count("*") == 1).alias("is_maximal"),
    ]
    flagged_df = aggregate_in_bounded_partitions(
        union_all([itemsets, subsets]),
        ["items"],
        lambda df: df.groupBy("items").agg(*agg_exprs),
    )
    return flagged_df.filter("support IS NOT NULL")
