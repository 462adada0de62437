"""Product recommendations based on groups of co-purchased products.

The groups are learned from all purchases by label propagation. A product's score is the probability
that the customer's next purchase is in its group, times the product's share of that group. Within
a group, products therefore rank by popularity for every customer, so the exact top N are among the
most popular products of the customer's own groups and of the whole catalog. This avoids both a
customer-product cross join and a self-join of purchases.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null
from cupel.learning.voting import reassign_product_groups
from cupel.operators.joins import inner_join_lookups
from cupel.operators.ordering import add_group_row_number, add_surrogate_key
from cupel.operators.relational import union_all
from cupel.operators.skew import (
    skew_join,
    aggregate_in_bounded_partitions,
    estimate_task_count,
)
from cupel.operators.versions import top_n_per_group
from cupel.plans.gold import filter_by_order_date
from cupel.session import get_shuffle_partitions
from cupel.sources.scratch import materialize, materialize_with_count

# Smoothing prior: pseudo-purchases added to each customer, following the overall purchase distribution.
_PRIOR_PURCHASES = 8
# ID of the catalog-wide popularity list. The other lists use their group's ID.
_CATALOG_LIST_ID = -1
_PRODUCTS_PER_TASK = 1_000
# A regular account has at most this many products, stored in one row. Large accounts span several rows.
_PLACES_PER_ROW = 256


def recommend_products(
    order_lines: DataFrame,
    end_date: date,
    count: int = 10,
    groups: int = 64,
    passes: int = 4,
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer with purchases as of ``end_date``."""
    purchase_lines = (
        filter_by_order_date(order_lines, end_date)
        .select("customer_id", "product_number")
        .dropna()
    )
    purchases, purchase_count = materialize_with_count(
        aggregate_in_bounded_partitions(purchase_lines, ["customer_id"], _distinct)
    )
    buyer_counts, product_count = materialize_with_count(
        purchases.groupBy("product_number").agg(F.count("*").alias("buyers"))
    )
    catalog = add_surrogate_key(
        buyer_counts, [F.desc("buyers"), "product_number"], "place"
    )
    product_lookup = catalog.drop("buyers")
    num_partitions = estimate_task_count(order_lines.sparkSession, purchase_count)
    customer_products = materialize(
        _collect_customer_products(purchases, product_lookup, num_partitions)
    )
    regular_purchases, large_purchases = (
        customer_products.filter(condition).select(
            "customer_id", F.explode("places").alias("place")
        )
        for condition in ("NOT is_large", "is_large")
    )

    products = catalog.select(
        "place", "buyers", (F.col("place") % groups).cast("int").alias("group")
    )
    preferences, group_sizes = _compute_group_preferences(
        regular_purchases, large_purchases, products, num_partitions
    ), _count_group_purchases(products, groups)
    for _ in range(passes):
        products = materialize(
            reassign_product_groups(
                inner_join_lookups(customer_products, [(preferences, "customer_id")]),
                products,
                product_count,
                group_sizes,
            )
        )
        preferences, group_sizes = _compute_group_preferences(
            regular_purchases, large_purchases, products, num_partitions
        ), _count_group_purchases(products, groups)

    popularity_lists = _build_popularity_lists(
        materialize(inner_join_lookups(products, [(product_lookup, "place")]))
    )
    candidate_dfs = [
        _get_regular_account_candidates(
            customer_products, preferences, popularity_lists, count
        ),
        _get_large_account_candidates(
            large_purchases, preferences, popularity_lists, count
        ),
    ]
    scored_dfs = (
        df.select("customer_id", "product_number", _score(group_sizes).alias("score"))
        for df in candidate_dfs
    )
    order_by = [F.desc("score"), "product_number"]
    recommendations = union_all(
        top_n_per_group(df, ["customer_id"], order_by, count, "recommendation_rank")
        for df in scored_dfs
    )
    return recommendations.select(
        "customer_id", "recommendation_rank", "product_number", "score"
    )


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _collect_customer_products(
    purchases: DataFrame, names: DataFrame, num_partitions: int
) -> DataFrame:
    """Collect each customer's product keys as ``places``, salting ``is_large`` accounts across several rows."""
    large_accounts = materialize(
        purchases.groupBy("customer_id")
        .count()
        .filter(F.col("count") > _PLACES_PER_ROW)
    )
    keyed_purchases = inner_join_lookups(purchases, [(names, "product_number")]).drop(
        "product_number"
    )
    with_counts = skew_join(
        keyed_purchases,
        large_accounts,
        "customer_id",
        "left",
        left_keys=purchases,
        right_may_be_hot=False,
    )
    salt = F.pmod(F.xxhash64("place"), F.ceil(F.col("count") / _PLACES_PER_ROW))
    return (
        with_counts.select("customer_id", salt.alias("piece"), "place")
        .repartition(num_partitions, "customer_id", "piece")
        .groupBy("customer_id", "piece")
        .agg(F.collect_list("place").alias("places"))
        .select("customer_id", F.isnotnull("piece").alias("is_large"), "places")
    )


def _count_group_purchases(products: DataFrame, groups: int) -> list[int]:
    """Return the number of purchases in each group."""
    group_sizes = dict(products.groupBy("group").sum("buyers").collect())
    return [group_sizes.get(group, 0) for group in range(groups)]


def _compute_group_preferences(
    ordinary: DataFrame, large: DataFrame, products: DataFrame, num_partitions: int
) -> DataFrame:
    """Count each customer's products in total (``owned``) and as a map from group to count (``taste``).

    A regular account is aggregated in one task. Large accounts are partially aggregated before the shuffle.
    """

    def attach_groups(purchases: DataFrame) -> DataFrame:
        return inner_join_lookups(
            purchases, [(products.select("place", "group"), "place")]
        ).drop("place")

    def aggregate_preferences(purchases: DataFrame) -> DataFrame:
        preference_map = F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("group", "count")))
        )
        counts = purchases.groupBy("customer_id", "group").count()
        return counts.groupBy("customer_id").agg(
            F.sum("count").alias("owned"), preference_map.alias("taste")
        )

    return materialize(
        aggregate_preferences(
            attach_groups(ordinary).repartition(num_partitions, "customer_id")
        ).union(aggregate_preferences(attach_groups(large)))
    )


def _build_popularity_lists(products: DataFrame) -> DataFrame:
    """Return each product's popularity ``rank`` in both its group's ``list`` and the catalog-wide list."""
    group_lists = add_group_row_number(products, "group", ["place"], "rank").withColumn(
        "list", F.col("group")
    )
    return materialize(
        group_lists.union(
            products.withColumns(
                {"rank": F.col("place"), "list": F.lit(_CATALOG_LIST_ID)}
            )
        )
    )


def _explode_customer_lists() -> Column:
    """Emit a row for each of a customer's groups and for the catalog, with their purchase count in that list."""
    return F.explode(
        F.map_concat("taste", F.create_map(F.lit(_CATALOG_LIST_ID), "owned"))
    ).alias("list", "in_list")


def _score(group_sizes: Sequence[int]) -> Column:
    """Score a product from the customer's purchase counts overall (``owned``) and in its group (``in_group``)."""
    group_size = F.get(
        F.expr(f"array({', '.join(f'{size}L' for size in group_sizes)})"), "group"
    )
    affinity = zero_if_null(F.col("in_group") / group_size) + _PRIOR_PURCHASES / max(
        sum(group_sizes), 1
    )
    return F.col("buyers") * (affinity / (F.col("owned") + _PRIOR_PURCHASES))


def _get_regular_account_candidates(
    customer_products: DataFrame,
    preferences: DataFrame,
    popularity_lists: DataFrame,
    count: int,
) -> DataFrame:
    """Select candidates from the top of each regular account's lists.

    Each list is read far enough to cover ``count`` unpurchased products, if available. That depth is
    bounded regardless of catalog size, so the top products are broadcast to avoid shuffling candidates.
    """
    candidate_count = (
        preferences.agg(
            F.sum(2 * F.col("owned") + (F.size("taste") + 1) * count)
        ).first()[0]
        or 0
    )
    customers = inner_join_lookups(
        customer_products.filter("NOT is_large"), [(preferences, "customer_id")]
    )
    top_products = popularity_lists.filter(F.col("rank") <= _PLACES_PER_ROW + count)
    return (
        customers.repartition(
            estimate_task_count(preferences.sparkSession, candidate_count),
            "customer_id",
        )
        .select("*", _explode_customer_lists())
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("in_list") + count)))
        .join(F.broadcast(top_products), ["list", "rank"])
        .filter(~F.array_contains("places", F.col("place")))
        .withColumn("in_group", F.try_element_at("taste", "group"))
        # Drop catalog candidates in the customer's own groups, which the group lists already cover.
        .filter((F.col("list") != _CATALOG_LIST_ID) | F.isnull("in_group"))
    )


def _get_large_account_candidates(
    purchases: DataFrame,
    preferences: DataFrame,
    popularity_lists: DataFrame,
    count: int,
) -> DataFrame:
    """Select candidates for large accounts, splitting their lists across tasks as they may span the whole catalog."""
    max_rank = F.col("in_list") + count
    rank_ranges = (
        preferences.filter(F.col("owned") > _PLACES_PER_ROW)
        .select("customer_id", "owned", _explode_customer_lists())
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), max_rank, F.lit(_PRODUCTS_PER_TASK))),
        )
        .repartition(
            get_shuffle_partitions(preferences.sparkSession),
            "customer_id",
            "list",
            "start",
        )
    )
    ranks = F.sequence(
        "start", F.least(F.col("start") + _PRODUCTS_PER_TASK - 1, max_rank)
    )
    in_group = F.when(F.col("list") != _CATALOG_LIST_ID, F.col("in_list")).alias(
        "in_group"
    )
    candidate_ranks = rank_ranges.select(
        "customer_id", "owned", "list", in_group, F.explode(ranks).alias("rank")
    )
    candidates = skew_join(
        candidate_ranks, popularity_lists, ["list", "rank"], right_may_be_hot=False
    )
    columns = ("product_number", "buyers", "group", "in_group", "owned", "is_owned")
    return (
        union_all([candidates, purchases.withColumn("is_owned", F.lit(True))])
        .groupBy("customer_id", "place")
        .agg(*(F.max(name).alias(name) for name in columns))
        .filter("is_owned IS NULL")
    )
