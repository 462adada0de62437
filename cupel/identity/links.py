"""Link customer ids by shared business key, or by birth date and similar name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import is_blank
from cupel.operators.graph import connected_components, build_edges_by_shared_value
from cupel.operators.similarity import find_similar_pairs
from cupel.operators.skew import skew_join
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, Layer
from cupel.sources.scratch import materialize

MAX_NAME_EDITS = 2


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster customer ids by shared business keys, returning each id's cluster id (smallest member) and size.

    Links are transitive and include superseded records. Blank keys create no links.
    """
    edges = build_edges_by_shared_value(
        raw_customers.filter(~is_blank(F.col("cst_key"))), "cst_id", "cst_key"
    )
    nodes = raw_customers.select(F.col("cst_id").alias("node")).dropna().distinct()
    return nodes.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("customer_id"),
        F.coalesce("component", "node").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def find_duplicate_candidates(silver: Layer) -> DataFrame:
    """Find pairs of customer ids with the same ERP birth date and a similar name."""
    birthdates = (
        silver[DEMOGRAPHICS]
        .select(F.col("cid").alias("cst_key"), "bdate")
        .dropna()
        .distinct()
    )
    customers = skew_join(silver[CUSTOMERS], birthdates, "cst_key").select(
        "cst_id", "bdate", F.lower("cst_firstname"), F.lower("cst_lastname")
    )
    return find_similar_name_pairs(
        customers.toDF("customer_id", "trait", "first_name", "last_name")
    )


def find_similar_name_pairs(customers: DataFrame) -> DataFrame:
    """Find all id pairs with the same ``trait``, one identical name, and the other within ``MAX_NAME_EDITS`` edits.

    ``customers`` has the columns ``customer_id``, ``trait``, ``first_name`` and ``last_name``.
    ``trait`` is a blocking key, such as a birth date.
    """
    valid_customers = materialize(
        customers.filter("trait IS NOT NULL AND first_name <> '' AND last_name <> ''")
    )
    stacked_names = valid_customers.selectExpr(
        "customer_id",
        "trait",
        "stack(2, 'first', first_name, last_name, 'last', last_name, first_name) AS (side, equal_name, other_name)",
    )
    pairs = find_similar_pairs(
        stacked_names,
        "customer_id",
        ["trait", "side", "equal_name"],
        "other_name",
        MAX_NAME_EDITS,
    )
    return pairs.toDF("customer_id_a", "customer_id_b", "name_distance")
