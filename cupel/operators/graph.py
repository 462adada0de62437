"""Connected components by iterative graph contraction.

The algorithm is LocalContraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
Local Contractions", 2018). The number of iterations grows with the logarithm of the largest component's
size, not with its diameter, and fully contracted components drop out immediately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.skew import skew_join
from cupel.sources.scratch import materialize, materialize_with_count


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Connect nodes that share a non-null value, linking each to the smallest node instead of building all pairs."""
    node_values = materialize(df.select(node_col, value_col).dropna().distinct())
    hubs = (
        node_values.groupBy(value_col)
        .agg(F.min(node_col).alias("hub"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return skew_join(
        node_values, hubs.drop("holders"), value_col, right_may_be_hot=False
    ).select(node_col, "hub")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the smallest node in it) and the component ``size``.

    ``edges`` must have two non-null ``bigint`` columns. Edge direction, duplicates and self-loops are ignored.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges.toDF("a", "b")))
    contractions = []
    while edge_count:
        representatives = materialize(
            _find_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges, edge_count = materialize_with_count(
            _normalize_edges(_relabel_nodes(edges, representatives, "a", "b"))
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "leader")
    for representatives in reversed(contractions):
        labels = materialize(_relabel_nodes(representatives, labels, "leader"))
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, "leader", right_may_be_hot=False).drop(
        "leader"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative: the node with the smallest seeded hash within two hops."""
    neighbours = edges.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )

    def min_by_hash(candidate_col: str) -> Column:
        return F.min_by(candidate_col, F.xxhash64(F.lit(seed), candidate_col)).alias(
            "leader"
        )

    one_hop_df = neighbours.groupBy("neighbour").agg(min_by_hash("node"))
    return (
        skew_join(neighbours, one_hop_df, "neighbour", right_may_be_hot=False)
        .groupBy("node")
        .agg(min_by_hash("leader"))
    )


def _relabel_nodes(
    df: DataFrame, representatives: DataFrame, *columns: str
) -> DataFrame:
    """Replace each node in ``columns`` with its representative, if it has one."""
    relabelled_df = df
    for name in columns:
        lookup_df = representatives.toDF(name, "_leader")
        joined_df = skew_join(
            relabelled_df, lookup_df, name, "left", left_keys=df, right_may_be_hot=False
        )
        relabelled_df = joined_df.withColumn(name, F.coalesce("_leader", name)).drop(
            "_leader"
        )
    return relabelled_df
