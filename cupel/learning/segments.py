"""Customer segmentation using k-means on recency, frequency and monetary value (RFM).

MLlib samples initial centroids per partition, so its clusters depend on the input partitioning.
This implementation selects them by hash instead. Each Lloyd iteration is a single aggregation over
all customers that updates every run (one per initialization) at once.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.versions import top_n_per_group
from cupel.sources.scratch import materialize, materialize_with_count

MEASURES = ("recency_days", "order_count", "total_sales")
# A single initialization may waste a cluster on an outlier such as a catch-all account.
_NUM_INITIALIZATIONS = 3
# Converged when no centroid of the best run moves by more than this many standard deviations.
_TOLERANCE = 0.02
_MAX_ITERATIONS = 100
# Digits beyond this precision are floating-point noise that depends on summation order.
_ROUND_DIGITS = 7

Centroids = list[Sequence[float]]


def segment_customers(customers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based ``segment`` by clustering customers on their log-transformed, standardized RFM measures."""
    customers, customer_count = materialize_with_count(customers)
    if not customer_count:
        return customers.withColumn("segment", F.lit(0))
    features_df = materialize(
        customers.withColumn("point", _standardize_features(customers))
    )
    points = features_df.select(
        "point",
        F.explode(F.sequence(F.lit(0), F.lit(_NUM_INITIALIZATIONS - 1))).alias("start"),
    )

    runs = _init_centroids(points, num_segments)
    for _ in range(_MAX_ITERATIONS):
        previous_runs, (runs, costs) = runs, _lloyd_step(points, runs)
        best_run = costs.index(min(costs))
        if max(map(math.dist, previous_runs[best_run], runs[best_run])) <= _TOLERANCE:
            break
    nearest = _nearest_centroid(f"runs[{best_run}]", len(runs[0]))
    return _attach_centroids(features_df, runs).select(
        *customers.columns, nearest["segment"].alias("segment")
    )


def _standardize_features(customers: DataFrame) -> Column:
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]
    stats = customers.agg(
        *(
            F.array(F.round(F.avg(feature), 9), F.round(F.stddev_pop(feature), 9))
            for feature in log_features
        )
    ).first()
    return F.array(
        *(
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(log_features, stats)
        )
    )


def _init_centroids(points: DataFrame, num_segments: int) -> list[Centroids]:
    """Select the distinct points with the smallest hashes as each run's initial centroids."""
    sampled = top_n_per_group(
        points.distinct(),
        ["start"],
        [F.xxhash64("start", "point")],
        num_segments,
        "rank",
    ).collect()
    return [
        sorted(row.point for row in sampled if row.start == run)
        for run in range(_NUM_INITIALIZATIONS)
    ]


def _lloyd_step(
    points: DataFrame, runs: list[Centroids]
) -> tuple[list[Centroids], list[float]]:
    """Return centroids updated to their cluster means, and each run's sum of squared distances before the update."""
    mean = F.array(
        *(
            F.round(F.avg(F.col("point")[axis]), _ROUND_DIGITS)
            for axis in range(len(MEASURES))
        )
    )
    cost = F.round(F.avg("nearest.distance"), _ROUND_DIGITS) * F.count("*")
    assigned = _attach_centroids(points, runs).withColumn(
        "nearest", _nearest_centroid("runs[start]", len(runs[0]))
    )
    updated_runs = [list(centroids) for centroids in runs]
    costs = [0.0] * len(runs)
    for run, segment, centroid, cluster_cost in sorted(
        assigned.groupBy("start", "nearest.segment").agg(mean, cost).collect()
    ):
        updated_runs[run][segment] = centroid
        costs[run] += cluster_cost
    return updated_runs, costs


def _attach_centroids(points: DataFrame, runs: list[Centroids]) -> DataFrame:
    """Add all centroids as one array column. Its values are not inlined, so iterations reuse the generated code."""
    return points.withColumn(
        "runs", F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
    )


def _nearest_centroid(centroids_sql: str, num_segments: int) -> Column:
    """Return the squared ``distance`` from ``point`` to its nearest centroid, and that centroid's ``segment``."""

    def build_distance_sql(segment: int) -> str:
        squared_diffs = (
            f"pow(point[{axis}] - {centroids_sql}[{segment}][{axis}], 2)"
            for axis in range(len(MEASURES))
        )
        return f"struct({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"

    return F.expr(
        f"array_min(array({', '.join(map(build_distance_sql, range(num_segments)))}))"
    )
