"""Customer churn prediction using logistic regression on order date history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.learning.linear import linear_predictor
from cupel.operators.relational import union_all
from cupel.plans.gold import filter_by_order_date
from cupel.sources.scratch import materialize

_LOOKBACK_DAYS = (90, 180, 365)


def predict_churn(order_lines: DataFrame, cutoff: date, end_date: date) -> DataFrame:
    """Return the churn probability and actual outcome for each customer who ordered before ``cutoff``.

    Churn means placing no order from ``cutoff`` through ``end_date``. Training uses only order lines
    before the cutoff, from two historical snapshots: one a year earlier, to match the season, and
    the most recent one whose labels are fully observed.
    """
    horizon = end_date - cutoff + timedelta(days=1)
    order_dates = materialize(
        filter_by_order_date(order_lines, end_date)
        .select("customer_id", "order_date")
        .dropna()
        .distinct()
    )
    history = order_dates.filter(F.col("order_date") < cutoff)
    training_cutoffs = {cutoff - horizon, cutoff - max(horizon, timedelta(days=365))}
    probability = _fit(
        materialize(
            union_all(
                _build_feature_snapshot(history, day, horizon)
                for day in sorted(training_cutoffs)
            )
        )
    )
    return _build_feature_snapshot(order_dates, cutoff, horizon).select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def _build_feature_snapshot(
    order_dates: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build each existing customer's ``features`` as of ``cutoff`` and ``churned`` label over ``horizon``."""
    age_days = F.when(
        F.col("order_date") < cutoff, F.datediff(F.lit(cutoff), "order_date")
    )
    recency = F.min(age_days)
    tenure = F.max(age_days)
    frequency = F.count(age_days)
    # Expected visits since the last order at the customer's rate while active, smoothed toward one per year.
    missed_visits = recency * frequency / (tenure - recency + 365)
    measures = [
        recency,
        tenure,
        frequency,
        missed_visits,
        *(F.count_if(age_days <= lookback) for lookback in _LOOKBACK_DAYS),
    ]
    return (
        order_dates.filter(F.col("order_date") < cutoff + horizon)
        .groupBy("customer_id")
        .agg(
            F.array(recency / 365, *map(F.log1p, measures)).alias("features"),
            (F.max("order_date") < cutoff).alias("churned"),
            frequency.alias("visits"),
        )
        .filter("visits > 0")
    )


def _fit(training_df: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over ``features``."""
    row_count, churned_count = training_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if churned_count in (0, row_count):
        return F.lit((churned_count + 1) / (row_count + 2))
    labelled = training_df.select(
        array_to_vector(F.col("features")), F.col("churned").cast("double")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5).fit(
        labelled.toDF("features", "label")
    )
    return 1 / (
        1
        + F.exp(
            -linear_predictor(model.intercept, model.coefficients, F.col("features"))
        )
    )
