"""Daily demand forecasting using Poisson regression on product line, weekday, month and trend."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import total
from cupel.learning.linear import linear_predictor
from cupel.operators.relational import union_all
from cupel.operators.skew import skew_join
from cupel.operators.versions import current_versions
from cupel.plans.gold import filter_by_order_date
from cupel.sources.scratch import materialize

# Sample weights decay with age, so an old outlier date and the empty years after it do not bias the fit.
_HALF_LIFE_DAYS = 120
# The trend feature saturates on this time scale, which keeps it bounded for any date.
_TREND_DAYS = 3 * 365


def aggregate_daily_demand(
    order_lines: DataFrame, products: DataFrame, end_date: date
) -> DataFrame:
    """Count order ``lines`` per product line and day.

    An order line counts toward every product line among its product's current versions.
    """
    current_products = (
        current_versions(products, "prd_end_dt")
        .select("prd_key", "prd_line")
        .distinct()
    )
    sales = filter_by_order_date(order_lines, end_date).select(
        "product_number", "order_date"
    )
    return (
        skew_join(
            sales,
            materialize(current_products.toDF("product_number", "product_line")),
            "product_number",
        )
        .groupBy("product_line", F.col("order_date").alias("day"))
        .agg(F.count("*").alias("lines"))
    )


def forecast_sales(demand: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return forecast and actual daily demand per product line for a date range, training on all earlier days."""
    demand = materialize(demand)
    history = demand.filter(F.col("day") < start_date)
    product_lines, first_sale_date = history.agg(
        F.sort_array(F.collect_set("product_line")), F.min("day")
    ).first()
    history_start = first_sale_date or start_date

    all_dates = F.explode(F.sequence(F.lit(history_start), F.lit(end_date)))
    date_spine = history.select("product_line").distinct().withColumn("day", all_dates)
    observed = demand.filter(
        F.col("product_line").isin(product_lines)
        & F.col("day").between(history_start, end_date)
    )
    daily_demand = (
        union_all([observed, date_spine])
        .groupBy("product_line", "day")
        .agg(total("lines").alias("lines"))
    )
    demand_with_age = materialize(
        daily_demand.withColumn("age", F.datediff(F.lit(start_date), "day"))
    )
    daily_demand = demand_with_age.withColumn(
        "features", _build_features(product_lines)
    )

    forecast = (
        _fit(daily_demand.filter(F.col("day") < start_date))
        if product_lines
        else F.lit(0.0)
    )
    return daily_demand.filter(F.col("day") >= start_date).select(
        "product_line",
        F.col("day").alias("forecast_date"),
        F.col("lines").alias("actual_lines"),
        forecast.alias("forecast_lines"),
    )


def _build_features(product_lines: Sequence[str]) -> Column:
    features = [F.col("product_line") == name for name in product_lines]
    features += [F.weekday("day") == weekday for weekday in range(7)]
    features += [F.month("day") == month for month in range(1, 13)]
    features.append(F.tanh(F.col("age") / _TREND_DAYS))
    return F.array(*(feature.cast("double") for feature in features))


def _fit(daily_demand: DataFrame) -> Column:
    """Fit the model and return the expected order line count as an expression over ``features``."""
    training_df = daily_demand.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("lines").alias("label"),
        F.pow(0.5, F.col("age") / _HALF_LIFE_DAYS).alias("weight"),
    )
    model = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-4, tol=1e-4
    ).fit(training_df)
    return F.exp(
        linear_predictor(model.intercept, model.coefficients, F.col("features"))
    )
