"""Entry points that run the models on a directory of extracts, using its final months for backtesting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cupel.learning import churn, forecast, product_lines, recommendations, segments
from cupel.plans.gold import dim_products
from cupel.plans.queries import sales_lines, silver_layer
from cupel.reports.customers import compute_rfm_metrics
from cupel.schemas import PRODUCTS
from cupel.sources.extracts import TODAY

YESTERDAY = TODAY - timedelta(days=1)
LAST_HALF_YEAR = date(YESTERDAY.year, 7, 1)
LAST_QUARTER = date(YESTERDAY.year, 10, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchasing customer's RFM metrics and one of five segments clustered from them."""
    return segments.segment_customers(
        compute_rfm_metrics(sales_lines(spark, data_dir), TODAY)
    )


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing customer's churn probability and actual outcome for the last half year."""
    return churn.predict_churn(sales_lines(spark, data_dir), LAST_HALF_YEAR, YESTERDAY)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on purchases before the last half year."""
    return recommendations.recommend_products(
        sales_lines(spark, data_dir), LAST_HALF_YEAR - timedelta(days=1)
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily order line counts per product line for the last quarter."""
    demand = forecast.aggregate_daily_demand(
        sales_lines(spark, data_dir), silver_layer(spark, data_dir)[PRODUCTS], YESTERDAY
    )
    return forecast.forecast_sales(demand, LAST_QUARTER, YESTERDAY)


def product_line_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product line for every current product, training on products with a known line."""
    return product_lines.infer_product_lines(
        dim_products(silver_layer(spark, data_dir))
    )
