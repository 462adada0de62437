"""Entry points that run each report on a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.gold import build_star, customer_rows
from cupel.plans.queries import sales_lines, silver_layer
from cupel.reports import customers, estimates, products, sales
from cupel.sources.extracts import TODAY
from cupel.sources.warehouse import Warehouse


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-level KPIs from the star schema: sales, units, orders, customers and products."""
    return sales.business_kpis(
        build_star(silver_layer(spark, data_dir), numbered=False), TODAY
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, orders and new customers, with year-to-date totals and year-over-year growth."""
    return sales.monthly_sales_trend(sales_lines(spark, data_dir), TODAY)


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping times and late shipments by country and month."""
    return sales.shipping_performance(
        sales_lines(spark, data_dir),
        customer_rows(silver_layer(spark, data_dir)),
        TODAY,
    )


def open_line_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped order lines, with its value and overdue count."""
    return sales.open_line_backlog(sales_lines(spark, data_dir), TODAY)


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase metrics for every customer in the dimension."""
    return customers.customer_report(build_star(silver_layer(spark, data_dir)), TODAY)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(sales_lines(spark, data_dir), TODAY)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention for cohorts defined by first-purchase month."""
    return customers.compute_cohort_retention(sales_lines(spark, data_dir), TODAY)


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days between purchases per customer, flagging those inactive for longer than any previous gap."""
    return customers.repeat_purchase_gaps(sales_lines(spark, data_dir), TODAY)


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and buyers for every combination of country, gender and marital status, with subtotals."""
    return customers.sales_by_demographics(
        build_star(silver_layer(spark, data_dir), numbered=False)
    )


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-spending customers per country and year."""
    dim_customers = customer_rows(silver_layer(spark, data_dir))
    return customers.get_top_customers_by_country(
        sales_lines(spark, data_dir), dim_customers, TODAY
    )


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, buyers and margin for every current product."""
    return products.product_report(build_star(silver_layer(spark, data_dir)), TODAY)


def sales_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's margin using the product cost effective on its order date."""
    return products.sales_margin_as_of(silver_layer(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the product hierarchy, with each node's share of its parent."""
    return products.category_rollup(
        build_star(silver_layer(spark, data_dir), numbered=False)
    )


def product_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly sales with the prior year, its own average and all other products."""
    return products.product_year_over_year(sales_lines(spark, data_dir), TODAY)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of sales."""
    return products.product_abc(sales_lines(spark, data_dir))


def product_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per product with trailing and running totals."""
    return products.product_daily_trend(sales_lines(spark, data_dir), TODAY)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least three orders, with confidence and lift, for cross-selling."""
    return products.basket_pairs(sales_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two or more products found in at least ten orders."""
    return products.frequent_product_sets(sales_lines(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly buyer sketches and estimate monthly, trailing-year and cumulative distinct buyers."""
    warehouse = Warehouse.temporary(spark)
    warehouse.full_refresh(
        estimates.BUYER_SKETCHES,
        estimates.build_buyer_sketches(sales_lines(spark, data_dir), TODAY),
    )
    return estimates.estimate_active_customers(warehouse.read(estimates.BUYER_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per month, to monitor the feed for data drift."""
    return estimates.estimate_amount_quantiles(sales_lines(spark, data_dir), TODAY)
