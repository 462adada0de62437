"""Approximate monthly metrics computed from mergeable sketches to avoid shuffling order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import total
from cupel.operators.aggregates import sketch_merge_salt
from cupel.plans.gold import filter_by_order_date
from cupel.schemas import Table

BUYER_SKETCHES = Table(
    "gold_store.buyer_sketches",
    {"order_month": "date", "line_count": "bigint", "buyers": "binary"},
)

# The theta sketch retains the 2^14 smallest hashes (at most 128 KiB). It is exact up to that many buyers,
# with a 0.8% standard error beyond. Unlike HyperLogLog, its estimate does not depend on merge order.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size returns observed amounts with a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_buyer_sketches(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Return one row per month with its line count and a theta sketch of its distinct ``buyers``."""
    return (
        filter_by_order_date(lines, as_of_date)
        .filter("customer_id IS NOT NULL")
        .groupBy(
            F.trunc("order_date", "month").alias("order_month"), sketch_merge_salt()
        )
        .agg(
            F.count("*").alias("lines"),
            F.theta_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
        .groupBy("order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.theta_union_agg("buyers", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct buyers using only the monthly sketches."""
    last_month = sketches.agg(F.max("order_month")).scalar()
    reporting_months = F.sequence(
        "order_month", "last_month", F.expr("INTERVAL 1 MONTH")
    )
    month_offset = F.col("age")

    def estimate_buyers(condition: Column) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(F.when(condition, F.col("buyers")), _HLL_LG_CONFIG_K)
        )

    return (
        sketches.withColumn("last_month", last_month)
        .select(
            F.posexplode(reporting_months).alias("age", "order_month"),
            "line_count",
            "buyers",
        )
        .groupBy("order_month")
        .agg(
            total(F.when(month_offset == 0, F.col("line_count"))).alias("line_count"),
            estimate_buyers(month_offset == 0).alias("month_customers"),
            estimate_buyers(month_offset < 12).alias("year_customers"),
            estimate_buyers(month_offset >= 0).alias("total_customers"),
        )
        .filter("line_count > 0")
    )


def estimate_amount_quantiles(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Return the exact count, min and max and the approximate median, p90 and p99 of line amounts per month."""
    monthly_sketches = (
        filter_by_order_date(lines, as_of_date)
        .filter("sales_amount IS NOT NULL")
        .groupBy(
            F.trunc("order_date", "month").alias("order_month"), sketch_merge_salt()
        )
        .agg(
            F.min("sales_amount").alias("least"),
            F.max("sales_amount").alias("greatest"),
            F.kll_sketch_agg_bigint("sales_amount", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("order_month")
        .agg(
            F.min("least").alias("min_amount"),
            F.max("greatest").alias("max_amount"),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    return monthly_sketches.select(
        "order_month",
        F.kll_sketch_get_n_bigint("sketch").alias("line_count"),
        "min_amount",
        *(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).alias(name)
            for name, quantile in _QUANTILES.items()
        ),
        "max_amount",
    )
