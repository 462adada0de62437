"""Integrity checks for the gold star schema, and suggested fixes for unmatched order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null, total
from cupel.operators.relational import union_all
from cupel.plans.gold import Star


def check_gold_integrity(star: Star) -> DataFrame:
    """Return surrogate key and referential integrity metrics for each dimension of a stored star schema.

    ``repeated_keys``, ``key_gaps`` and ``dangling_facts`` must be 0; otherwise the tables are corrupt
    or come from different runs. ``unmatched_facts`` counts facts with a null key because their customer
    or product is missing from the sources. ``unused_keys`` counts dimension keys with no sales.
    """
    reports = []
    for name, dimension, key in (
        ("dim_customers", star.customers, "customer_key"),
        ("dim_products", star.products, "product_key"),
    ):
        key_occurrences = union_all(
            [
                dimension.selectExpr(key, "1 AS defined"),
                star.sales.selectExpr(key, "1 AS used"),
            ]
        )
        has_key = F.isnotnull(key)
        dim_count = F.col("defined")
        fact_count = F.col("used")
        reports.append(
            key_occurrences.groupBy(key)
            .agg(total("defined").alias("defined"), total("used").alias("used"))
            .select(
                F.lit(name).alias("dimension_name"),
                total(dim_count).alias("dimension_rows"),
                F.count_if(dim_count > 1).alias("repeated_keys"),
                (
                    zero_if_null(F.max(F.when(dim_count > 0, F.col(key))))
                    - F.count_if(dim_count > 0)
                ).alias("key_gaps"),
                total(F.when(has_key & (dim_count == 0), fact_count)).alias(
                    "dangling_facts"
                ),
                total(F.when(~has_key, fact_count)).alias("unmatched_facts"),
                F.count_if(fact_count == 0).alias("unused_keys"),
            )
        )
    return union_all(reports)


def suggest_product_number_repairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Suggest fixes for unmatched product numbers that differ from a known one only in case or padding.

    Join keys must match exactly, so these lines have no product in the fact table until the source
    is fixed. The result includes the affected sales. If several known product numbers match, the
    lexicographically smallest is suggested.
    """

    def normalize_key(name: str) -> Column:
        return F.upper(F.trim(name)).alias("plain")

    known_products = products.select(
        F.col("prd_key").alias("product_number")
    ).distinct()
    suggestions = known_products.groupBy(normalize_key("product_number")).agg(
        F.min("product_number").alias("suggested_number")
    )
    return (
        lines.groupBy("product_number")
        .agg(
            F.count("*").alias("line_count"),
            total("sales_amount").alias("sales_amount"),
        )
        .join(known_products, "product_number", "left_anti")
        .select("*", normalize_key("product_number"))
        .join(suggestions, "plain")
        .select("product_number", "suggested_number", "line_count", "sales_amount")
    )
