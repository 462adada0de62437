"""Product performance reports."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null, total
from cupel.operators.aggregates import aggregate_with_distinct_counts
from cupel.operators.fanout import DuplicateKeys
from cupel.operators.itemsets import Baskets
from cupel.operators.joins import inner_join_lookups
from cupel.operators.ordering import add_running_totals
from cupel.operators.relational import select_and_rename
from cupel.operators.skew import skew_join
from cupel.operators.versions import as_of_join
from cupel.plans.gold import Star, filter_by_order_date
from cupel.schemas import PRODUCTS, SALES, Layer
from cupel.session import run_concurrently
from cupel.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative sales share of all higher-ranked products.
ABC_LIMITS = {"A": Fraction(80, 100), "B": Fraction(95, 100)}


def product_report(star: Star, today: date) -> DataFrame:
    """Return orders, buyers, sales and margin at current cost for each current product, including unsold ones."""
    facts = star.facts(
        "product_key",
        "customer_key",
        "order_number",
        "order_date",
        "quantity",
        "sales_amount",
    )
    has_margin_inputs = F.isnotnull("sales_amount") & F.isnotnull("quantity")
    product_sales = aggregate_with_distinct_counts(
        filter_by_order_date(facts, today),
        "product_key",
        {"order_count": "order_number", "customer_count": "customer_key"},
        {
            "total_quantity": (F.sum, F.col("quantity")),
            "total_sales": (F.sum, F.col("sales_amount")),
            "costed_quantity": (F.sum, F.when(has_margin_inputs, F.col("quantity"))),
            "costed_sales": (F.sum, F.when(has_margin_inputs, F.col("sales_amount"))),
            "last_order_date": (F.max, F.col("order_date")),
        },
    )
    return star.products.join(product_sales, "product_key", "left").select(
        "product_key",
        "product_number",
        "category",
        *(
            zero_if_null(name).alias(name)
            for name in (
                "order_count",
                "customer_count",
                "total_quantity",
                "total_sales",
            )
        ),
        zero_if_null(F.expr("costed_sales - costed_quantity * cost")).alias(
            "total_margin"
        ),
        F.try_divide(zero_if_null("total_sales"), "total_quantity").alias(
            "average_unit_price"
        ),
        "last_order_date",
    )


def sales_margin_as_of(silver: Layer) -> DataFrame:
    """Compute each order line's margin using the product cost effective on its order date, not the current cost."""
    lines = silver[SALES].select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    versions = select_and_rename(
        silver[PRODUCTS],
        {
            "prd_key": "sls_prd_key",
            "prd_id": "prd_id",
            "prd_start_dt": "version_start",
            "prd_cost": "unit_cost",
        },
    )
    tie_breakers = [F.desc_nulls_last("prd_id"), F.desc("unit_cost")]
    lines_with_cost = as_of_join(
        lines, versions, "sls_prd_key", "sls_order_dt", "version_start", tie_breakers
    )
    return lines_with_cost.withColumn(
        "margin", F.expr("sls_sales - CAST(sls_quantity AS bigint) * unit_cost")
    )


def category_rollup(star: Star) -> DataFrame:
    """Roll up sales by category, subcategory and product line, with each node's share of its parent."""
    levels = ["category", "subcategory", "product_line"]
    measures = {
        "line_count": F.count("*"),
        "total_quantity": F.sum("quantity"),
        "total_sales": F.sum("sales_amount"),
    }
    depth = len(levels) - F.bit_count(F.grouping_id())
    parent_keys = [
        F.when(F.col("depth") > position, F.col(level))
        for position, level in enumerate(levels, start=1)
    ]
    parent_sales = F.sum("total_sales").over(Window.partitionBy("depth", *parent_keys))

    customer_key, product_key = star.links
    duplicates = DuplicateKeys.of(star.customers, customer_key)
    by_product = duplicates.marked(star.sales).groupBy(product_key, duplicates.marker)
    totals = materialize(
        by_product.agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        skew_join(
            duplicates.multiplied(totals, measures),
            star.products.select(product_key, *levels),
            product_key,
            "left",
        )
        .groupBy(*levels)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .rollup(*levels)
        .agg(depth.alias("depth"), *(total(name).alias(name) for name in measures))
        .select("depth", *levels, *measures)
        .withColumn(
            "parent_share",
            F.when(F.col("depth") > 0, F.try_divide("total_sales", parent_sales)),
        )
    )


def product_year_over_year(lines: DataFrame, today: date) -> DataFrame:
    """Compare each product's yearly sales with its prior year and its average, and rank products within each year."""
    yearly_sales = materialize(
        filter_by_order_date(lines, today)
        .filter("product_number IS NOT NULL")
        .groupBy("product_number", F.year("order_date").alias("order_year"))
        .agg(total("sales_amount").alias("total_sales"))
    )
    product_window = Window.partitionBy("product_number")
    previous_sales = F.max("total_sales").over(
        product_window.orderBy("order_year").rangeBetween(-1, -1)
    )
    yoy_sales = yearly_sales.withColumns(
        {
            "previous_sales": previous_sales,
            "sales_change": F.col("total_sales") - previous_sales,
            "average_sales": F.avg("total_sales").over(product_window),
        }
    )
    ranks = _rank_yearly_totals(yearly_sales)
    return skew_join(
        yoy_sales,
        ranks,
        ["order_year", "total_sales"],
        left_keys=yearly_sales,
        right_may_be_hot=False,
    )


def _rank_yearly_totals(yearly_sales: DataFrame) -> DataFrame:
    """Rank the distinct sales totals within each year. Avoids a window, which would sort a whole year in one task."""
    totals = yearly_sales.groupBy("order_year", "total_sales").count()
    # A final row per year subtracts that year's product count, resetting the running total to 0 for the next year.
    reset_rows = yearly_sales.groupBy("order_year").agg(
        F.lit(None).alias("total_sales"), (-F.count("*")).alias("count")
    )
    order_by = ["order_year", F.desc_nulls_last("total_sales")]
    ranked = add_running_totals(
        totals.union(reset_rows), order_by, {"upto": F.col("count")}
    )
    return ranked.select(
        "order_year", "total_sales", F.expr("upto - count + 1").alias("year_rank")
    )


def product_abc(lines: DataFrame) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by the cumulative share of higher-ranked products."""
    product_sales = materialize(
        lines.filter("product_number IS NOT NULL")
        .groupBy("product_number")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .filter("total_sales > 0")
    )
    grand_total = product_sales.agg(total("total_sales")).first()[0]
    order_by = [F.desc("total_sales"), "product_number"]
    ranked = add_running_totals(
        product_sales,
        order_by,
        {"sales_rank": F.lit(1), "cumulative_sales": F.col("total_sales")},
    )
    preceding_sales = F.col("cumulative_sales") - F.col("total_sales")
    class_exprs = (
        F.when(preceding_sales < math.ceil(grand_total * share), name)
        for name, share in ABC_LIMITS.items()
    )
    return ranked.select(
        "product_number",
        "total_sales",
        "sales_rank",
        F.try_divide("cumulative_sales", F.lit(grand_total)).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def product_daily_trend(lines: DataFrame, today: date) -> DataFrame:
    """Return daily sales per product with trailing 7-day and 28-day totals and a running total.

    The windows run over daily aggregates, so each product's partition has at most one row per day.
    """
    product_window = Window.partitionBy("product_number").orderBy("day_number")
    offsets = {
        "sales_7d": -6,
        "sales_28d": -27,
        "running_sales": Window.unboundedPreceding,
    }
    return (
        filter_by_order_date(lines, today)
        .filter("product_number IS NOT NULL")
        .groupBy("product_number", "order_date")
        .agg(
            total("quantity").alias("total_quantity"),
            total("sales_amount").alias("total_sales"),
        )
        .withColumn("day_number", F.unix_date("order_date"))
        .withColumns(
            {
                name: F.sum("total_sales").over(product_window.rangeBetween(start, 0))
                for name, start in offsets.items()
            }
        )
        .drop("day_number")
    )


def basket_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with lift and confidence in both directions."""
    baskets = Baskets.of(
        lines, "order_number", "product_number", min_support=min_orders
    )
    pairs, item_supports = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            baskets.frequent_pairs(min_orders).toDF(
                "product_a", "product_b", "pair_orders"
            )
        ),
        lambda: materialize(
            baskets.item_supports().filter(F.col("support") >= min_orders)
        ),
    )
    support_lookups = [
        (item_supports.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
        for side in "ab"
    ]
    pair_orders, orders_a, orders_b = (
        F.col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return inner_join_lookups(pairs, support_lookups).withColumns(
        {
            "confidence_a": pair_orders / orders_a,
            "confidence_b": pair_orders / orders_b,
            "lift": pair_orders * baskets.count / (orders_a * orders_b),
        }
    )


def frequent_product_sets(lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Return all itemsets of two or more products found in at least ``min_orders`` orders, as bundle candidates."""
    itemsets = Baskets.of(
        lines, "order_number", "product_number", min_support=min_orders
    ).frequent_sets(min_orders)
    return itemsets.select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("support").alias("order_count"),
        "is_maximal",
    )
