"""Business KPI, sales trend and fulfilment reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cupel.functions.measures import total
from cupel.operators.aggregates import fill_calendar
from cupel.operators.fanout import DuplicateKeys
from cupel.operators.ordering import add_running_totals
from cupel.operators.relational import union_all
from cupel.operators.skew import skew_join
from cupel.plans.gold import Star, filter_by_order_date
from cupel.plans.silver import MIN_SALE_DATE
from cupel.reports.customers import get_customer_countries
from cupel.sources.scratch import materialize

_KPIS = (
    "total_sales",
    "total_quantity",
    "average_price",
    "order_count",
    "customer_count",
    "buying_customers",
    "product_count",
    "sold_products",
    "first_order_date",
    "last_order_date",
)


def business_kpis(star: Star, today: date) -> DataFrame:
    """Return a single row of KPIs: sales, units, orders, customers and products.

    Grouping sets aggregate the order lines by order, customer and product in one scan, with the
    measures kept on the product rows. Only the aggregated rows are joined to the dimensions.
    """
    customer_key, product_key = star.links
    duplicates = DuplicateKeys.of(star.customers, customer_key)
    valid_order_date = F.when(
        F.col("order_date").between(MIN_SALE_DATE, today), F.col("order_date")
    )
    sums = {
        "total_sales": F.sum("sales_amount"),
        "total_quantity": F.sum("quantity"),
        "price_sum": F.sum(F.col("price").cast("double")),
        "price_count": F.count("price"),
    }
    measures = {
        **sums,
        "first_order_date": F.min(valid_order_date),
        "last_order_date": F.max(valid_order_date),
    }
    grouping_sets = [["order_number"], [customer_key], [product_key, duplicates.marker]]
    order_observation = Observation()
    aggregated = materialize(
        duplicates.marked(star.sales)
        .groupingSets(
            grouping_sets, "order_number", customer_key, product_key, duplicates.marker
        )
        .agg(
            *(
                F.when(F.grouping(product_key) == 0, measure).alias(name)
                for name, measure in measures.items()
            )
        )
        .observe(order_observation, F.count("order_number").alias("count"))
        .filter("order_number IS NULL")
    )
    product_sales = skew_join(
        duplicates.multiplied(aggregated, sums),
        star.products.select(product_key),
        product_key,
        "left",
    )
    partial_kpis = [
        product_sales.agg(
            total("total_sales").alias("total_sales"),
            total("total_quantity").alias("total_quantity"),
            F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias(
                "average_price"
            ),
            F.lit(order_observation.get["count"]).cast("bigint").alias("order_count"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        ),
        _count_dimension_coverage(
            star.customers, "customer_id", aggregated, customer_key
        ).toDF("customer_count", "buying_customers"),
        _count_dimension_coverage(
            star.products, "product_number", aggregated, product_key
        ).toDF("product_count", "sold_products"),
    ]
    return union_all(partial_kpis).agg(*(F.max(name).alias(name) for name in _KPIS))


def _count_dimension_coverage(
    dimension: DataFrame, natural_key: str, sales: DataFrame, join_key: str
) -> DataFrame:
    """Count a dimension's distinct natural keys, and how many of them are referenced by sales."""
    flagged = dimension.join(
        sales.select(join_key, F.lit(True).alias("is_sold")).distinct(),
        join_key,
        "left",
    )
    distinct_keys = (
        flagged.filter(F.isnotnull(natural_key))
        .groupBy(natural_key)
        .agg(F.max("is_sold").alias("is_sold"))
    )
    return distinct_keys.agg(F.count("*"), F.count("is_sold"))


def monthly_sales_trend(lines: DataFrame, today: date) -> DataFrame:
    """Return monthly orders, buyers, new buyers and sales, with year-to-date sales and the year-over-year ratio."""
    lines_with_month = filter_by_order_date(lines, today).withColumn(
        "order_month", F.trunc("order_date", "month")
    )
    monthly_orders = lines_with_month.groupBy("order_month").agg(
        F.count_distinct("order_number").alias("order_count")
    )
    monthly_totals = (
        lines_with_month.groupBy("customer_id", "order_month")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("sales_amount").alias("sales_amount"),
        )
        .withColumn(
            "first_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("order_month")
        .agg(
            F.count("customer_id").alias("customer_count"),
            F.count_if(
                F.expr("customer_id IS NOT NULL AND order_month = first_month")
            ).alias("new_customers"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("sales_amount").alias("total_sales"),
        )
    )
    ytd_window = Window.partitionBy(F.year("order_month")).orderBy("order_month")
    yoy_window = Window.partitionBy(F.month("order_month")).orderBy("order_month")
    return fill_calendar(
        union_all([monthly_orders, monthly_totals]), "order_month", "MONTH"
    ).withColumns(
        {
            "year_to_date_sales": F.sum("total_sales").over(ytd_window),
            "yearly_ratio": F.try_divide(
                "total_sales", F.lag("total_sales").over(yoy_window)
            ),
        }
    )


def shipping_performance(
    lines: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Return late line counts and the mean and exact 90th percentile of days to ship, by country and order month."""
    shipped_lines = filter_by_order_date(lines, today).filter(
        F.col("shipping_date").between(F.col("order_date"), today)
        & F.isnotnull("due_date")
    )
    lead_times = shipped_lines.select(
        "customer_id",
        F.trunc("order_date", "month").alias("order_month"),
        F.datediff("shipping_date", "order_date").alias("days"),
        (F.col("shipping_date") > F.col("due_date")).alias("is_late"),
    )
    window = Window.partitionBy("country", "order_month")
    reaches_p90 = (
        F.sum("lines").over(window.orderBy("days")) * 10
        >= F.sum("lines").over(window) * 9
    )
    return (
        skew_join(
            lead_times,
            get_customer_countries(customers),
            "customer_id",
            "left",
            left_keys=lines,
        )
        .groupBy("country", "order_month", "days")
        .agg(F.count("*").alias("lines"), F.count_if("is_late").alias("late"))
        .withColumn("reaches_p90", reaches_p90)
        .groupBy("country", "order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("late").alias("late_lines"),
            (F.sum("late") / F.sum("lines")).alias("late_share"),
            (F.sum(F.col("days") * F.col("lines")) / F.sum("lines")).alias("mean_days"),
            F.min(F.when(F.col("reaches_p90"), F.col("days"))).alias("p90_days"),
        )
    )


def open_line_backlog(lines: DataFrame, today: date) -> DataFrame:
    """Return the daily count and value of unshipped order lines, and how many are overdue.

    To avoid exploding each line into one row per open day, a line emits deltas on at most three
    dates (ordered, overdue, shipped). The backlog is the running total of those deltas.
    """
    order_date = F.col("order_date")
    shipping_date = F.col("shipping_date")
    overdue_date = F.greatest(order_date, F.date_add("due_date", 1))
    becomes_overdue = F.isnotnull("due_date") & (
        shipping_date.isNull() | (overdue_date < shipping_date)
    )
    line_count = F.col("lines")
    amount = F.col("amount")
    zero = F.lit(0)
    measures = ("open_lines", "open_amount", "overdue_lines")

    def build_event(day: Column, *deltas: Column) -> Column:
        return F.struct(
            day.alias("backlog_date"),
            *(delta.alias(f"{name}_change") for name, delta in zip(measures, deltas)),
        )

    events = F.array(
        build_event(order_date, line_count, amount, zero),
        build_event(F.when(becomes_overdue, overdue_date), zero, zero, line_count),
        build_event(
            shipping_date, -line_count, -amount, F.when(becomes_overdue, -line_count)
        ),
    )
    intervals = lines.groupBy("order_date", "shipping_date", "due_date").agg(
        F.count("*").alias("lines"), F.sum("sales_amount").alias("amount")
    )
    daily_deltas = (
        filter_by_order_date(intervals, today)
        .filter(shipping_date.isNull() | (shipping_date >= order_date))
        .select(F.inline(events))
        .filter(F.col("backlog_date") <= today)
        .groupBy("backlog_date")
        .agg(*(F.sum(f"{name}_change").alias(f"{name}_change") for name in measures))
    )
    gap_filled = fill_calendar(daily_deltas, "backlog_date", "DAY", last=today)
    backlog = add_running_totals(
        gap_filled,
        ["backlog_date"],
        {name: F.col(f"{name}_change") for name in measures},
    )
    return backlog.select("backlog_date", *measures)
