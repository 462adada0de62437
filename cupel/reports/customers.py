"""Customer behaviour reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.measures import total
from cupel.operators.aggregates import (
    cube_with_distinct_counts,
    aggregate_with_distinct_counts,
)
from cupel.operators.ordering import add_running_totals
from cupel.operators.versions import top_n_per_group
from cupel.plans.gold import Star, filter_by_order_date
from cupel.sources.scratch import materialize

_MAX_RFM_SCORE = 5


def customer_report(star: Star, as_of_date: date) -> DataFrame:
    """Return age, order and product counts, spend and recency per customer dimension row, including non-buyers."""
    facts = star.facts(
        "customer_key",
        "product_key",
        "order_number",
        "order_date",
        "quantity",
        "sales_amount",
    )
    purchase_metrics = aggregate_with_distinct_counts(
        filter_by_order_date(facts, as_of_date),
        "customer_key",
        {"order_count": "order_number", "product_count": "product_key"},
        {
            "total_quantity": (F.sum, F.col("quantity")),
            "total_sales": (F.sum, F.col("sales_amount")),
            "first_order_date": (F.min, F.col("order_date")),
            "last_order_date": (F.max, F.col("order_date")),
        },
    )
    return (
        star.customers.select(
            "customer_key",
            "customer_id",
            "country",
            _age(F.col("birthdate"), as_of_date).alias("age"),
        )
        .join(purchase_metrics, "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "total_quantity", "total_sales"])
        .withColumn("recency_days", F.datediff(F.lit(as_of_date), "last_order_date"))
        .withColumn("average_order_value", F.try_divide("total_sales", "order_count"))
    )


def _age(birthdate: Column, as_of_date: date) -> Column:
    is_before_birthday = (
        F.month(birthdate) * 100 + F.day(birthdate)
        > as_of_date.month * 100 + as_of_date.day
    )
    return as_of_date.year - F.year(birthdate) - is_before_birthday.cast("int")


def compute_rfm_metrics(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Return ``recency_days``, ``order_count`` and ``total_sales`` for each buyer."""
    return (
        filter_by_order_date(lines, as_of_date)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of_date), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_number").alias("order_count"),
            total("sales_amount").alias("total_sales"),
        )
    )


def customer_rfm(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value, using exact percentile ranks.

    Only the distinct values of each metric are ranked, which gives the lower threshold of each score.
    Customers are then compared against those thresholds (at most fifteen), so they are never sorted.
    """
    rfm_metrics = materialize(compute_rfm_metrics(lines, as_of_date))
    metric_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("total_sales"),
    }
    metric_values = rfm_metrics.select(
        F.posexplode(F.array(*metric_exprs.values())).alias("measure", "merit")
    )
    cumulative_counts = add_running_totals(
        metric_values.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        {"upto": F.col("count")},
    )
    # Each metric counts every buyer once, so the modulo removes earlier metrics from the running total.
    buyer_count = max(rfm_metrics.count(), 1)
    score = F.expr(
        f"1 + {_MAX_RFM_SCORE} * ((upto - count) % {buyer_count}) div {buyer_count}"
    ).alias("score")
    thresholds = (
        cumulative_counts.groupBy("measure", score)
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def score_metric(metric_index: int, metric: Column) -> Column:
        candidate_scores = (
            F.when(metric >= row.least, row.score)
            for row in thresholds
            if row.measure == metric_index
        )
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    scores = {
        name: score_metric(metric_index, metric)
        for metric_index, (name, metric) in enumerate(metric_exprs.items())
    }
    return rfm_metrics.withColumns(scores)


def compute_cohort_retention(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Return monthly active customers, retention and sales for each cohort, defined by first purchase month."""
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_by_order_date(lines, as_of_date)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("sales_amount").alias("sales_amount"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count("*").alias("active_customers"),
            total("sales_amount").alias("total_sales"),
        )
        .select(
            "cohort_month",
            F.months_between("order_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
            "active_customers",
            cohort_size.alias("cohort_size"),
            (F.col("active_customers") / cohort_size).alias("retention"),
            "total_sales",
        )
    )


def repeat_purchase_gaps(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize the number of days between purchase dates for each repeat buyer.

    A buyer is ``overdue`` if the time since their last purchase exceeds their longest gap. Lines are
    first deduplicated by customer and date, so each window partition has at most one row per day.
    """
    customer_window = Window.partitionBy("customer_id")
    is_median_row = F.abs(2 * F.col("position") - F.col("gaps") - 1) <= 1
    return (
        filter_by_order_date(lines, as_of_date)
        .select("customer_id", "order_date")
        .dropna()
        .distinct()
        .withColumn(
            "gap",
            F.datediff(
                "order_date",
                F.lag("order_date").over(customer_window.orderBy("order_date")),
            ),
        )
        .filter("gap IS NOT NULL")
        .withColumns(
            {
                "position": F.row_number().over(customer_window.orderBy("gap")),
                "gaps": F.count("*").over(customer_window),
            }
        )
        .groupBy("customer_id")
        .agg(
            (F.count("*") + 1).alias("purchase_days"),
            F.avg("gap").alias("mean_gap"),
            F.avg(F.when(is_median_row, F.col("gap"))).alias("median_gap"),
            F.max("gap").alias("max_gap"),
            (F.datediff(F.lit(as_of_date), F.max("order_date")) > F.max("gap")).alias(
                "overdue"
            ),
        )
    )


def sales_by_demographics(star: Star) -> DataFrame:
    """Return line, customer and order counts and sales by country, gender and marital status, with all subtotals."""
    attributes = ["country", "gender", "marital_status"]
    cube = cube_with_distinct_counts(
        star.facts(*attributes, "customer_id", "order_number", "sales_amount"),
        attributes,
        distinct={"customer_count": "customer_id", "order_count": "order_number"},
        sums={"line_count": F.lit(1), "total_sales": F.col("sales_amount")},
    )
    return cube.select(
        "rolled_up",
        *attributes,
        "line_count",
        "customer_count",
        "order_count",
        "total_sales",
    )


def get_customer_countries(customers: DataFrame) -> DataFrame:
    """Return the distinct (customer ID, country) pairs in the dimension, including null countries."""
    return materialize(customers.select("customer_id", "country").distinct())


def get_top_customers_by_country(
    lines: DataFrame, customers: DataFrame, as_of_date: date, limit: int = 10
) -> DataFrame:
    """Return the top known customers by sales for each country and year, with their share of that group's sales."""
    customer_sales = materialize(
        filter_by_order_date(lines, as_of_date)
        .groupBy("customer_id", F.year("order_date").alias("order_year"))
        .agg(total("sales_amount").alias("total_sales"))
        .join(get_customer_countries(customers), "customer_id")
        # Wrap the join key in a struct so that the join is null-safe on country.
        .select(
            F.struct("country", "order_year").alias("market"),
            "customer_id",
            "total_sales",
        )
    )
    top_customers = top_n_per_group(
        customer_sales,
        ["market"],
        [F.desc("total_sales"), "customer_id"],
        limit,
        "sales_rank",
    )
    market_totals = customer_sales.groupBy("market").agg(
        F.sum("total_sales").alias("market_sales")
    )
    sales_share = F.try_divide("total_sales", "market_sales").alias("sales_share")
    return top_customers.join(market_totals, "market").select(
        "market.*", "sales_rank", "customer_id", "total_sales", sales_share
    )
