"""Reconciliation reports across layers, source systems and deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null, total
from cupel.functions.text import is_one_of
from cupel.operators.relational import drop_null_keys, find_duplicate_keys, union_all
from cupel.operators.skew import skew_join
from cupel.plans.gold import SALES_RENAMES, Star
from cupel.plans.silver import (
    SALES_DATE_COLUMNS,
    CleaningSpec,
    build_cleaning_spec,
    clean_sales,
)
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES, Layer
from cupel.sources.archive import (
    list_delivery_dates,
    is_header_or_empty,
    filter_known_feeds,
    parse_mixed_lines,
)
from cupel.sources.scratch import materialize

# Cleaning reformats these product columns in every row without correcting any values.
_RESHAPED_COLUMNS = ("cat_id", "prd_key", "prd_start_dt")
_RECONCILIATION_METRICS = (
    "bronze_rows",
    "bronze_amount",
    "silver_amount",
    "gold_rows",
    "gold_amount",
    "no_customer_rows",
    "no_product_rows",
)


def reconcile_layers(
    raw_sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales row counts and amounts for each layer, plus unmatched fact row counts, by order year.

    A single scan aggregates raw and cleaned lines by (year, customer) and by (year, product). Each
    grouping set also includes the other dimension's duplicate keys, so the fact table's join fan-out
    can be applied to the aggregates.
    """
    lines = clean_sales(raw_sales.withColumn("raw_amount", F.col("sls_sales"))).result(
        "raw_amount"
    )
    lines = lines.withColumnsRenamed(SALES_RENAMES).withColumn(
        "order_year", F.year("order_date")
    )
    customer_fanout, product_fanout = Star(customers, products, lines).repeats()
    grouping_sets = [
        ["order_year", "customer_id", product_fanout.marker],
        ["order_year", "product_number", customer_fanout.marker],
    ]
    aggregates = materialize(
        product_fanout.marked(customer_fanout.marked(lines))
        .groupingSets(grouping_sets, *grouping_sets[0], *grouping_sets[1][1:])
        .agg(
            (F.grouping("customer_id") == 0).alias("is_per_customer"),
            F.count("*").alias("rows"),
            F.sum("raw_amount").alias("raw_amount"),
            F.sum("sales_amount").alias("amount"),
        )
    )
    customer_totals = aggregates.filter("is_per_customer")
    product_totals = aggregates.filter("NOT is_per_customer")
    known_products = products.select("product_number", F.lit(True).alias("is_known"))
    gold_product_totals = customer_fanout.multiplied(product_totals, ["rows", "amount"])
    fact_totals = skew_join(
        gold_product_totals, known_products, "product_number", "left"
    )
    gold_customer_totals = product_fanout.multiplied(customer_totals, ["rows"])
    unmatched_customers = skew_join(
        gold_customer_totals,
        customers.select("customer_id"),
        "customer_id",
        "left_anti",
    )
    metrics = union_all(
        df.selectExpr("order_year", *metric_exprs)
        for df, *metric_exprs in (
            (
                product_totals,
                "rows bronze_rows",
                "raw_amount bronze_amount",
                "amount silver_amount",
            ),
            (
                fact_totals,
                "rows gold_rows",
                "amount gold_amount",
                "if(is_known, 0, rows) no_product_rows",
            ),
            (unmatched_customers, "rows no_customer_rows"),
        )
    )
    return metrics.groupBy("order_year").agg(
        *(total(name).alias(name) for name in _RECONCILIATION_METRICS)
    )


def measure_cleaning_impact(bronze: Layer, as_of: datetime) -> DataFrame:
    """Count the values that cleaning filled, nulled, changed or left unchanged in each cleaned column."""
    feeds = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS)
    return union_all(
        _count_column_changes(build_cleaning_spec(feed, bronze[feed], as_of))
        for feed in feeds
    )


def _count_column_changes(spec: CleaningSpec) -> DataFrame:
    def count_changes(name: str) -> Column:
        before, after = F.col(name), F.col(f"new_{name}")
        # Converting an integer to a date changes only the type, so it does not count as a change.
        is_changed = (
            F.lit(False)
            if name in SALES_DATE_COLUMNS
            else before.cast(spec.feed.cleaned_types[name]) != after
        )
        return F.struct(
            F.lit(spec.feed.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
            F.count_if(before.isNotNull() & after.isNull()).alias("nulled"),
            F.count_if(is_changed).alias("changed"),
        )

    columns = [name for name in spec.changes if name not in _RESHAPED_COLUMNS]
    return (
        spec.rows.withColumns({f"new_{name}": spec.changes[name] for name in columns})
        .agg(
            F.array(*map(count_changes, columns)).alias("tallies"),
            F.count("*").alias("row_count"),
        )
        .select(F.inline("tallies"), "row_count")
        .withColumn("unchanged", F.expr("row_count - filled - nulled - changed"))
        .drop("row_count")
    )


def measure_fact_fanout(
    customers: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return duplicate natural keys in each dimension, with the extra fact rows and amounts from join fan-out."""
    reports = []
    for label, dimension, key in (
        ("customer", customers, "customer_id"),
        ("product", products, "product_number"),
    ):
        sales_by_key = lines.groupBy(key).agg(
            F.count("*").alias("line_count"), F.sum("sales_amount").alias("amount")
        )
        extra_matches = F.col("duplicate_count") - 1
        reports.append(
            find_duplicate_keys(dimension, [key], skip_null=True)
            .join(sales_by_key, key, "left")
            .select(
                F.lit(label).alias("dimension_name"),
                F.col(key).cast("string").alias("natural_key"),
                F.col("duplicate_count").alias("dimension_rows"),
                zero_if_null("line_count").alias("line_count"),
                (zero_if_null("line_count") * extra_matches).alias("extra_rows"),
                (zero_if_null("amount") * extra_matches).alias("extra_amount"),
            )
        )
    return union_all(reports)


def find_gender_conflicts(silver: Layer) -> DataFrame:
    """Return customers whose CRM gender conflicts with an ERP record. CRM takes precedence in the dimension."""
    erp_gender_counts = (
        drop_null_keys(silver[DEMOGRAPHICS], ["cid"])
        .groupBy(F.col("cid").alias("cst_key"))
        .agg(
            *(
                F.count_if(is_one_of(F.col("gen"), [label])).alias(label)
                for label in ("Male", "Female")
            )
        )
    )
    customers = silver[CUSTOMERS].filter(F.col("cst_gndr").isin("Male", "Female"))
    is_male = F.col("cst_gndr") == "Male"
    return (
        skew_join(customers, erp_gender_counts, "cst_key", right_may_be_hot=False)
        .select(
            "cst_id",
            "cst_key",
            F.col("cst_gndr").alias("crm_gender"),
            F.when(is_male, F.col("Female"))
            .otherwise(F.col("Male"))
            .alias("conflicting_records"),
            F.when(is_male, F.col("Male"))
            .otherwise(F.col("Female"))
            .alias("agreeing_records"),
        )
        .filter("conflicting_records > 0")
    )


def diff_latest_deliveries(archive: DataFrame) -> DataFrame:
    """Return inserts, updates and deletes between the two latest deliveries, keyed by feed and first field.

    Lines are compared as multisets of their exact text, and malformed lines are treated as absent.
    Identical lines are aggregated first, so each distinct line is validated only once.
    """
    delivery_dates = list_delivery_dates(archive)[-2:]
    is_latest = F.col("delivery_date").isin(delivery_dates[-1:])
    line_counts = (
        filter_known_feeds(archive)
        .filter(F.col("delivery_date").isin(delivery_dates) & ~is_header_or_empty())
        .groupBy("feed", "line_text")
        .agg(F.count_if(~is_latest).alias("old"), F.count_if(is_latest).alias("new"))
    )
    change_type = (
        F.when(F.col("old_lines") == 0, "insert")
        .when(F.col("new_lines") == 0, "delete")
        .otherwise("update")
    )
    return (
        parse_mixed_lines(line_counts)
        .filter("reason IS NULL")
        .groupBy("feed", F.substring_index("line_text", ",", 1).alias("record_key"))
        .agg(
            F.sum("old").alias("old_lines"),
            F.sum("new").alias("new_lines"),
            F.bool_or(F.col("old") != F.col("new")).alias("differs"),
        )
        .filter("differs")
        .select(
            "feed",
            "record_key",
            change_type.alias("change_type"),
            "old_lines",
            "new_lines",
        )
    )
