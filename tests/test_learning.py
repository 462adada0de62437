"""Models beat their baselines on held-out data, without data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cupel.learning import queries
from cupel.learning.product_lines import infer_product_lines
from cupel.learning.recommendations import recommend_products
from cupel.plans.queries import dim_products
from tests.support import (
    to_multiset,
    create_dataframe,
    read_table,
    run_reference_sql,
    write_extracts,
)

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)
NEW_YEAR = date(2025, 1, 1)


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def test_segments_have_low_within_cluster_variance(spark, large):
    customers = queries.customer_segments(spark, large).toPandas()
    log_rfm = np.log1p(
        customers[["recency_days", "order_count", "total_sales"]].clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_segments_cover_rfm_customers_and_are_independent_of_partitioning(
    spark, extracts, settings
):
    segments = queries.customer_segments(spark, extracts)
    assert to_multiset(segments.drop("segment")) == to_multiset(
        row[:4] for row in run_reference_sql(extracts, "customer_rfm")
    )
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert to_multiset(queries.customer_segments(spark, extracts)) == to_multiset(
        segments
    )


def test_churn_model_has_high_auc_and_is_calibrated(spark, large):
    customers = queries.customer_churn(spark, large).toPandas()
    churned = customers.churned.sum()
    retained = (~customers.churned).sum()
    auc = (
        customers.churn_probability.rank()[customers.churned].sum()
        - churned * (churned + 1) / 2
    ) / (churned * retained)
    assert auc >= 0.8
    assert customers.churn_probability.mean() == pytest.approx(
        customers.churned.mean(), abs=0.1
    )


def test_churn_is_predicted_for_every_customer_with_orders_before_cutoff(
    spark, extracts
):
    purchases = [
        row
        for row in run_reference_sql(extracts, "dated_lines", "customer_id, order_date")
        if row[0] is not None
    ]
    active_before = {
        customer for customer, order_date in purchases if order_date < JULY
    }
    active_after = {
        customer for customer, order_date in purchases if JULY <= order_date < NEW_YEAR
    }
    result = queries.customer_churn(spark, extracts).where(
        F.col("churn_probability").between(0, 1)
    )
    assert to_multiset(result.drop("churn_probability")) == to_multiset(
        (customer, customer not in active_after) for customer in active_before
    )


def split_purchases_at_cutoff(data_dir: str) -> tuple[dict, dict]:
    """Return the products each customer bought before the cutoff and from the cutoff to year end."""
    before, after = defaultdict(set), defaultdict(set)
    for customer, product, order_date in run_reference_sql(
        data_dir, "dated_lines", "customer_id, product_number, order_date"
    ):
        if customer is not None and product is not None and order_date < NEW_YEAR:
            (before if order_date < JULY else after)[customer].add(product)
    return before, after


def test_recommendations_beat_popularity_baseline(spark, large):
    purchased, holdout = split_purchases_at_cutoff(large)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not holdout[customer].isdisjoint(
            islice((product for product in best_sellers if product not in products), 10)
        )
        for customer, products in purchased.items()
    )
    recommendations = (
        queries.product_recommendations(spark, large)
        .select("customer_id", "product_number")
        .collect()
    )
    assert (
        len(
            {
                customer
                for customer, product in recommendations
                if product in holdout[customer]
            }
        )
        >= 1.1 * baseline_hits
    )


def test_recommends_ten_unpurchased_products_or_all_remaining(
    spark, extracts, tmp_path
):
    lines = read_table(extracts, "crm_sales_details")
    all_but_three_products = sorted(
        set().union(*split_purchases_at_cutoff(extracts)[0].values())
    )[3:]
    lines += [
        ("SO0", product, 77, 20240101, 0, 0, 1, 1, 1)
        for product in all_but_three_products
    ]
    data_dir = write_extracts(tmp_path, crm_sales_details=lines)
    purchased, _ = split_purchases_at_cutoff(data_dir)
    catalog = set().union(*purchased.values())
    recommendations = defaultdict(list)
    for customer, *recommendation in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        recommendations[customer].append(recommendation)
    assert (
        set(recommendations) <= set(purchased)
        and min(len(catalog - products) for products in purchased.values()) < 10
    )
    for customer, products in purchased.items():
        ranks, recommended, scores = (
            [recommendation[field] for recommendation in recommendations[customer]]
            for field in range(3)
        )
        assert ranks == list(range(1, min(10, len(catalog - products)) + 1))
        assert (
            len(set(recommended)) == len(recommended)
            and set(recommended) <= catalog - products
        )
        assert scores == sorted(scores, reverse=True)


def test_forecast_beats_trailing_year_mean_baseline(spark, large):
    current_products = pd.DataFrame(
        set(run_reference_sql(large, "current_versions", "prd_key, prd_line")),
        columns=["product", "line"],
    )
    sales = pd.DataFrame(
        run_reference_sql(large, "dated_lines", "product_number, order_date"),
        columns=["product", "day"],
    )
    demand = sales.dropna().merge(current_products)
    yearly_mean = (
        demand[
            (demand.day >= date(2023, 10, 2)) & (demand.day < OCTOBER)
        ].line.value_counts()
        / 365
    )
    daily_counts = Counter(zip(demand.line, demand.day))

    result = queries.sales_forecast(spark, large).toPandas()
    assert len(result) == 92 * len(yearly_mean)
    assert list(result.actual_lines) == [
        daily_counts[key] for key in zip(result.product_line, result.forecast_date)
    ]
    baseline_error = (
        (result.actual_lines - result.product_line.map(yearly_mean)).abs().sum()
    )
    assert (
        result.actual_lines - result.forecast_lines
    ).abs().sum() <= 0.85 * baseline_error


@pytest.mark.parametrize(
    ("query", "cutoff", "truth"),
    [
        (queries.customer_churn, 20240701, "churned"),
        (queries.product_recommendations, 20240701, ""),
        (queries.sales_forecast, 20241001, "actual_lines"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, extracts, tmp_path, query, cutoff, truth
):
    training_lines = [
        line
        for line in reversed(read_table(extracts, "crm_sales_details"))
        if (line[3] or 0) < cutoff
    ]
    training_dir = write_extracts(
        tmp_path,
        crm_sales_details=training_lines,
        crm_prd_info=read_table(extracts, "crm_prd_info"),
    )
    assert to_multiset(query(spark, training_dir).drop(truth)) == to_multiset(
        query(spark, extracts).drop(truth)
    )


def test_forecast_uses_full_sales_history(spark, extracts, tmp_path):
    lines = read_table(extracts, "crm_sales_details")
    with_duplicates = lines + [
        line for line in lines if 20210101 <= (line[3] or 0) <= 20211231
    ]
    data_dir = write_extracts(
        tmp_path,
        crm_sales_details=with_duplicates,
        crm_prd_info=read_table(extracts, "crm_prd_info"),
    )
    before, after = (
        queries.sales_forecast(spark, source) for source in (extracts, data_dir)
    )
    assert to_multiset(before.drop("forecast_lines")) == to_multiset(
        after.drop("forecast_lines")
    ) and not to_multiset(before) & to_multiset(after)


def test_recommendations_stay_within_customer_product_family(spark):
    """Each customer buys eight of the twelve products in one family; a catch-all account buys every product."""
    rng = random.Random(3)
    families = [[f"P{family}-{i}" for i in range(12)] for family in range(5)]
    rows = [
        (customer, product)
        for customer in range(300)
        for product in rng.sample(families[customer % 5], 8)
    ]
    rows += [(-1, product) for product in [*sum(families, []), *map(str, range(1_500))]]
    lines = create_dataframe(
        spark, "customer_id bigint, product_number string", rows
    ).withColumn("order_date", F.lit(JULY))
    recommendations = recommend_products(lines, JULY, count=4).collect()
    assert len(recommendations) == 1_200 and all(
        row.product_number in families[row.customer_id % 5] for row in recommendations
    )


def test_product_line_inference_does_not_use_test_labels(spark, data_root):
    products = dim_products(spark, str(data_root / "sf0.01"))
    result = infer_product_lines(products)
    test_rows = result.where("row_role = 'test'").collect()
    assert (
        len(test_rows) >= 100
        and np.mean([row.product_line == row.predicted_line for row in test_rows])
        >= 0.6
    )
    assert {row.predicted_line for row in result.collect()} == {
        "Mountain",
        "Road",
        "Other Sales",
        "Touring",
    }

    relabelled = products.withColumn(
        "product_line", F.expr("if(product_key % 5 = 0, 'Road', product_line)")
    )
    assert to_multiset(
        infer_product_lines(relabelled).select("product_key", "predicted_line")
    ) == to_multiset(result.select("product_key", "predicted_line"))


@pytest.mark.parametrize(
    "days", [[], [19000101], [20240930], [20230101, 20230101, 20240301]], ids=str
)
def test_models_handle_empty_or_sparse_history(spark, tmp_path, days):
    data_dir = write_extracts(
        tmp_path,
        crm_sales_details=[
            ("SO1", "P1", i % 2, order_date, 0, 0, 1, 1, 1)
            for i, order_date in enumerate(days)
        ],
        crm_prd_info=[(1, "AB-CD-P1", None, None, None, None, None)],
    )
    assert queries.customer_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 4"
    ).count() == min(len(days), 2)
    assert all(
        0 <= row.churn_probability <= 1
        for row in queries.customer_churn(spark, data_dir).collect()
    )
    forecast = queries.sales_forecast(spark, data_dir).where(
        "forecast_lines BETWEEN 0 AND 2"
    )
    assert forecast.count() == (92 if days else 0)
    assert (
        queries.product_line_inference(spark, data_dir).first().predicted_line
        == "Mountain"
    )
