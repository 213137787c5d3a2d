"""Tests that evaluate the ML models against held-out data and simple baselines."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmill.functions.codes import PRODUCT_LINES
from starmill.models.forecast import category_sales_forecast, forecast_sales
from starmill.models.product_lines import product_line_imputation, suggest_lines
from starmill.models.recommendations import recommend
from starmill.models.repeat_purchase import (
    repeat_purchase_scores,
    score_repeat_purchases,
)
from starmill.models.segments import MEASURES, customer_segments, segment_customers
from starmill.periods import BACKTEST_CUTOFF
from starmill.plans.gold import dim_products
from starmill.plans.inputs import open_silver, open_star
from starmill.schemas import CUSTOMERS, PRODUCTS, SALES
from tests.helpers import run_sql_definition, rows, table


@pytest.fixture(params=["medium_source", "awkward_source"])
def source(request):
    return request.getfixturevalue(request.param)


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def fit_k_means(points, seed):
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), 1)]
    while len(centroids) < 4:
        sq_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=sq_distances / sq_distances.sum())],
            ]
        )
    for _ in range(200):
        labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([points[labels == label].mean(0) for label in set(labels)])
    return labels


def compute_roc_auc(labels, scores):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


@pytest.mark.parametrize(
    "spends", [[5], [5, 900], [0, 1_000_000, 1_000_001, 1_000_002]]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, spends):
    customers_df = table(
        spark,
        [(1, 1, spend) for spend in spends] * 30,
        ", ".join(f"{name} int" for name in MEASURES),
    )
    assert set(
        rows(segment_customers(customers_df).select("segment", "total_sales"))
    ) == set(enumerate(spends, start=1))


def test_repeat_purchase_scores_outperform_recency_and_base_rate(spark, medium_source):
    scores_pdf = repeat_purchase_scores(spark, medium_source).toPandas()
    labels = scores_pdf.bought_again
    assert compute_roc_auc(labels, scores_pdf.score) > compute_roc_auc(
        labels, scores_pdf.last_order_date
    )
    assert ((scores_pdf.score - labels) ** 2).mean() < labels.var(ddof=0)


def test_repeat_purchase_scores_fall_back_to_recency_without_training_data(spark):
    sales_df = table(
        spark,
        [(1, date(2024, 6, 1)), (2, date(2024, 2, 1))],
        "sls_cust_id bigint, sls_order_dt date",
    )
    scores = dict(
        score_repeat_purchases(sales_df, BACKTEST_CUTOFF)
        .select("customer_id", "score")
        .collect()
    )
    assert 1 > scores[1] > scores[2] > 0


def compute_monthly_sales(source):
    mart = run_sql_definition("sales_mart", source).filter(
        "category IS NOT NULL AND order_date IS NOT NULL"
    )
    totals = mart.aggregate(
        "category, date_trunc('month', order_date)::DATE, sum(ifnull(sales_amount, 0))"
    )
    return Counter(
        {(category, month): sales for category, month, sales in totals.fetchall()}
    )


def test_forecast_uses_oldest_months_of_long_history(spark):
    def run_forecast(first_month_sales):
        months = [
            date(year, month, 1) for year in range(2019, 2025) for month in range(1, 13)
        ]
        records = [
            ("Tents", month, 100 if index else first_month_sales)
            for index, month in enumerate(months)
        ]
        sales_df = table(
            spark, records, "category string, order_date date, sales_amount int"
        )
        return forecast_sales(sales_df, BACKTEST_CUTOFF, 1).first().forecast_sales

    assert run_forecast(100) == 100 > run_forecast(900)


def test_forecast_handles_seasonal_new_and_discontinued_categories(spark):
    records = [
        *(
            ("seasonal", date(year, 8, 5), 100 * (year - 2020))
            for year in (2021, 2022, 2023)
        ),
        ("seasonal", date(2021, 1, 1), None),
        ("new", date(2024, 5, 1), 60),
        ("gone", date(1900, 1, 1), 500),
    ]
    sales_df = table(
        spark, records, "category string, order_date date, sales_amount int"
    )
    forecasts = (
        forecast_sales(sales_df, BACKTEST_CUTOFF, 2)
        .orderBy("category", "forecast_month")
        .collect()
    )
    assert [row.forecast_sales for row in forecasts] == [0, 0, 30, 30, 0, 400]


def test_product_line_is_predicted_for_every_product_without_label_leakage(
    spark, awkward_source
):
    products_df = open_star(spark, awkward_source).products
    predictions_df = suggest_lines(products_df).select("product_key", "predicted_line")
    assert predictions_df.count() == products_df.count()
    assert {row.predicted_line for row in predictions_df.collect()} <= set(
        PRODUCT_LINES
    )

    modified_label = F.when(F.col("product_key") % 5 == 0, "Roads").otherwise(
        F.col("product_line")
    )
    assert rows(
        suggest_lines(products_df.withColumn("product_line", modified_label))[
            predictions_df.columns
        ]
    ) == rows(predictions_df)


@pytest.mark.parametrize("lines", [["Roads"], ["Mountain", "Touring"]])
def test_product_line_model_trains_on_few_classes_after_load_in_same_session(
    spark, small_source, lines
):
    products_df = dim_products(spark, small_source).where(
        F.col("product_line").isin("n/a", *lines)
    )
    assert {row.predicted_line for row in suggest_lines(products_df).collect()} == set(
        lines
    )


def test_recommendations_outperform_popularity_baseline(spark, medium_source):
    silver = open_silver(spark, medium_source)
    is_before_cutoff = F.col("sls_order_dt") < BACKTEST_CUTOFF
    train_pairs, holdout_pairs = (
        set(
            rows(
                silver[SALES]
                .where(condition)
                .select("sls_cust_id", "sls_prd_key")
                .dropna()
            )
        )
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    recommended = recommend(
        silver[CUSTOMERS], silver[PRODUCTS], silver[SALES].where(is_before_cutoff), 10
    )
    recommended = set(rows(recommended.select("customer_id", "product_number")))

    best_sellers = [
        product
        for product, _ in Counter(
            product for _, product in sorted(train_pairs)
        ).most_common()
    ]
    baseline = {
        pair
        for customer in {customer for customer, _ in recommended}
        for pair in [
            (customer, product)
            for product in best_sellers
            if (customer, product) not in train_pairs
        ][:10]
    }
    assert not recommended & train_pairs
    assert len(recommended & holdout_pairs) > len(baseline & holdout_pairs)


def test_recommendations_match_brute_force_scoring(either_spark, small_source):
    silver = open_silver(either_spark, small_source)
    prior_weight = 8.0
    limit = 3
    current_products_df = silver[PRODUCTS].where(
        "prd_end_dt IS NULL AND prd_key IS NOT NULL"
    )
    categories = dict(
        current_products_df.orderBy("prd_start_dt", F.desc("cat_id"))
        .select("prd_key", "cat_id")
        .collect()
    )
    purchased = defaultdict(set)
    product_weights = Counter(categories.keys())
    category_weights = Counter()
    for customer, product in rows(
        silver[SALES].select("sls_cust_id", "sls_prd_key").dropna()
    ):
        if product in categories:
            purchased[customer].add(product)
            product_weights[product] += 1
    for product, category in categories.items():
        category_weights[category] += product_weights[product]

    def compute_top_scores(customer):
        purchase_counts = Counter(
            categories[product] for product in purchased[customer]
        )
        prior = prior_weight / product_weights.total()
        affinities = {
            category: prior + purchase_counts[category] / total
            for category, total in category_weights.items()
        }
        raw_scores = (
            affinities[categories[product]] * product_weights[product]
            for product in categories.keys() - purchased[customer]
        )
        return [
            score / (len(purchased[customer]) + prior_weight)
            for score in sorted(raw_scores, reverse=True)[:limit]
        ]

    scores = defaultdict(list)
    recommendations_df = recommend(
        silver[CUSTOMERS], silver[PRODUCTS], silver[SALES], limit, prior_weight
    )
    for row in recommendations_df.orderBy("recommendation_rank").collect():
        assert row.product_number in categories.keys() - purchased[row.customer_id]
        scores[row.customer_id].append(row.score)
    for (customer,) in silver[CUSTOMERS].select("cst_id").collect():
        assert scores[customer] == pytest.approx(compute_top_scores(customer))
