"""Evaluate models on held-out orders placed on or after the training cutoff."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import query_duckdb, assert_same_rows, rows_of
from tests.support.shops import write_shop_tables
from tillroll import open_shop
from tillroll.functions.calendar import timestamp_ntz_literal
from tillroll.models.accuracy import model_accuracy, roc_area
from tillroll.models.cancellation import cancellation_risk, score_cancellation
from tillroll.models.delivery import (
    delivery_days_model,
    late_delivery_risk,
    score_delivery_days,
    score_late_delivery,
)
from tillroll.models.features import CUTOFF
from tillroll.models.forecast import state_sales_forecast
from tillroll.models.freight import freight_estimate, score_freight
from tillroll.models.recommendations import recommend_top_k, product_recommendations
from tillroll.models.segments import MEASURES, customer_segments
from tillroll.session import run_concurrently

ORDERS = """(SELECT order_id, max(purchased_at) AS bought, max(delivered_at) AS arrived, max(promised_at) AS promised,
    coalesce(bool_or(status = 'canceled'), false) AS canceled, (epoch_us(arrived) - epoch_us(bought)) / 86400e6 AS span
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)"""
PURCHASES = "shop_orders JOIN shop_items USING (order_id)"

# Model -> (scoring function, reference SQL for the non-prediction columns, upper bound on the prediction).
MODELS = {
    delivery_days_model: (
        score_delivery_days,
        f"SELECT order_id, span FROM {ORDERS}",
        math.inf,
    ),
    late_delivery_risk: (
        score_late_delivery,
        f"SELECT order_id, arrived > promised FROM {ORDERS}",
        1,
    ),
    cancellation_risk: (
        score_cancellation,
        f"SELECT order_id, canceled FROM {ORDERS}",
        1,
    ),
    freight_estimate: (
        score_freight,
        f"SELECT shop_items.* FROM shop_items JOIN {ORDERS} USING (order_id)",
        math.inf,
    ),
}


def train_all_models(spark, source, output=None):
    """Train all models concurrently and return the scored rows keyed by model."""
    results = run_concurrently(
        spark, [partial(model, spark, source, output) for model in MODELS]
    )
    return dict(zip(MODELS, map(rows_of, results)))


def area_under_roc(df):
    labels, scores = (
        column for _, column in df.toPandas().dropna().iloc[:, 1:].items()
    )
    labels = labels.astype(bool)
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def relative_mae(df, baseline):
    actual, predicted = df.toPandas().iloc[:, -2:].dropna().astype(float).to_numpy().T
    return np.abs(actual - predicted).mean() / np.abs(actual - float(baseline)).mean()


def test_every_holdout_order_has_prediction_in_range(spark, awkward_shop):
    for model, scored_rows in train_all_models(spark, awkward_shop).items():
        _, query, upper_bound = MODELS[model]
        assert_same_rows(
            [row[:-1] for row in scored_rows],
            query_duckdb(awkward_shop, f"{query} WHERE bought >= '{CUTOFF}'"),
        )
        assert all(
            math.isfinite(row[-1]) and 0 <= row[-1] <= upper_bound
            for row in scored_rows
        ), model.__name__


@pytest.mark.parametrize("n_past", [0, 1])
def test_prediction_is_null_only_without_training_data(spark, tmp_path, n_past):
    training_orders = [
        (1, 1, "delivered", "2024-01-01", "2024-01-05", "2024-01-09")
    ] * n_past
    shop = write_shop_tables(
        tmp_path,
        orders=[*training_orders, (2, None, None, "2024-08-01")],
        items=[(1, 1, 1, "5", "4"), (2,)],
    )
    for model, [scored_row] in train_all_models(spark, shop).items():
        expected = 0 if MODELS[model][2] == 1 else 4
        assert scored_row[-1] == (
            pytest.approx(expected) if n_past else None
        ), model.__name__


def test_holdout_labels_do_not_leak_into_training_or_saved_model_scoring(
    spark, data_dir, tmp_path
):
    shop = open_shop(spark, data_dir / "sf0.001")
    holdout_ids_df = (
        shop.orders.filter(F.col("purchased_at") >= timestamp_ntz_literal(CUTOFF))
        .select("order_id")
        .dropna()
    )
    is_holdout = F.col("order_id").isin(
        [row.order_id for row in holdout_ids_df.collect()]
    )
    masked_shop = shop.replacing(
        shop_orders=shop.orders.withColumns(
            {
                name: F.when(~is_holdout, F.col(name))
                for name in ("status", "delivered_at")
            }
        ),
        shop_items=shop.items.withColumn(
            "freight", F.when(~is_holdout, F.col("freight"))
        ),
    )
    train_all_models(spark, shop, str(tmp_path))
    for model, masked_rows in train_all_models(spark, masked_shop).items():
        saved_model_rows = MODELS[model][0](spark, shop, str(tmp_path)).collect()
        assert_same_rows(
            [(row[0], row[-1]) for row in saved_model_rows],
            [(row[0], row[-1]) for row in masked_rows],
        )


def test_roc_area_counts_ties_as_half(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([True, False, False, None]),
            rng.choice([0.5, 0.5, rng.random(), None]),
        )
        for _ in range(200)
    ]
    risks = {
        outcome: [risk for o, risk in rows if o is outcome and risk is not None]
        for outcome in (True, False)
    }
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in risks[True] for neg in risks[False]
    ]
    scored_df = spark.createDataFrame(rows, "outcome boolean, risk double")
    expected = (
        "roc_area",
        len(risks[True]) + len(risks[False]),
        sum(pair_scores) / len(pair_scores),
    )
    assert_same_rows(roc_area(scored_df, "outcome", "risk"), [expected])
    assert rows_of(roc_area(scored_df.filter("false"), "outcome", "risk")) == [
        ("roc_area", 0, None)
    ]


def test_model_accuracy_evaluates_only_saved_models(spark, data_dir, tmp_path):
    shop, output = data_dir / "sf0.001", str(tmp_path)
    with pytest.raises(FileNotFoundError):
        model_accuracy(spark, shop, output)
    estimates = (
        freight_estimate(spark, shop, output).filter("freight IS NOT NULL").collect()
    )
    errors = [abs(float(row.freight) - row.estimated_freight) for row in estimates]
    expected = (
        "freight",
        "mean_absolute_error",
        len(errors),
        sum(errors) / len(errors),
    )
    assert_same_rows(model_accuracy(spark, shop, output), [expected])


def test_delivery_days_model_beats_median_baseline(spark, typical_shop):
    [(median,)] = query_duckdb(
        typical_shop,
        f"SELECT median(span) FROM {ORDERS} WHERE greatest(bought, arrived) < '{CUTOFF}'",
    )
    assert relative_mae(delivery_days_model(spark, typical_shop), median) <= 0.85


def test_freight_estimates_beat_median_baseline_and_match_for_identical_items(
    spark, typical_shop
):
    [(median,)] = query_duckdb(
        typical_shop,
        f"SELECT median(freight) FROM shop_items JOIN {ORDERS} USING (order_id) WHERE bought < '{CUTOFF}'",
    )
    estimates_df = freight_estimate(spark, typical_shop)
    assert relative_mae(estimates_df, median) <= 0.7
    distinct_rows = set(rows_of(estimates_df))
    assert len(distinct_rows) == len({row[:-1] for row in distinct_rows})


def test_late_delivery_risk_meets_min_auc(spark, typical_shop):
    assert area_under_roc(late_delivery_risk(spark, typical_shop)) >= 0.65


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.57), ("sf0.1", 0.67)])
def test_cancellation_risk_meets_min_auc(spark, data_dir, scale, least):
    assert area_under_roc(cancellation_risk(spark, data_dir / scale)) >= least


@pytest.mark.parametrize(("scale", "most"), [("sf0.01", 0.45), ("sf0.1", 0.18)])
def test_forecast_error(spark, data_dir, scale, most):
    assert relative_mae(state_sales_forecast(spark, data_dir / scale), 0) <= most


def test_forecast_covers_every_state_with_history(spark, any_shop):
    query = f"""
        WITH sold AS (SELECT state, price, purchased_at FROM {PURCHASES} JOIN shop_customers USING (customer_id))
        SELECT state, month, (SELECT coalesce(sum(price), 0) FROM sold
                              WHERE sold.state IS NOT DISTINCT FROM grid.state
                                AND strftime(purchased_at, '%Y-%m') = month)
        FROM (SELECT DISTINCT state, unnest(['2024-10', '2024-11', '2024-12']) AS month
              FROM sold WHERE purchased_at < '2024-10-01') grid"""
    forecast_rows = rows_of(state_sales_forecast(spark, any_shop))
    assert_same_rows([row[:-1] for row in forecast_rows], query_duckdb(any_shop, query))
    assert all(0 <= row[-1] < math.inf for row in forecast_rows)


def test_forecast_extrapolates_trend_and_ignores_holdout_sales(spark, tmp_path):
    orders = [(month, 1, "delivered", f"2024-{month:02d}-15") for month in range(5, 11)]
    items = [
        (month, 1, 1, str(month * 10 if month < 10 else 9_999))
        for month in range(5, 11)
    ]
    forecast_df = state_sales_forecast(
        spark,
        write_shop_tables(
            tmp_path, orders=orders, items=items, customers=[(1, "x", None)]
        ),
    )
    assert_same_rows(
        forecast_df,
        [
            (None, "2024-10", 9_999, 100.0),
            (None, "2024-11", 0, 110.0),
            (None, "2024-12", 0, 120.0),
        ],
    )


def test_segment_rfm_features_match_reference_sql(spark, any_shop):
    query = f"""
        SELECT customer_id, max(max(purchased_at::DATE)) OVER () - max(purchased_at::DATE), count(DISTINCT order_id),
               coalesce(sum(price), 0)
        FROM {PURCHASES}
        WHERE status = 'delivered' AND customer_id IS NOT NULL AND purchased_at IS NOT NULL GROUP BY 1"""
    segment_rows = rows_of(customer_segments(spark, any_shop))
    assert_same_rows([row[:-1] for row in segment_rows], query_duckdb(any_shop, query))
    assert {row[-1] for row in segment_rows} <= set(range(5))


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_spend(
    spark, typical_shop
):
    customers = customer_segments(spark, typical_shop).toPandas()
    features = pd.DataFrame(
        np.log1p(customers[list(MEASURES)].astype(float).clip(lower=0))
    )
    features = (features - features.mean()) / features.std(ddof=0)
    segments = features.groupby(customers.segment)
    assert segments.ngroups == 5 and segments.spend.mean().is_monotonic_increasing
    assert ((features - segments.transform("mean")) ** 2).sum().sum() <= 0.42 * (
        features**2
    ).sum().sum()


@pytest.mark.parametrize(
    "spends", [["5"], ["0.10"] * 3, ["5", "5", "9"], ["1", "2", "3", "3", "4"]]
)
def test_one_segment_per_distinct_feature_vector_when_fewer_than_k(
    spark, tmp_path, spends
):
    orders = [(i, i, "delivered", "2024-05-01") for i in range(len(spends))]
    shop = write_shop_tables(
        tmp_path,
        orders=orders,
        items=[(i, 1, 1, spend) for i, spend in enumerate(spends)],
    )
    segments = [row.segment for row in sorted(customer_segments(spark, shop).collect())]
    assert segments == [sorted(set(spends)).index(spend) for spend in spends]


def get_purchases_by_customer(shop, cutoff_operator):
    query = f"""SELECT customer_id, list(DISTINCT product_id) FROM {PURCHASES}
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at {cutoff_operator} '{CUTOFF}' GROUP BY 1"""
    return {customer: set(products) for customer, products in query_duckdb(shop, query)}


def get_recommendations(spark, shop):
    recommendations = defaultdict(list)
    for row in sorted(product_recommendations(spark, shop).collect()):
        recommendations[row.customer_id].append(row)
    return recommendations


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, any_shop):
    history = get_purchases_by_customer(any_shop, "<")
    recommendations = get_recommendations(spark, any_shop)
    catalogue = set().union(*history.values())
    assert set(recommendations) <= set(history)
    for customer, purchased in history.items():
        rows, candidates = recommendations[customer], catalogue - purchased
        assert [row.position for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    shop = str(data_dir / "sf0.1")
    history = get_purchases_by_customer(shop, "<")
    holdout = get_purchases_by_customer(shop, ">=")
    recommendations = get_recommendations(spark, shop)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in history.keys() & holdout.keys():
        purchased = history[customer]
        hits += any(
            row.product_id in holdout[customer] for row in recommendations[customer]
        )
        baseline_hits += bool(
            holdout[customer]
            & set(
                [p for p in best_sellers[: 10 + len(purchased)] if p not in purchased][
                    :10
                ]
            )
        )
    assert hits >= 1.2 * baseline_hits


def test_top_k_with_rule_pruning_matches_brute_force(spark):
    rng = random.Random(4)
    rules = [
        (antecedent, product, rng.randrange(1, 30) / 30)
        for antecedent in [None, *range(6)]
        for product in range(90)
    ]
    history = {
        customer: set(rng.sample(range(90), size)) | {0}
        for customer, size in enumerate([0, 1, 11, 12, 13, 40, 88, 90])
    }
    expected = []
    for customer, purchased in history.items():
        scores = {
            p: max(
                s
                for antecedent, product, s in rules
                if product == p and antecedent in {None, *purchased}
            )
            for p in set(range(90)) - purchased
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :3
        ]
        expected += [
            (customer, index + 1, product, scores[product])
            for index, product in enumerate(top_products)
        ]
    purchases_df = spark.createDataFrame(
        [(c, p) for c, purchased in history.items() for p in purchased],
        "customer_id int, product_id int",
    )
    assert_same_rows(
        recommend_top_k(
            purchases_df,
            spark.createDataFrame(rules, "cause int, product_id int, score double"),
            3,
        ),
        expected,
    )
