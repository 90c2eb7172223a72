"""Check sketches and samples against exact results, within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import query_duckdb, rows_of
from tillroll.maintenance.buyers import (
    ROLLUP_LEVELS,
    approx_distinct_buyers,
    compute_buyer_totals,
)
from tillroll.plans.products import approx_top_products
from tillroll.plans.samples import orders_sample, stratified_orders_sample
from tillroll.plans.scales import approx_numeric_profile
from tillroll.plans.sellers import approx_delivery_quantiles
from tillroll.sinks.table import Table

PAID_ORDERS = "shop_orders JOIN shop_customers USING (customer_id) JOIN shop_payments USING (order_id)"
PLACED_ORDERS = """(SELECT *, strftime(purchased_at, '%Y-%m') AS month
    FROM shop_orders JOIN shop_customers USING (customer_id) WHERE purchased_at IS NOT NULL)"""


def test_approximate_medians(spark, any_shop):
    profile = {
        row.column_name: row
        for row in approx_numeric_profile(spark, any_shop).collect()
    }
    for column, table in {
        "price": "shop_items",
        "freight": "shop_items",
        "amount": "shop_payments",
    }.items():
        values = [
            value
            for (value,) in query_duckdb(
                any_shop, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
            )
        ]
        row = profile.pop(column)
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        assert (row.median_value is None) == (not values)
        assert sum(float(value) < row.median_value for value in values) <= 0.501 * len(
            values
        )
        assert sum(float(value) > row.median_value for value in values) <= 0.501 * len(
            values
        )
    assert not profile


def test_approximate_delivery_quantiles(spark, any_shop):
    query = """
        WITH spans AS (
            SELECT order_id, (epoch_us(max(delivered_at)) - epoch_us(max(purchased_at))) / 86400e6 AS span
            FROM shop_orders WHERE status = 'delivered' GROUP BY order_id)
        SELECT seller_id, list(span)
        FROM (SELECT DISTINCT seller_id, order_id FROM shop_items) JOIN spans USING (order_id)
        WHERE seller_id IS NOT NULL AND span IS NOT NULL GROUP BY seller_id"""
    durations_by_seller = dict(query_duckdb(any_shop, query))
    for seller, n, median, p95 in rows_of(approx_delivery_quantiles(spark, any_shop)):
        durations = durations_by_seller.pop(seller)
        assert (
            n == len(durations)
            and min(durations) - 1e-6 <= median <= p95 <= max(durations) + 1e-6
        )
        for quantile, estimate in ((0.5, median), (0.95, p95)):
            assert (
                sum(duration < estimate - 1e-6 for duration in durations)
                <= (quantile + 0.01) * n + 1
            )
            assert (
                sum(duration <= estimate + 1e-6 for duration in durations)
                >= (quantile - 0.01) * n - 1
            )
    assert not durations_by_seller


def test_approximate_top_products(spark, any_shop):
    counts = dict(
        query_duckdb(
            any_shop,
            "SELECT product_id, count(*) FROM shop_items WHERE product_id IS NOT NULL GROUP BY 1",
        )
    )
    n = sum(counts.values())
    top_products = rows_of(approx_top_products(spark, any_shop))
    assert {product for product, count in counts.items() if count >= 0.0005 * n} <= {
        row[0] for row in top_products
    }
    for product, estimate, total in top_products:
        assert (
            total == n
            and counts[product] >= 0.0003 * n
            and abs(estimate - counts[product]) <= 0.0001 * n
        )


def test_approximate_distinct_buyers_at_every_rollup_level(spark, any_shop):
    query = f"""SELECT grouping(month, state), month, state, count(*), count(DISTINCT customer_id)
        FROM {PLACED_ORDERS} GROUP BY CUBE (month, state) HAVING count(*) > 0"""
    exact_counts = {
        (ROLLUP_LEVELS[level], month, state): counts
        for level, month, state, *counts in query_duckdb(any_shop, query)
    }
    for *group_key, n_orders, n_buyers in rows_of(
        approx_distinct_buyers(spark, any_shop)
    ):
        exact_orders, exact_buyers = exact_counts.pop(tuple(group_key))
        assert n_orders == exact_orders and n_buyers == pytest.approx(
            exact_buyers, rel=0.03, abs=1
        )
    assert not exact_counts


def test_stored_sketches_merge_across_month_range(spark, typical_shop, tmp_path):
    approx_distinct_buyers(spark, typical_shop, str(tmp_path))
    sketches_df = (
        Table(spark, tmp_path / "buyer_sketches")
        .read()
        .filter(F.col("month").between("2023-01", "2023-12"))
    )
    [(exact_buyers,)] = query_duckdb(
        typical_shop,
        f"SELECT count(DISTINCT customer_id) FROM {PLACED_ORDERS} WHERE month LIKE '2023%'",
    )
    assert compute_buyer_totals(sketches_df).filter(
        "level = 'all'"
    ).first().n_buyers == pytest.approx(exact_buyers, rel=0.03)


def test_orders_sample_is_subset_of_joined_rows(spark, any_shop):
    sample_df = orders_sample(spark, any_shop)
    joined_counts = Counter(
        query_duckdb(
            any_shop, f"SELECT {', '.join(sample_df.columns)} FROM {PAID_ORDERS}"
        )
    )
    sample_counts = Counter(rows_of(sample_df))
    assert sample_counts <= joined_counts and sample_counts.total() == min(
        joined_counts.total(), 1_000
    )


def test_stratified_sample_covers_every_state_and_weights_sum_to_row_count(
    spark, any_shop
):
    joined_rows = query_duckdb(
        any_shop,
        f"SELECT order_id, status, purchased_at, state, method, amount FROM {PAID_ORDERS}",
    )
    sampled_rows = stratified_orders_sample(spark, any_shop).collect()
    assert Counter(row[:-1] for row in sampled_rows) <= Counter(joined_rows)
    stratum_sizes = Counter(row[3] for row in joined_rows)
    assert Counter(row.state for row in sampled_rows) == {
        state: min(size, 100) for state, size in stratum_sizes.items()
    }
    assert sum(row.weight for row in sampled_rows) == pytest.approx(len(joined_rows))
