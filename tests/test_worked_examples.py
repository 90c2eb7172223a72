"""Check jobs on small datasets against results computed by hand, independently of the implementation and its SQL."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, rows_of
from tests.support.parallel import run_in_parallel
from tests.support.shops import write_shop_tables
from tillroll.jobs import discover_batch_jobs

# Two customers order in January, none in February, and the second again in March. Order 9 appears only in items.
TWO_STATES = dict(
    orders=[
        (1, 1, "delivered", "2024-01-31", "2024-02-02", "2024-02-01"),
        (2, 2, "canceled", "2024-01-05"),
        (3, 2, "delivered", "2024-03-01", "2024-03-02", "2024-03-02"),
    ],
    customers=[(1, " São  Luís", "aa"), (2, "sao luis", "AA")],
    items=[
        (1, 7, 1, "10", "1.00"),
        (1, 7, 1, "10", "1.01"),
        (2, 8, 2, "5"),
        (3, 7, 1, "30"),
        (9, 7, 3, "99"),
        (),
    ],
    products=[(7, "c"), (8, "unlabelled")],
    sellers=[(1,), (1,), (2,), (3,), (None,)],
    category_labels=[("c", "toys")],
)


def make_change(change_id, order, hour, status, op="update"):
    return change_id, order, op, f"2025-01-01 {hour:02d}:00", "2025-01-02", 1, status


EXAMPLES = {
    "sales_cube": (
        TWO_STATES,
        [
            (
                level + all_categories,
                month,
                state,
                None if all_categories else "toys",
                *metrics,
            )
            for all_categories in (0, 1)
            for level, month, state, *metrics in [
                (0, "2024-01", "aa", 2, 1, 20),
                (0, "2024-03", "AA", 1, 1, 30),
                (2, "2024-01", None, 2, 1, 20),
                (2, "2024-03", None, 1, 1, 30),
                (4, None, "aa", 2, 1, 20),
                (4, None, "AA", 1, 1, 30),
                (6, None, None, 3, 2, 50),
            ]
        ],
    ),
    "table_check": (
        dict(
            category_labels=[
                ("c", " "),
                ("c", " "),
                (None, ""),
                (None, ""),
                ("C", "\t"),
            ]
        ),
        [
            ("shop_category_labels", "category", 5, 2, 2, 0, 2),
            ("shop_category_labels", "label", 5, 0, 3, 4, 2),
        ],
    ),
    "join_loss_audit": (
        TWO_STATES
        | dict(payments=[(1, "card", "1"), (1, "card", "1"), (4, "card", "1")]),
        [
            ("orders_customers", 3, 0, 0, 0, 3),
            ("items_orders", 6, 1, 1, 0, 4),
            ("payments_orders", 3, 0, 1, 0, 2),
            ("items_payments", 6, 1, 3, 2, 4),
            ("items_products", 6, 1, 0, 0, 5),
            ("items_sellers", 6, 1, 0, 3, 8),
            ("products_labels", 2, 0, 1, 0, 1),
        ],
    ),
    "monthly_sales_trend": (
        TWO_STATES,
        [
            ("2024-01", 25, None, None, None),
            ("2024-02", 0, -100, None, None),
            ("2024-03", 30, None, None, 55 / 3),
        ],
    ),
    "cumulative_state_frames": (
        TWO_STATES,
        [
            ("2024-01", "aa", 20, 20, 1, None),
            ("2024-01", "AA", 5, 5, 2, None),
            ("2024-02", "aa", 0, 20, 1, 0),
            ("2024-02", "AA", 0, 5, 2, 0),
            ("2024-03", "AA", 30, 35, 1, 1),
            ("2024-03", "aa", 0, 20, 2, -1),
        ],
    ),
    "top_products_by_state_month": (
        TWO_STATES
        | dict(
            items=[
                *((1, product, 1, "5") for product in (1, 2, 3, 4, 5, 6, 6)),
                (1, None, 1, "99"),
                (1, 9),
            ]
        ),
        [
            ("2024-01", "aa", 1, 6, 10, 2),
            *(
                ("2024-01", "aa", product + 1, product, 5, 1)
                for product in (1, 2, 3, 4)
            ),
        ],
    ),
    "payment_mix_by_state": (
        TWO_STATES
        | dict(
            payments=[(1, "card")] * 94
            + [(1, "Other")] * 3
            + [(1, "slip")] * 2
            + [(1,), (2, "slip")]
        ),
        [
            ("aa", "card", False, 94, 1, 94),
            ("aa", "Other", False, 3, 1, 3),
            ("aa", "Other", True, 3, 2, 3),
            ("AA", "slip", False, 1, 1, 100),
        ],
    ),
    "city_sales": (TWO_STATES, [("AA", "sao luis", 2, 2, 55)]),
    "customer_cohorts": (
        TWO_STATES,
        [("2024-01", 0, 2, 2, 100), ("2024-01", 2, 1, 2, 50)],
    ),
    "delivery_percentiles": (
        TWO_STATES
        | dict(
            orders=[
                (None, 1, "delivered", "2024-01-10", f"2024-01-{day}", "2024-01-12")
                for day in (11, 12, 22)
            ]
        ),
        [("2024-01", "aa", 3, 1, 2, 10, 11.8)],
    ),
    "seller_scorecard": (
        TWO_STATES,
        [
            (1, 3, 2, 50, Decimal("1.01"), 0, 1),
            (2, 1, 1, 5, None, 1, 0),
            (3, 0, 0, 0, None, 0, 0),
        ],
    ),
    # In a leap year, March 2 is 29 days after February 2: the last day that delivery is in the rolling window.
    "seller_rolling_lateness": (
        TWO_STATES,
        [(1, date(2024, 2, 2), 1, 1, 100), (1, date(2024, 3, 2), 2, 1, 50)],
    ),
    "basket_value_quartiles": (
        dict(
            orders=[(order, 1, "delivered") for order in range(5)],
            items=[
                (order, 7, 1, price)
                for order, price in enumerate(["1", "2", "4", "8", None])
            ],
            products=[(7,)],
        ),
        [(1, 4, 1, 1.75, 3, 5, 8)],
    ),
    "freight_payment_density": (
        TWO_STATES
        | dict(
            payments=[(1, "card", amount) for amount in ("-0.01", "0", "49.99", "50")]
            + [(3, "card", "1")]
        ),
        [(0, -50, 2, 1), (0, 0, 4, 1), (0, 50, 2, 1)],
    ),
    "price_outliers": (
        dict(
            items=[
                (None, product, 2, price)
                for product, prices in (
                    (1, ["0", "3", "8", "10", "27", "27.01"]),
                    (2, ["1", "99"]),
                )
                for price in prices
            ]
        ),
        [(None, 1, 2, 0, 9, "low"), (None, 1, 2, Decimal("27.01"), 9, "high")],
    ),
    "frequent_category_sets": (
        dict(
            items=[
                (order, product)
                for product, n in ((1, 20), (1, 5), (2, 10), (3, 9))
                for order in range(n)
            ],
            products=[(1, "x"), (2, "y"), (3, "z")],
            category_labels=[("x", "art"), ("y", "Toys"), ("z", "rare")],
        ),
        [("art", 1, 20, 1), ("Toys", 1, 10, 0.5), ("Toys + art", 2, 10, 0.5)],
    ),
    "status_transitions": (
        dict(
            order_changes=[
                *(
                    make_change(1, 1, 0, "created"),
                    make_change(2, 1, 1, "created"),
                    make_change(3, 1, 2, "shipped"),
                ),
                *(
                    make_change(5, 2, 12, "shipped"),
                    make_change(4, 2, 0, "created"),
                    make_change(6, 2, 13, None, "delete"),
                ),
            ]
        ),
        [("created", "shipped", 2, 7, 11)],
    ),
    # Customer 1's late order also has a stale, undelivered row. Customer 2's first order was never delivered.
    "first_delivery_retention": (
        dict(
            orders=[
                *TWO_STATES["orders"],
                (1, 1, "shipped", "2024-01-31"),
                (4, 1, "created", "2024-02-03"),
            ]
        ),
        [("2024-01", True, 1, 1, 100)],
    ),
}


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    jobs = discover_batch_jobs()
    shops = {
        name: write_shop_tables(base_dir / name, **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    yield from run_in_parallel(
        request, lambda name: rows_of(jobs[name](spark, shops[name]))
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_results(result_of, name):
    empty_table_stats = (0, 0, 0, 0, 0)
    assert_same_rows(
        [row for row in result_of(name=name) if row[2:] != empty_table_stats],
        EXAMPLES[name][1],
    )
