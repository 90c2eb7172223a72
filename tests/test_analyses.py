"""Cases worked out by hand, so that an analysis and its SQL cannot be wrong together."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows_of
from tests.support.shops import write_shop_tables
from tillroll import open_shop
from tillroll.plans import (
    baskets,
    categories,
    customers,
    delivery,
    payments,
    prices,
    products,
    sales,
    samples,
    shipping,
)
from tillroll.sources.schemas import OPAQUE_KEYS, REPORT_SCHEMAS

MAY = "2024-05-10 12:00"
CATALOGUE = {
    "products": [(1, "c"), (2, "untranslated")],
    "category_labels": [("c", "toys")],
    "sellers": [(1,)],
}


def test_a_state_needs_fifty_orders_and_early_deliveries_are_negative(spark, tmp_path):
    times = ("2024-05-01", "2024-05-03 12:00", "2024-05-05")
    orders = [(i, 1, "canceled", *times) for i in range(50)] + [
        (i or None, 2, "canceled", *times) for i in range(50)
    ]
    shop = write_shop_tables(
        tmp_path, orders=orders, customers=[(1, "x", "AA"), (2, "y", "BB")]
    )
    assert rows_of(delivery.delivery_delay_by_state(spark, shop)) == [
        ("AA", Decimal("-1.50"))
    ]
    assert (
        len(rows_of(delivery.delivery_delay_by_state(spark, shop, min_orders=49))) == 2
    )
    assert rows_of(delivery.delivery_time_by_state(spark, shop)) == []


def test_an_order_without_purchase_time(spark, tmp_path):
    orders = [
        (i, 1, "delivered", "2024-05-01" if i else None, "2024-05-03")
        for i in range(50)
    ]
    items = [(i, 1, 1, "1", "4" if i else "9") for i in range(50)]
    shop = write_shop_tables(
        tmp_path, orders=orders, items=items, customers=[(1, "x", "AA")], **CATALOGUE
    )
    assert rows_of(delivery.delivery_time_by_state(spark, shop)) == [("AA", 2)]
    assert rows_of(shipping.monthly_shipping_cost(spark, shop)) == [
        (datetime(2024, 5, 1), 4),
        (None, 9),
    ]
    assert rows_of(sales.monthly_sales(spark, shop)) == [(datetime(2024, 5, 1), 49)]


def test_a_canceled_order_of_an_unknown_customer_counts_by_item(spark, tmp_path):
    shop = write_shop_tables(
        tmp_path,
        orders=[(1, 9, "canceled", MAY)],
        items=[(1, 1, 1, "10")] * 3 + [(1, 2, 1, "5")],
        **CATALOGUE,
    )
    assert rows_of(categories.top_canceled_categories(spark, shop)) == [("toys", 3)]
    assert rows_of(categories.top_revenue_categories(spark, shop)) == [("toys", 30)]
    assert rows_of(categories.cancellation_rate_by_category(spark, shop)) == [
        ("toys", 1, 1, 100.0, 30)
    ]
    assert rows_of(sales.monthly_sales(spark, shop)) == [(datetime(2024, 5, 1), 35)]
    assert rows_of(sales.monthly_sales_by_state(spark, shop)) == []


def test_repeated_and_untranslated_products_stay_in_the_basket(spark, tmp_path):
    items = [(1, 2, 1, "10"), (1, 2, 1, "10"), (1, 404, 1, "99")]
    shop = write_shop_tables(
        tmp_path, orders=[(1, 1, "delivered")], items=items, **CATALOGUE
    )
    assert rows_of(prices.delivered_item_prices(spark, shop)) == [(10,), (10,)]
    assert rows_of(baskets.basket_size_vs_value(spark, shop)) == [(2, 20)]


def test_items_and_payments_multiply_only_where_they_are_meant_to(spark, tmp_path):
    shop = write_shop_tables(
        tmp_path,
        orders=[(1, 1, "shipped", MAY)],
        customers=[(1, "x", "AA")],
        items=[(1, 1, 1, "30", "1"), (1, 2, 1, "10", "2")],
        payments=[(1, "card", "20"), (1, "card", "20"), (1, "card", None)],
        **CATALOGUE,
    )
    assert rows_of(payments.payment_method_counts(spark, shop)) == [("card", 3)]
    assert payments.payment_values(spark, shop).count() == 2
    assert shipping.freight_vs_payment(spark, shop).count() == 4
    assert samples.orders_sample(spark, shop).count() == 3
    assert rows_of(payments.payment_reconciliation(spark, shop)) == [
        (1, 43, 40, -3, "underpaid")
    ]
    assert_same_rows(
        categories.payments_by_category(spark, shop),
        [("c", "card", 30.0), ("untranslated", "card", 10.0)],
    )


def test_null_revenue_leads_and_ties_go_by_name(spark, tmp_path):
    names = ["unpriced", "b", None, "a"]
    shop = write_shop_tables(
        tmp_path,
        items=[(1, number, 1, "5" if number else None) for number in range(4)],
        products=[(number, f"c{number}") for number in range(4)],
        category_labels=[(f"c{number}", name) for number, name in enumerate(names)],
    )
    assert rows_of(categories.top_revenue_categories(spark, shop, k=3)) == [
        ("unpriced", None),
        ("a", 5),
        ("b", 5),
    ]


def test_a_month_range_includes_its_last_microsecond(spark, tmp_path):
    times = [
        "2023-10-31 23:59:59.999999",
        "2023-11-01",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        None,
    ]
    orders = [(number, 1, "delivered", time) for number, time in enumerate(times)]
    shop = write_shop_tables(
        tmp_path,
        orders=orders,
        items=[(number, 1, 1, "1", "2") for number in range(5)],
        **CATALOGUE,
    )
    expected = [(datetime(2023, 11, 1), 2), (datetime(2023, 12, 1), 2)]
    assert (
        rows_of(shipping.shipping_cost_range(spark, shop, "2023-11", "2023-12"))
        == expected
    )
    assert (
        rows_of(shipping.shipping_cost_range(spark, shop, "2023-12", "2023-11")) == []
    )


def test_backlog_day_by_day(spark, tmp_path):
    orders = [
        (1, 1, "delivered", "2024-05-01 23:00", "2024-05-04 01:00", "2024-05-03"),
        (2, 1, None, "2024-05-02", None, "2024-04-01"),
        (3, 1, "delivered", "2024-05-05 08:00", "2024-05-05 20:00", "2024-05-05"),
        (4, 1, "canceled", "2024-05-09"),
    ]
    backlog = delivery.open_order_backlog(
        spark, write_shop_tables(tmp_path, orders=orders)
    )
    counts = [(1, 0), (2, 1), (2, 2), (1, 1), (1, 1)]
    assert rows_of(backlog) == [
        (date(2024, 5, day), *pair) for day, pair in enumerate(counts, start=1)
    ]


def test_a_product_that_starts_exactly_at_a_class_limit_is_in_the_next_class(
    spark, tmp_path
):
    shop = write_shop_tables(
        tmp_path,
        items=[(1, 1, 1, "80"), (1, 2, 1, "15"), (1, 3, 1, "5"), (1, 4, 1, "-1")],
    )
    expected = [(1, 80, 1, 80.0, "A"), (2, 15, 2, 95.0, "B"), (3, 5, 3, 100.0, "C")]
    assert_same_rows(products.product_revenue_pareto(spark, shop), expected)


@pytest.mark.parametrize(
    "analysis",
    [
        delivery.delivery_delay_by_state,
        categories.top_canceled_categories,
        shipping.monthly_shipping_cost,
        shipping.freight_vs_payment,
        baskets.basket_size_vs_value,
        customers.customer_cohorts,
        sales.sales_cube,
    ],
    ids=lambda analysis: analysis.__name__,
)
def test_text_keys_and_other_partitioning_give_the_same_result(
    spark, awkward_shop, analysis
):
    shop = open_shop(spark, awkward_shop)

    def with_text_keys(table):
        return table.withColumns(
            {key: F.hex(key) for key in OPAQUE_KEYS & set(table.columns)}
        ).repartition(3)

    recoded = shop.replacing(
        **{name: with_text_keys(shop.table(name)) for name in REPORT_SCHEMAS}
    )
    assert_same_rows(analysis(spark, recoded), rows_of(analysis(spark, shop)))
