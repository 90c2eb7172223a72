"""Lookups and joins shared by multiple analyses.

Lookup tables are pre-aggregated into distinct rows with counts. Duplicate join keys then multiply
a count, which gives the same totals as a row-level join without the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import truncate_to_month
from tillroll.functions.numbers import total
from tillroll.operators.joins import salted_join
from tillroll.operators.weights import tally
from tillroll.sources.schemas import DELIVERED
from tillroll.sources.shop import Shop


def has_status(status: str) -> Column:
    """Return whether an order has exactly this status. A null status evaluates to false."""
    return F.col("status").eqNullSafe(status)


def is_late() -> Column:
    """Return whether an order was delivered later than promised, or null if either timestamp is missing."""
    return F.col("delivered_at") > F.col("promised_at")


def delivered_orders(shop: Shop) -> DataFrame:
    """Return order rows with delivered status, including those without a delivery timestamp."""
    return shop.orders.filter(has_status(DELIVERED))


def get_order_items(orders: DataFrame, shop: Shop) -> DataFrame:
    """Return the items of ``orders``, with their purchase ``month`` and matching row count in ``order_rows``."""
    order_counts = tally(
        orders,
        "order_id",
        truncate_to_month("purchased_at").alias("month"),
        count="order_rows",
    )
    return salted_join(shop.items, order_counts, "order_id")


def orders_with_month(shop: Shop) -> DataFrame:
    """Return orders that have a purchase timestamp, adding the purchase ``month``."""
    return shop.orders.filter(F.col("purchased_at").isNotNull()).withColumn(
        "month", truncate_to_month("purchased_at")
    )


def customer_states(shop: Shop) -> DataFrame:
    """Count rows per ``customer_id`` and ``state`` as ``customer_rows``."""
    return tally(shop.customers, "customer_id", "state", count="customer_rows")


def product_labels(shop: Shop) -> DataFrame:
    """Join products to labels and count rows per ``product_id`` and ``category_name`` as ``label_rows``."""
    labels = tally(
        shop.category_labels,
        "category",
        F.col("label").alias("category_name"),
        count="label_rows",
    )
    labeled_products = salted_join(shop.products, labels, "category")
    return labeled_products.groupBy("product_id", "category_name").agg(
        F.sum("label_rows").alias("label_rows")
    )


def deduplicate_customer_states(shop: Shop) -> DataFrame:
    """Return one row per ``customer_id``, keeping the minimum ``state``."""
    return shop.customers.groupBy("customer_id").agg(F.min("state").alias("state"))


def deduplicate_product_categories(shop: Shop) -> DataFrame:
    """Return one row per ``product_id``, keeping the minimum ``category``."""
    return shop.products.groupBy("product_id").agg(F.min("category").alias("category"))


def item_totals(items: DataFrame) -> DataFrame:
    """Return the item count (``n_items``) and total price (``sales``) per ``order_id``."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("n_items"), total("price").alias("sales")
    )


def with_item_totals(orders: DataFrame, shop: Shop) -> DataFrame:
    """Join ``orders`` to ``item_totals``, dropping orders without items."""
    return salted_join(orders, item_totals(shop.items), "order_id")


def order_places(orders: DataFrame, shop: Shop) -> DataFrame:
    """Join orders to customers and count rows per ``order_id``, ``month`` and ``state`` as ``order_rows``."""
    orders_with_state = salted_join(orders, customer_states(shop), "customer_id")
    return orders_with_state.groupBy("order_id", "month", "state").agg(
        F.sum("customer_rows").alias("order_rows")
    )
