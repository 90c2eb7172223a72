"""Revenue, cancellations and payments by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import percent_of, total, sum_or_zero
from tillroll.operators.joins import salted_join
from tillroll.operators.weights import tally
from tillroll.plans.lookups import (
    has_status,
    deduplicate_product_categories,
    product_labels,
)
from tillroll.sources.schemas import CANCELED
from tillroll.sources.shop import Source, open_shop

TOP_CATEGORIES = 10


def top_canceled_categories(
    spark: SparkSession, source: Source, k: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the ``k`` labeled categories with the most items in canceled orders.

    ``canceled_orders`` counts items: an order with three units of a category adds three.
    """
    shop = open_shop(spark, source)
    canceled_orders = tally(
        shop.orders.filter(has_status(CANCELED)), "order_id", count="order_rows"
    )
    return (
        salted_join(shop.items, canceled_orders, "order_id")
        .groupBy("product_id")
        .agg(F.sum("order_rows").alias("n_items"))
        .join(product_labels(shop), "product_id")
        .groupBy("category_name")
        .agg(F.sum(F.col("n_items") * F.col("label_rows")).alias("canceled_orders"))
        .transform(_top_categories, "canceled_orders", k)
    )


def top_revenue_categories(
    spark: SparkSession, source: Source, k: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the ``k`` labeled categories with the highest total item price, regardless of order status."""
    shop = open_shop(spark, source)
    return (
        shop.items.groupBy("product_id")
        .agg(total("price").alias("revenue"))
        .join(product_labels(shop), "product_id")
        .groupBy("category_name")
        .agg(total(F.col("revenue") * F.col("label_rows")).alias("total_revenue"))
        .transform(_top_categories, "total_revenue", k)
    )


def _top_categories(categories: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` categories by ``measure``, sorting nulls first to match the shop's database."""
    return categories.orderBy(
        F.desc_nulls_first(measure), F.asc_nulls_last("category_name")
    ).limit(k)


def cancellation_rate_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order cancellation rate and lost revenue for each category.

    Using a rate avoids bias toward large categories. Duplicate order, product and label rows do not fan out.
    """
    shop = open_shop(spark, source)
    orders = shop.orders.groupBy("order_id").agg(
        F.max(has_status(CANCELED)).alias("canceled")
    )
    order_categories = (
        salted_join(
            shop.items,
            product_labels(shop).filter(F.col("category_name").isNotNull()),
            "product_id",
        )
        .groupBy("order_id", "category_name")
        .agg(total("price").alias("revenue"))
    )
    n_orders = F.count("*")
    n_canceled = F.count_if("canceled")
    return (
        order_categories.join(orders, "order_id")
        .groupBy("category_name")
        .agg(
            n_orders.alias("n_orders"),
            n_canceled.alias("n_canceled"),
            percent_of(n_canceled, n_orders).alias("canceled_percent"),
            sum_or_zero(F.when(F.col("canceled"), F.col("revenue"))).alias(
                "lost_revenue"
            ),
        )
    )


def payments_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payments by category and method, allocating each across its order's items in proportion to price.

    Payments for orders with no positively priced item are assigned to the null category, which
    preserves the total for each method.
    """
    shop = open_shop(spark, source)
    priced_items = shop.items.filter(
        (F.col("price") > 0) & F.col("order_id").isNotNull()
    )
    value = F.col("value")
    shares = (
        salted_join(
            priced_items, deduplicate_product_categories(shop), "product_id", "left"
        )
        .groupBy("order_id", "category")
        .agg(total("price").alias("value"))
        .withColumn(
            "share",
            value.cast("double")
            / F.sum(value).over(Window.partitionBy("order_id")).cast("double"),
        )
    )
    return (
        shop.payments.filter(F.col("amount").isNotNull())
        .groupBy("order_id", "method")
        .agg(total("amount").cast("double").alias("amount"))
        .join(shares, "order_id", "left")
        .groupBy("category", "method")
        .agg(F.sum(F.col("amount") * F.coalesce("share", F.lit(1.0))).alias("paid"))
    )
