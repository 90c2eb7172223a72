"""Shipping costs and their relationship to payment amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import rounded_mean, to_cents
from tillroll.operators.joins import find_hot_keys, many_to_many_join, salted_join
from tillroll.operators.periods import filter_month_range
from tillroll.operators.trendline import fit_line_from_sums
from tillroll.operators.weights import tally
from tillroll.plans.lookups import delivered_orders, get_order_items
from tillroll.sources.schemas import TIME
from tillroll.sources.shop import Shop, Source, open_shop


def monthly_shipping_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean freight per delivered item with a known seller, by purchase month; a null month sorts last."""
    shop = open_shop(spark, source)
    return mean_freight_by_month(shop, get_order_items(delivered_orders(shop), shop))


def shipping_cost_range(
    spark: SparkSession,
    source: Source,
    first_month: str = "2022-02",
    last_month: str = "2023-06",
) -> DataFrame:
    """Return ``monthly_shipping_cost`` from ``first_month`` to ``last_month``, inclusive."""
    shop = open_shop(spark, source)
    orders = filter_month_range(
        delivered_orders(shop), "purchased_at", first_month, last_month
    )
    return mean_freight_by_month(shop, get_order_items(orders, shop))


def mean_freight_by_month(shop: Shop, items: DataFrame) -> DataFrame:
    """Compute the ``monthly_shipping_cost`` series from any ``get_order_items`` result."""
    freight = F.col("freight")
    weight = F.col("order_rows")
    seller_totals = items.groupBy("seller_id", "month").agg(
        F.sum(freight * weight).alias("freight"),
        F.sum(F.when(freight.isNotNull(), weight)).alias("n_charges"),
    )
    total_freight, n_charges = (
        F.sum(F.col(name) * F.col("seller_rows")) for name in ("freight", "n_charges")
    )
    return (
        salted_join(
            seller_totals,
            tally(shop.sellers, "seller_id", count="seller_rows"),
            "seller_id",
        )
        .groupBy("month")
        .agg(rounded_mean(total_freight, n_charges).alias("avg_shipping_cost"))
        .withColumn("month", F.col("month").cast(TIME))
        .orderBy(F.asc_nulls_last("month"))
    )


def items_with_freight(shop: Shop) -> DataFrame:
    """Return ``order_id`` and ``freight`` for items with non-null freight."""
    return shop.items.filter(F.col("freight").isNotNull()).select("order_id", "freight")


def payments_with_amount(shop: Shop) -> DataFrame:
    """Return payments with a non-null amount."""
    return shop.payments.filter(F.col("amount").isNotNull())


def crowded_orders(shop: Shop) -> DataFrame:
    """Find hot keys: order IDs with too many order, payment and item rows to join in a single task."""
    return find_hot_keys(_freight_payment_join_inputs(shop), "order_id")


def _freight_payment_join_inputs(shop: Shop) -> list[DataFrame]:
    return [
        shop.orders.select("order_id"),
        payments_with_amount(shop).select("order_id", "amount"),
        items_with_freight(shop),
    ]


def freight_vs_payment(
    spark: SparkSession, source: Source, *, crowded: DataFrame | None = None
) -> DataFrame:
    """Pair each item's freight with each payment of the same known order, producing m * n rows per order.

    Analyses that summarise these rows use per-order counts instead of materializing the join.
    Pass ``crowded`` to reuse precomputed hot keys from ``crowded_orders``.
    """
    join_inputs = _freight_payment_join_inputs(open_shop(spark, source))
    return many_to_many_join(join_inputs, "order_id", crowded=crowded).select(
        "freight", "amount"
    )


def freight_payment_density(
    spark: SparkSession, source: Source, freight_step: int = 5, amount_step: int = 50
) -> DataFrame:
    """Count ``freight_vs_payment`` rows and distinct orders in 2D bins for a heat map."""
    shop = open_shop(spark, source)

    def bin_start(name: str, step: int) -> Column:
        return (F.floor(F.col(name) / step) * step).cast("long").alias(f"{name}_from")

    freight_bins = tally(
        items_with_freight(shop),
        "order_id",
        bin_start("freight", freight_step),
        count="n_items",
    )
    amount_bins = tally(
        payments_with_amount(shop),
        "order_id",
        bin_start("amount", amount_step),
        count="n_payments",
    )
    amount_bins = amount_bins.join(
        tally(shop.orders, "order_id", count="order_rows"), "order_id"
    )
    # Each order has one joined row per 2D bin, so the row count equals the distinct order count.
    return (
        salted_join(freight_bins, amount_bins, "order_id")
        .groupBy("freight_from", "amount_from")
        .agg(
            F.sum(F.col("n_items") * F.col("n_payments") * F.col("order_rows")).alias(
                "n_pairs"
            ),
            F.count("*").alias("n_orders"),
        )
    )


def freight_payment_trendline(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of amount on freight over ``freight_vs_payment`` for each payment method."""
    shop = open_shop(spark, source)

    def build_moment_aggs(column: str, axis: str) -> list[Column]:
        cents = to_cents(F.col(column))
        return [
            F.count("*").alias(f"n_{axis}"),
            F.sum(cents).alias(axis),
            F.sum(cents * cents).alias(axis * 2),
        ]

    items = (
        items_with_freight(shop)
        .groupBy("order_id")
        .agg(*build_moment_aggs("freight", "x"))
    )
    payments = (
        payments_with_amount(shop)
        .groupBy("order_id", "method")
        .agg(*build_moment_aggs("amount", "y"))
    )
    # A sum over an order's item-payment pairs factors into a sum over its items times a sum over its payments.
    factors = {
        "n": ("n_x", "n_y"),
        "x": ("x", "n_y"),
        "y": ("n_x", "y"),
        "xx": ("xx", "n_y"),
        "xy": ("x", "y"),
        "yy": ("n_x", "yy"),
    }
    sums = (
        items.join(tally(shop.orders, "order_id", count="order_rows"), "order_id")
        .join(payments, "order_id")
        .groupBy("method")
        .agg(
            *(
                F.sum(F.col(a) * F.col(b) * F.col("order_rows")).alias(name)
                for name, (a, b) in factors.items()
            )
        )
    )
    return fit_line_from_sums(sums).select(
        "method",
        F.col("n").alias("n_pairs"),
        "slope",
        (F.col("intercept") / 100).alias("intercept"),
        "correlation",
    )
