"""Payment method breakdowns and reconciliation of payments against order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import CENT, MONEY_TOTAL_TYPE, sum_or_zero
from tillroll.operators.joins import many_to_many_join, salted_join
from tillroll.operators.reshape import union_all
from tillroll.operators.shares import MIN_PERCENT, group_minor_keys
from tillroll.operators.weights import tally
from tillroll.plans.shipping import payments_with_amount
from tillroll.sources.shop import Shop, Source, open_shop

# An order counts as paid if its payment total is within this tolerance of the amount due.
TOLERANCE = CENT


def payment_method_counts(
    spark: SparkSession, source: Source, *, paid: DataFrame | None = None
) -> DataFrame:
    """Count payments per method for orders with a known customer, sorted by descending count.

    Pass ``paid`` to reuse a precomputed ``customer_payments`` result.
    """
    counts = _count_payments(
        customer_payments(open_shop(spark, source)) if paid is None else paid
    )
    return counts.orderBy(F.desc("payment_count"), F.asc_nulls_last("method"))


def payment_mix_by_state(
    spark: SparkSession, source: Source, min_percent: float = MIN_PERCENT
) -> DataFrame:
    """Count payments by state and method, grouping each state's rare methods into "Other"."""
    counts = _count_payments(
        customer_payments(open_shop(spark, source), "state"), "state"
    )
    return group_minor_keys(
        counts, "method", "payment_count", ["state"], min_percent
    ).select(
        "state",
        "method",
        "is_other",
        "payment_count",
        F.col("n_keys").alias("n_methods"),
        "percent",
    )


def customer_payments(shop: Shop, *customer_columns: str) -> DataFrame:
    """Return ``order_id`` and ``method`` for known customers' payments, with the join multiplicity in ``copies``."""
    customers = tally(shop.customers, "customer_id", *customer_columns, count="copies")
    orders = (
        salted_join(shop.orders, customers, "customer_id")
        .groupBy("order_id", *customer_columns)
        .agg(F.sum("copies").alias("copies"))
    )
    return salted_join(shop.payments.select("order_id", "method"), orders, "order_id")


def _count_payments(paid: DataFrame, *customer_columns: str) -> DataFrame:
    return paid.groupBy(*customer_columns, "method").agg(
        F.sum("copies").alias("payment_count")
    )


def payment_values(
    spark: SparkSession, source: Source, *, crowded: DataFrame | None = None
) -> DataFrame:
    """Return the payment amounts of known orders, one row per payment rather than per order.

    Pass ``crowded`` to reuse precomputed hot keys from ``crowded_orders``.
    """
    shop = open_shop(spark, source)
    payments = payments_with_amount(shop).select("order_id", "amount")
    return many_to_many_join(
        [payments, shop.orders.select("order_id")], "order_id", crowded=crowded
    ).select("amount")


def compute_order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``n_items``, ``n_payments``, the amounts ``due`` and ``paid`` and their ``difference`` per order.

    The inputs are unioned and aggregated once instead of joined, which avoids join fan-out
    and allows either to be a streaming DataFrame.
    """
    charges = items.select(
        "order_id", (F.zeroifnull("price") + F.zeroifnull("freight")).alias("charge")
    )
    receipts = payments.select("order_id", F.zeroifnull("amount").alias("receipt"))
    return (
        union_all([charges, receipts])
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("charge").alias("n_items"),
            F.count("receipt").alias("n_payments"),
            sum_or_zero("charge").alias("due"),
            sum_or_zero("receipt").alias("paid"),
        )
        .withColumn("difference", (F.col("paid") - F.col("due")).cast(MONEY_TOTAL_TYPE))
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose payments do not match their prices plus freight, with the mismatch type in ``finding``."""
    shop = open_shop(spark, source)
    finding = (
        F.when(F.col("n_items") == 0, "no_items")
        .when(F.col("n_payments") == 0, "no_payment")
        .when(F.col("difference") > TOLERANCE, "overpaid")
        .when(F.col("difference") < -TOLERANCE, "underpaid")
    )
    return (
        compute_order_balances(shop.items, shop.payments)
        .select("order_id", "due", "paid", "difference", finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )
