"""Small samples of payments joined with their orders and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import many_to_many_join, salted_join
from tillroll.operators.sampling import stratified_sample_from_counts
from tillroll.operators.weights import tally
from tillroll.plans.lookups import customer_states
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import materialize

PREVIEW_ROWS = 1_000


def orders_sample(
    spark: SparkSession,
    source: Source,
    n: int = PREVIEW_ROWS,
    *,
    paid: DataFrame | None = None,
) -> DataFrame:
    """Preview ``n`` arbitrary payments with their order and customer details. This is not a random sample.

    The full tables are joined on IDs only, then details are fetched for the orders in ``n`` joined rows.
    Pass a precomputed ``customer_payments`` result as ``paid`` to skip that first join.
    """
    shop = open_shop(spark, source)
    if paid is None:
        matched_orders = salted_join(
            shop.orders, shop.customers.select("customer_id"), "customer_id"
        )
        paid = salted_join(
            matched_orders.select("order_id"),
            shop.payments.select("order_id"),
            "order_id",
        )
    sample_ids = materialize(paid.select("order_id").limit(n))
    orders, payments = (
        salted_join(df, sample_ids, "order_id", "left_semi")
        for df in (shop.orders, shop.payments)
    )
    return (
        salted_join(
            salted_join(materialize(orders), shop.customers, "customer_id"),
            payments,
            "order_id",
        )
        .select(
            "order_id",
            "status",
            "purchased_at",
            "delivered_at",
            "city",
            "state",
            "method",
            "amount",
        )
        .limit(n)
    )


def stratified_orders_sample(
    spark: SparkSession, source: Source, per_state: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of ``per_state`` payments from each state, weighted for estimating totals.

    The joined rows only feed the per-task sampling; stratum sizes are computed from per-order counts.
    """
    shop = open_shop(spark, source)
    orders = (
        salted_join(shop.orders, customer_states(shop), "customer_id")
        .groupBy("order_id", "status", "purchased_at", "state")
        .agg(F.sum("customer_rows").alias("order_rows"))
    )
    weight = (F.col("order_rows") * F.col("payment_rows")).alias("copies")
    payments = tally(
        shop.payments, "order_id", "method", "amount", count="payment_rows"
    )
    joined = many_to_many_join(
        [orders, payments], "order_id", probes=[shop.orders, shop.payments]
    )
    payments_per_order = payments.groupBy("order_id").agg(
        F.sum("payment_rows").alias("payment_rows")
    )
    totals = salted_join(orders, payments_per_order, "order_id")
    weighted = joined.select(
        "order_id", "status", "purchased_at", "state", "method", "amount", weight
    )
    return stratified_sample_from_counts(
        weighted, "copies", ["state"], per_state, seed, totals.select("state", weight)
    )
