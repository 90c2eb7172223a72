"""A denormalized order fact table that reports can share, avoiding joins that could double count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import days_between, month_label
from tillroll.functions.numbers import total
from tillroll.operators.joins import salted_join
from tillroll.plans.lookups import deduplicate_customer_states
from tillroll.sinks.table import store
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import new_scratch_path

# Deduplication keeps the row that sorts highest on these columns: the one furthest along the order lifecycle.
PRECEDENCE_COLUMNS = (
    "delivered_at",
    "purchased_at",
    "promised_at",
    "status",
    "customer_id",
)


def order_facts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row per order, with state, item and payment totals and delivery durations, to ``output/order_facts``.

    The table is partitioned by purchase month. Orders, items and payments are each aggregated to one
    row per order first, which also leaves them co-partitioned for the join.
    """
    shop = open_shop(spark, source)
    orders = (
        shop.orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("row"))
        .select("order_id", "row.*")
    )
    items = shop.items.groupBy("order_id").agg(
        F.count("*").alias("n_items"),
        total("price").alias("item_value"),
        total("freight").alias("freight_value"),
    )
    payments = shop.payments.groupBy("order_id").agg(
        F.count("*").alias("n_payments"), total("amount").alias("paid")
    )
    orders_with_totals = orders.join(items, "order_id", "left").join(
        payments, "order_id", "left"
    )
    facts = salted_join(
        orders_with_totals, deduplicate_customer_states(shop), "customer_id", "left"
    ).select(
        "order_id",
        "customer_id",
        "status",
        month_label("purchased_at").alias("month"),
        "state",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_items", "item_value", "freight_value", "n_payments", "paid")
        ),
        days_between("purchased_at", "delivered_at").alias("delivery_days"),
        days_between("promised_at", "delivered_at").alias("delay_days"),
    )
    return store(
        facts,
        f"{output or new_scratch_path(spark, 'order_facts')}/order_facts",
        split_by="month",
    )
