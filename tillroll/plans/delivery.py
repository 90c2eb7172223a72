"""Delivery times and delays relative to the promised delivery date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    SECONDS_PER_DAY,
    truncate_to_day,
    days_between,
    month_label,
    truncate_to_month,
    seconds_between,
)
from tillroll.functions.numbers import rounded_mean
from tillroll.operators.joins import attach, salted_join
from tillroll.operators.quantiles import interpolate_quantile, quantile_bounds
from tillroll.plans.lookups import (
    customer_states,
    delivered_orders,
    has_status,
    is_late,
)
from tillroll.sources.schemas import CANCELED, DELIVERED, UNAVAILABLE
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize

# Minimum number of orders required to report a state's mean.
MIN_ORDERS = 50


def delivery_delay_by_state(
    spark: SparkSession, source: Source, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return mean days from promised to actual delivery per state, longest delay first.

    Early deliveries are negative. All orders with a delivery timestamp are included, regardless of status.
    """
    shop = open_shop(spark, source)
    return _mean_days_by_state(
        shop, shop.orders, "promised_at", "avg_delay_days", min_orders
    )


def delivery_time_by_state(
    spark: SparkSession, source: Source, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return mean days from purchase to delivery for delivered orders per state, slowest first."""
    shop = open_shop(spark, source)
    return _mean_days_by_state(
        shop, delivered_orders(shop), "purchased_at", "avg_delivery_days", min_orders
    )


def _mean_days_by_state(
    shop: Shop, orders: DataFrame, start_col: str, output_col: str, min_orders: int
) -> DataFrame:
    """Return mean days from ``start_col`` to delivery per state.

    Orders with a null ``start_col`` count toward ``min_orders`` but are excluded from the mean.
    """
    per_customer = (
        orders.filter(F.col("delivered_at").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("n_orders"),
            F.count(start_col).alias("n_spans"),
            F.sum(seconds_between(start_col, "delivered_at")).alias("seconds"),
        )
    )
    n_orders, n_durations, total_seconds = (
        F.sum(F.col(c) * F.col("customer_rows"))
        for c in ("n_orders", "n_spans", "seconds")
    )
    return (
        per_customer.join(customer_states(shop), "customer_id")
        .groupBy("state")
        .agg(
            rounded_mean(total_seconds, n_durations, SECONDS_PER_DAY).alias(output_col),
            n_orders.alias("n_orders"),
        )
        .filter(F.col("n_orders") >= min_orders)
        .select("state", output_col)
        .orderBy(F.desc_nulls_first(output_col), F.asc_nulls_last("state"))
    )


def delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact p50, p90 and p99 delivery days and the late order count per purchase month and state."""
    shop = open_shop(spark, source)
    orders = delivered_orders(shop).filter(
        F.col("purchased_at").isNotNull() & F.col("delivered_at").isNotNull()
    )
    durations = orders.select(
        "customer_id",
        truncate_to_month("purchased_at").alias("month"),
        days_between("purchased_at", "delivered_at").alias("value"),
        is_late().alias("is_late"),
    )
    group_cols = ["month", "state"]
    weight = F.col("customer_rows")
    counts = materialize(
        salted_join(durations, customer_states(shop), "customer_id")
        .groupBy(*group_cols, "value")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(F.when(F.col("is_late"), weight).otherwise(0)).alias("n_late"),
        )
    )
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    late_counts = counts.groupBy(*group_cols).agg(F.sum("n_late").alias("n_late"))
    return attach(
        quantile_bounds(counts.drop("n_late"), quantiles), late_counts, group_cols
    ).select(
        month_label("month").alias("month"),
        "state",
        F.col("n_values").alias("n_orders"),
        "n_late",
        *(interpolate_quantile(name).alias(name) for name in quantiles),
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily counts of open and overdue orders from the first purchase date to the last.

    Each order contributes +1 on its purchase date and -1 on its delivery date, so the cost per
    order does not depend on how long it stays open. The running total is computed over the
    aggregated deltas, with one row per calendar day.
    """
    purchase_date, delivery_date, promised_date = (
        truncate_to_day(time_col)
        for time_col in ("purchased_at", "delivered_at", "promised_at")
    )
    is_excluded = (
        has_status(CANCELED)
        | has_status(UNAVAILABLE)
        | (has_status(DELIVERED) & delivery_date.isNull())
    )
    orders = open_shop(spark, source).orders.filter(
        F.col("purchased_at").isNotNull() & ~is_excluded
    )

    def flag_open_on(day: Column) -> Column:
        return F.coalesce(delivery_date > day, day.isNotNull()).cast("int")

    due_date = F.when(
        promised_date.isNotNull(), F.greatest(purchase_date, promised_date)
    )
    open_delta = flag_open_on(purchase_date)
    overdue_delta = flag_open_on(due_date)
    zero = F.lit(0)
    events = [
        (purchase_date, open_delta, zero, F.lit(True)),
        (due_date, zero, overdue_delta, F.lit(False)),
        (delivery_date, -open_delta, -overdue_delta, F.lit(False)),
    ]
    stacked_events = F.stack(
        F.lit(len(events)), *(value for event in events for value in event)
    )
    day_window = Window.orderBy("day")
    day_with_purchase = F.when(F.col("has_purchase"), F.col("day"))
    return (
        orders.select(stacked_events.alias("day", "open", "overdue", "is_purchase"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.sum("open").alias("open"),
            F.sum("overdue").alias("overdue"),
            F.max("is_purchase").alias("has_purchase"),
        )
        .select(
            "day",
            F.sum("open").over(day_window).alias("n_open"),
            F.sum("overdue").over(day_window).alias("n_overdue"),
            F.date_sub(F.lead("day").over(day_window), 1).alias("unchanged_until"),
            F.min(day_with_purchase).over(Window.partitionBy()).alias("first_day"),
            F.max(day_with_purchase).over(Window.partitionBy()).alias("last_day"),
        )
        .filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .withColumn(
            "later",
            F.explode(
                F.sequence(
                    F.lit(0), F.datediff(F.least("unchanged_until", "last_day"), "day")
                )
            ),
        )
        .select(F.date_add("day", "later").alias("day"), "n_open", "n_overdue")
    )
