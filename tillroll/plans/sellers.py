"""Seller performance metrics. Multi-seller orders count for each seller; duplicate order rows count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import truncate_to_day, days_between
from tillroll.functions.numbers import percent_of, rounded_mean, total, sum_or_zero
from tillroll.operators.joins import salted_join
from tillroll.plans.lookups import delivered_orders, has_status, is_late
from tillroll.sources.schemas import CANCELED
from tillroll.sources.shop import Shop, Source, open_shop


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise items, orders, revenue, freight, cancellations and late orders per seller, even those with no sales."""
    shop = open_shop(spark, source)
    orders = shop.orders.groupBy("order_id").agg(
        F.max(has_status(CANCELED)).alias("canceled"), F.max(is_late()).alias("late")
    )
    seller_order_totals = shop.items.groupBy("seller_id", "order_id").agg(
        F.count("*").alias("n_items"),
        total("price").alias("revenue"),
        total("freight").alias("freight"),
        F.count("freight").alias("n_charges"),
    )
    seller_metrics = (
        salted_join(seller_order_totals, orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("n_items").alias("n_items"),
            F.count("*").alias("n_orders"),
            sum_or_zero("revenue").alias("revenue"),
            rounded_mean(F.sum("freight"), F.sum("n_charges")).alias("avg_freight"),
            F.count_if("canceled").alias("n_canceled"),
            F.count_if("late").alias("n_late"),
        )
    )
    zero_filled = {
        name: F.zeroifnull(name)
        for name in ("n_items", "n_orders", "revenue", "n_canceled", "n_late")
    }
    return (
        shop.sellers.dropna()
        .distinct()
        .join(seller_metrics, "seller_id", "left")
        .withColumns(zero_filled)
    )


def seller_rolling_lateness(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Compute the late delivery rate over the trailing ``days`` for each seller and delivery date."""
    shop = open_shop(spark, source)
    orders = (
        shop.orders.groupBy("order_id")
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            F.max("promised_at").alias("promised_at"),
        )
        .select(
            "order_id",
            truncate_to_day("delivered_at").alias("day"),
            is_late().alias("late"),
        )
        .filter(F.col("late").isNotNull())
    )
    # Deliveries are pre-aggregated by day, so even the largest seller's partition has at most one row per day.
    window = (
        Window.partitionBy("seller_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return (
        salted_join(_seller_orders(shop), orders, "order_id")
        .groupBy("seller_id", "day")
        .agg(F.count("*").alias("n_deliveries"), F.count_if("late").alias("n_late"))
        .withColumns(
            {name: F.sum(name).over(window) for name in ("n_deliveries", "n_late")}
        )
        .withColumn("late_percent", percent_of(F.col("n_late"), F.col("n_deliveries")))
    )


def approx_delivery_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each seller's median and 95th-percentile delivery time in days, using a bounded-size sketch.

    Each estimate is a value observed for that seller, with a relative rank error of at most ``rank_error``.
    """
    shop = open_shop(spark, source)
    delivery_durations = (
        delivered_orders(shop)
        .groupBy("order_id")
        .agg(days_between(F.max("purchased_at"), F.max("delivered_at")).alias("days"))
        .filter(F.col("days").isNotNull())
    )
    quantiles = F.percentile_approx("days", [0.5, 0.95], round(1 / rank_error))
    return (
        salted_join(_seller_orders(shop), delivery_durations, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("n_orders"),
            quantiles[0].alias("p50_days"),
            quantiles[1].alias("p95_days"),
        )
    )


def _seller_orders(shop: Shop) -> DataFrame:
    return (
        shop.items.filter(F.col("seller_id").isNotNull())
        .select("seller_id", "order_id")
        .distinct()
    )
