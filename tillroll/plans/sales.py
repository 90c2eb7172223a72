"""Sales over time and by state. Sales are item prices excluding freight, across all order statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, truncate_to_month
from tillroll.functions.numbers import MONEY_TOTAL_TYPE, percent_of, total
from tillroll.operators.joins import salted_join
from tillroll.operators.periods import (
    animation_frames,
    fill_missing_months,
    rank_within_period,
)
from tillroll.operators.weights import tally
from tillroll.plans.lookups import (
    customer_states,
    orders_with_month,
    item_totals,
    order_places,
    product_labels,
    with_item_totals,
)
from tillroll.sources.schemas import TIME
from tillroll.sources.shop import Shop, Source, open_shop

MOVING_MEAN_MONTHS = 3


def sales_by_month(shop: Shop) -> DataFrame:
    """Return ``total_sales`` per ``month`` (a date), unsorted. Includes orders with unknown customers."""
    return (
        tally(orders_with_month(shop), "order_id", "month", count="order_rows")
        .join(item_totals(shop.items), "order_id")
        .groupBy("month")
        .agg(total(F.col("sales") * F.col("order_rows")).alias("total_sales"))
    )


def sales_by_month_and_state(shop: Shop) -> DataFrame:
    """Return ``total_sales`` per ``month`` (a date) and ``state``, unsorted."""
    orders = salted_join(
        with_item_totals(orders_with_month(shop), shop),
        customer_states(shop),
        "customer_id",
    )
    return orders.groupBy("month", "state").agg(
        total(F.col("sales") * F.col("customer_rows")).alias("total_sales")
    )


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per purchase month in chronological order. Months without orders are omitted."""
    return (
        sales_by_month(open_shop(spark, source))
        .withColumn("month", F.col("month").cast(TIME))
        .orderBy("month")
    )


def monthly_sales_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per purchase month and customer state, sorted by month and then descending sales."""
    return (
        sales_by_month_and_state(open_shop(spark, source))
        .withColumn("month", month_label("month"))
        .orderBy("month", F.desc_nulls_first("total_sales"), F.asc_nulls_last("state"))
    )


def state_sales_frames(spark: SparkSession, source: Source) -> DataFrame:
    """Build the time slider data: one numbered frame per month, with states ranked by sales."""
    frames = animation_frames(
        sales_by_month_and_state(open_shop(spark, source)),
        "month",
        "state",
        "total_sales",
    )
    return frames.select(
        month_label("month").alias("month"),
        "state",
        "total_sales",
        "frame",
        F.col("rank").alias("state_rank"),
    ).orderBy("frame", "state_rank")


def cumulative_state_frames(spark: SparkSession, source: Source) -> DataFrame:
    """Build bar chart race frames with cumulative sales, rank and rank change for every state and month."""
    filled = fill_missing_months(
        sales_by_month_and_state(open_shop(spark, source)),
        "month",
        "total_sales",
        ["state"],
    )
    state_window = Window.partitionBy("state").orderBy("month")
    cumulative = filled.withColumn(
        "running_sales", F.sum("total_sales").over(state_window).cast(MONEY_TOTAL_TYPE)
    )
    return rank_within_period(cumulative, "month", "state", "running_sales").select(
        month_label("month").alias("month"),
        "state",
        "total_sales",
        "running_sales",
        F.col("rank").alias("state_rank"),
        (F.lag("rank").over(state_window) - F.col("rank")).alias("rank_change"),
    )


def monthly_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales for every calendar month with month-over-month and year-over-year growth and a moving average."""
    series = fill_missing_months(
        sales_by_month(open_shop(spark, source)), "month", "total_sales"
    )
    sales = F.col("total_sales")
    month_window = Window.orderBy("month")
    rolling_window = month_window.rowsBetween(1 - MOVING_MEAN_MONTHS, Window.currentRow)

    def compute_growth(lag_months: int) -> Column:
        prior_sales = F.lag(sales, lag_months).over(month_window)
        return percent_of(sales - prior_sales, prior_sales)

    moving_mean = F.sum(sales).over(rolling_window).cast("double") / MOVING_MEAN_MONTHS
    return series.select(
        month_label("month").alias("month"),
        "total_sales",
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        F.when(
            F.count("*").over(rolling_window) == MOVING_MEAN_MONTHS, moving_mean
        ).alias("moving_mean"),
    )


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate item counts, distinct order counts and sales by month, state and category, with all subtotals.

    ``level`` is the grouping ID, a bitmask of rolled-up dimensions: 4 for month, 2 for state and 1 for category.

    A distinct count would shuffle every order once per level. Instead, one row per order is
    flagged for each subtotal the order belongs to, and the flags are summed like any other measure.
    """
    shop = open_shop(spark, source)

    def is_first_row(order_by: list[str], *partition_by: str) -> Column:
        # An order has at most one row per month and state, or per label, so these window partitions are small.
        return (
            F.row_number().over(
                Window.partitionBy("order_id", *partition_by).orderBy(*order_by)
            )
            == 1
        )

    orders = order_places(
        shop.orders.withColumn("month", truncate_to_month("purchased_at")), shop
    ).withColumns(
        {
            "first_in_month": is_first_row(["state"], "month"),
            "first_in_state": is_first_row(["month"], "state"),
            "first_place": is_first_row(["month", "state"]),
        }
    )
    order_category_totals = (
        salted_join(shop.items, product_labels(shop), "product_id")
        .groupBy("order_id", "category_name")
        .agg(
            F.sum("label_rows").alias("n_items"),
            F.sum(F.col("price") * F.col("label_rows")).alias("sales"),
        )
        .withColumn("first_category", is_first_row(["category_name"]))
    )
    flags_by_level = [
        month_state_flag & category_flag
        for month_state_flag in (
            F.lit(True),
            F.col("first_in_month"),
            F.col("first_in_state"),
            F.col("first_place"),
        )
        for category_flag in (F.lit(True), F.col("first_category"))
    ]
    dimensions = ["month", "state", "category_name"]
    base_aggregates = (
        order_category_totals.join(orders, "order_id")
        .groupBy(*dimensions)
        .agg(
            F.sum(F.col("n_items") * F.col("order_rows")).alias("n_items"),
            F.sum(F.col("sales") * F.col("order_rows")).alias("sales"),
            F.array(*map(F.count_if, flags_by_level)).alias("marks"),
        )
    )
    order_counts = F.array(
        *(F.sum(F.col("marks")[level]) for level in range(len(flags_by_level)))
    )
    return (
        base_aggregates.withColumn("month", month_label("month"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("n_items").alias("n_items"),
            order_counts.alias("marks"),
            total("sales").alias("total_sales"),
        )
        .select(
            "level",
            *dimensions,
            "n_items",
            F.get("marks", "level").alias("n_orders"),
            "total_sales",
        )
    )
