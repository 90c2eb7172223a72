"""Product rankings by revenue and units sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label
from tillroll.functions.numbers import percent_of, total
from tillroll.operators.heavy_hitters import heavy_hitters
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import running_total, top_k_per_group
from tillroll.plans.lookups import orders_with_month, order_places
from tillroll.sources.shop import Source, open_shop


def top_products_by_state_month(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue for each month and customer state."""
    shop = open_shop(spark, source)
    items = shop.items.filter(
        F.col("product_id").isNotNull() & F.col("price").isNotNull()
    )
    sales = (
        salted_join(items, order_places(orders_with_month(shop), shop), "order_id")
        .groupBy("month", "state", "product_id")
        .agg(
            total(F.col("price") * F.col("order_rows")).alias("revenue"),
            F.sum("order_rows").alias("n_items"),
        )
    )
    return top_k_per_group(
        sales, ["month", "state"], [F.desc("revenue"), "product_id"], k, "product_rank"
    ).select(
        month_label("month").alias("month"),
        "state",
        "product_rank",
        "product_id",
        "revenue",
        "n_items",
    )


def product_revenue_pareto(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products with positive revenue and add their cumulative share and ABC class.

    A product is class A if higher-ranked products account for less than ``a_percent`` of revenue,
    class B if they account for less than ``b_percent``, and class C otherwise.
    """
    revenues = (
        open_shop(spark, source)
        .items.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(total("price").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    cumulative_revenue = F.col("running_total")
    grand_total = F.col("grand_total")
    prior_scaled = (cumulative_revenue - F.col("revenue")) * 100
    abc_class = (
        F.when(prior_scaled < grand_total * a_percent, "A")
        .when(prior_scaled < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return running_total(revenues, [F.desc("revenue"), "product_id"], "revenue").select(
        "product_id",
        "revenue",
        F.col("rank").alias("product_rank"),
        percent_of(cumulative_revenue, grand_total).alias("cumulative_percent"),
        abc_class.alias("abc_class"),
    )


def approx_top_products(
    spark: SparkSession,
    source: Source,
    min_share: float = 0.0005,
    error: float = 0.0001,
) -> DataFrame:
    """Find products with at least ``min_share`` of all units sold, using approximate counts.

    ``n_items`` is accurate to within ``error * total_items``, so products just below the threshold may appear.
    """
    top_products = heavy_hitters(
        open_shop(spark, source).items, "product_id", min_share, error
    )
    return top_products.withColumnsRenamed(
        {"estimate": "n_items", "total": "total_items"}
    )
