"""Market basket analysis: order size, order value and products bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import MONEY_TOTAL_TYPE
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import Baskets, find_frequent_pairs
from tillroll.operators.joins import salted_join
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.weights import tally
from tillroll.plans.lookups import delivered_orders, product_labels
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize


def basket_size_vs_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the item count and total price of each delivered order, including only known products."""
    shop = open_shop(spark, source)
    baskets = _basket_totals(shop, shop.items, F.lit(1))
    return baskets.join(
        tally(delivered_orders(shop), "order_id", count="order_rows"), "order_id"
    ).select(
        (F.col("n_items") * F.col("order_rows")).alias("product_count"),
        (F.col("value") * F.col("order_rows"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_order_value"),
    )


def basket_points(shop: Shop, items: DataFrame) -> DataFrame:
    """Compute the ``basket_size_vs_value`` metrics from an existing ``get_order_items`` result."""
    return _basket_totals(shop, items, F.col("order_rows")).select(
        F.col("n_items").alias("product_count"),
        F.col("value").cast(MONEY_TOTAL_TYPE).alias("total_order_value"),
    )


def _basket_totals(shop: Shop, items: DataFrame, item_weight: Column) -> DataFrame:
    matched_items = salted_join(
        items, tally(shop.products, "product_id", count="product_rows"), "product_id"
    )
    weight = item_weight * F.col("product_rows")
    return matched_items.groupBy("order_id").agg(
        F.sum(weight).alias("n_items"), F.sum(F.col("price") * weight).alias("value")
    )


def basket_value_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return box plot statistics of order value per basket size, for when ``basket_size_vs_value`` is too large to plot."""
    quartiles = {"q1_value": 0.25, "median_value": 0.5, "q3_value": 0.75}
    value_stats = exact_quantiles(
        basket_size_vs_value(spark, source),
        "total_order_value",
        quartiles,
        ["product_count"],
    )
    return value_stats.select(
        "product_count",
        F.col("n_values").alias("n_orders"),
        "min_value",
        *quartiles,
        "max_value",
    )


def product_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their ``lift`` (observed over expected count)."""
    baskets = Baskets.of(open_shop(spark, source).items, "order_id", "product_id")
    orders_per_product = tally(baskets.members, "item", count="orders")
    pairs = find_frequent_pairs(baskets).toDF("product_a", "product_b", "n_orders")
    for side in ("a", "b"):
        pairs = salted_join(
            pairs,
            orders_per_product.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    product_of_marginals = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn(
        "lift", F.col("n_orders") * float(baskets.count) / product_of_marginals
    )


def product_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each sold product to its connected component in the ``product_pairs`` graph.

    The group ID is the component's smallest product ID. An unpaired product forms its own group.
    """
    items = open_shop(spark, source).items
    edges = find_frequent_pairs(Baskets.of(items, "order_id", "product_id"))
    components = connected_components(edges, "item_a", "item_b").withColumnRenamed(
        "node", "product_id"
    )
    return (
        items.select("product_id")
        .dropna()
        .distinct()
        .join(components, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("component", "product_id").alias("group_id"),
            F.coalesce("component_size", F.lit(1)).alias("group_size"),
        )
    )


def frequent_category_sets(
    spark: SparkSession,
    source: Source,
    min_orders: int = 10,
    min_support: float = 0.001,
) -> DataFrame:
    """Find frequent itemsets of category labels, of any size, that meet both ``min_orders`` and ``min_support``."""
    shop = open_shop(spark, source)
    labels = product_labels(shop).filter(F.col("category_name").isNotNull())
    # The collected set is bounded by the number of labels, however many items an order has.
    baskets = materialize(
        salted_join(
            shop.items.filter(F.col("order_id").isNotNull()), labels, "product_id"
        )
        .groupBy("order_id")
        .agg(F.collect_set("category_name").alias("items"))
        .select("items")
    )
    n_baskets = max(baskets.count(), 1)
    min_count = max(min_orders, math.ceil(n_baskets * Fraction(str(min_support))), 1)
    # FP-growth rounds minSupport up to a count, so subtract 0.5 to guard against floating-point error.
    model = FPGrowth(minSupport=min((min_count - 0.5) / n_baskets, 1.0)).fit(
        baskets.filter(F.lit(min_count <= n_baskets))
    )
    return model.freqItemsets.select(
        F.array_join(F.sort_array("items"), " + ").alias("categories"),
        F.array_size("items").alias("set_size"),
        F.col("freq").alias("n_orders"),
        (F.col("freq") / n_baskets).alias("support"),
    )
