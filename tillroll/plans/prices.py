"""Item price distributions and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import CENT, MONEY_TYPE, to_cents
from tillroll.operators.histogram import bins_in_range, histogram, overlaps_range
from tillroll.operators.joins import salted_join
from tillroll.operators.quantiles import midpoint, quantile_bounds
from tillroll.operators.trimming import trim_outliers
from tillroll.operators.weights import repeat_rows, tally, value_counts
from tillroll.plans.lookups import delivered_orders
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize

# Bin count and visible axis range of the price chart.
PRICE_BINS = 50
VISIBLE_LOW = 0
VISIBLE_HIGH = 500


def delivered_item_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price of every delivered item with a known product, including nulls and duplicates."""
    return expand_price_counts(_delivered_prices(open_shop(spark, source)))


def count_known_product_prices(
    shop: Shop, items: DataFrame, *product_columns: str
) -> DataFrame:
    """Count the prices of ``items`` with a known product; each row represents ``copies`` joined rows.

    Each product has few distinct prices, so pre-aggregating keeps the join with products small.
    """
    price_counts = items.groupBy("product_id", "price").agg(
        F.sum("order_rows").alias("n_items")
    )
    matched = salted_join(
        price_counts,
        tally(shop.products, "product_id", *product_columns, count="product_rows"),
        "product_id",
    )
    return matched.withColumn("copies", F.col("n_items") * F.col("product_rows"))


def expand_price_counts(prices: DataFrame) -> DataFrame:
    """Expand a ``count_known_product_prices`` result to one row per price occurrence."""
    return repeat_rows(
        materialize(prices.groupBy("price").agg(F.sum("copies").alias("copies"))),
        "copies",
    )


def build_price_histogram(
    prices: DataFrame,
    bins: int = PRICE_BINS,
    low: float = VISIBLE_LOW,
    high: float = VISIBLE_HIGH,
) -> DataFrame:
    """Build the ``price_histogram`` bins from any ``count_known_product_prices`` result."""
    return _price_bins(prices, bins).withColumn("in_range", overlaps_range(low, high))


def _delivered_prices(shop: Shop, *product_columns: str) -> DataFrame:
    items = salted_join(
        shop.items,
        tally(delivered_orders(shop), "order_id", count="order_rows"),
        "order_id",
    )
    return count_known_product_prices(shop, items, *product_columns)


def price_histogram(
    spark: SparkSession,
    source: Source,
    bins: int = PRICE_BINS,
    low: float = VISIBLE_LOW,
    high: float = VISIBLE_HIGH,
) -> DataFrame:
    """Return the histogram of ``delivered_item_prices``; ``in_range`` flags bins between ``low`` and ``high``."""
    return build_price_histogram(
        _delivered_prices(open_shop(spark, source)), bins, low, high
    )


def price_histogram_range(
    spark: SparkSession,
    source: Source,
    bins: int = PRICE_BINS,
    low: float = VISIBLE_LOW,
    high: float = VISIBLE_HIGH,
) -> DataFrame:
    """Return the ``price_histogram`` bins in the visible range. Bin widths are still based on all prices."""
    return bins_in_range(
        _price_bins(_delivered_prices(open_shop(spark, source)), bins), low, high
    )


def price_histogram_by_category(
    spark: SparkSession, source: Source, bins: int = PRICE_BINS
) -> DataFrame:
    """Return a histogram of delivered item prices per category, binned over that category's price range."""
    return _price_bins(
        _delivered_prices(open_shop(spark, source), "category"), bins, "category"
    )


def _price_bins(prices: DataFrame, bins: int, *group_columns: str) -> DataFrame:
    bin_counts = histogram(prices, "price", bins, group_columns, weight="copies")
    return bin_counts.withColumnRenamed("n_values", "n_items")


def price_axis_range(
    spark: SparkSession, source: Source, deviations: int = 3
) -> DataFrame:
    """Derive axis limits for each category from its delivered item prices, excluding outliers.

    Prices more than ``deviations`` standard deviations from the mean are trimmed iteratively until none remain.
    """
    items = _delivered_prices(open_shop(spark, source), "category").withColumn(
        "cents", to_cents(F.col("price"))
    )
    return trim_outliers(
        items, "cents", ["category"], deviations, weight="copies"
    ).select(
        "category",
        F.col("n_values").alias("n_items"),
        "n_kept",
        (F.col("kept_min") * CENT).cast(MONEY_TYPE).alias("axis_min"),
        (F.col("kept_max") * CENT).cast(MONEY_TYPE).alias("axis_max"),
        (F.col("kept_mean") / 100).alias("kept_mean"),
        F.col("n_trims").alias("n_rounds"),
    )


def price_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_items: int = 5
) -> DataFrame:
    """Find likely data entry errors: items priced over ``factor`` times above or below their product's median.

    Only products with at least ``min_items`` priced items and a positive median are checked.
    """
    items = open_shop(spark, source).items.filter(
        F.col("product_id").isNotNull() & F.col("price").isNotNull()
    )
    price = F.col("price")
    median = F.col("median_price")
    medians = (
        quantile_bounds(value_counts(items, price, ["product_id"]), {"median": 0.5})
        .filter(F.col("n_values") >= min_items)
        .withColumn("median_price", midpoint("median").cast("decimal(13,3)"))
        .filter(
            (median > 0)
            & (
                (F.col("max_value") > median * factor)
                | (F.col("min_value") * factor < median)
            )
        )
        .select("product_id", "median_price")
    )
    finding = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        salted_join(items, medians, "product_id")
        .select(
            "order_id",
            "product_id",
            "seller_id",
            "price",
            "median_price",
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )
