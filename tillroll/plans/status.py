"""Distribution of orders by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.shares import (
    MIN_PERCENT,
    group_minor_keys,
    share_labels,
    share_of_total,
)
from tillroll.operators.weights import tally
from tillroll.sources.shop import Source, open_shop


def count_statuses(orders: DataFrame) -> DataFrame:
    """Return the row count per ``status`` as ``status_count``, unsorted."""
    return tally(orders, "status", count="status_count")


def order_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count order rows per status, sorted by descending count."""
    return _sort_by_count_desc(count_statuses(open_shop(spark, source).orders))


def status_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of order rows per status, sorted by descending count."""
    return _sort_by_count_desc(
        share_of_total(count_statuses(open_shop(spark, source).orders), "status_count")
    )


def status_folded(
    spark: SparkSession, source: Source, min_percent: float = MIN_PERCENT
) -> DataFrame:
    """Return status counts, grouping statuses below ``min_percent`` into a final "Other" row."""
    counts = count_statuses(open_shop(spark, source).orders)
    grouped = group_minor_keys(
        counts, "status", "status_count", min_percent=min_percent
    )
    return grouped.withColumnRenamed("n_keys", "n_statuses").orderBy("position")


def status_labels(
    spark: SparkSession, source: Source, min_percent: float = MIN_PERCENT
) -> DataFrame:
    """Return the status pie chart slices with their display labels."""
    counts = count_statuses(open_shop(spark, source).orders)
    return share_labels(counts, "status", "status_count", min_percent).orderBy(
        "position"
    )


def _sort_by_count_desc(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.desc("status_count"), F.asc_nulls_last("status"))
