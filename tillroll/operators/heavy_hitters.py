"""Find a column's most frequent values in a single pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The error of a frequent-items sketch that tracks t values is at most this factor times row count / t.
_ERROR_FACTOR = 3.5 * 0.75

# Pre-merge sketches in this many groups so that no single task merges those of all input partitions.
_MERGE_GROUPS = 256


def heavy_hitters(
    rows: DataFrame, column: str, min_support: float, error: float
) -> DataFrame:
    """Return the frequent values of ``column`` with a count ``estimate`` and the exact ``total`` of non-null rows.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below
    ``min_support - 2 * error``. Each estimate is within ``error * total`` of the true count.
    """
    if not 0 < 3 * error <= min_support:
        raise ValueError("error must be above 0 and at most a third of min_share")
    max_tracked = F.lit(math.ceil(_ERROR_FACTOR / error))
    max_results = F.lit(math.ceil(1 / (min_support - 2 * error)))
    # Group by a constant so empty input yields no rows; a global aggregate would fail on its empty sketch.
    merged = (
        rows.filter(F.col(column).isNotNull())
        .withColumn("_merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", column, max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    return (
        merged.select(
            F.inline(F.call_function("approx_top_k_estimate", "sketch", max_results)),
            "total",
        )
        .filter(F.col("count") >= F.col("total") * (min_support - error))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"), "total")
    )
