"""Duplicate detection for large sets of mostly unique keys. Uses only DataFrame functions.

Counting would need a hash table entry and a shuffled row for every key. Instead, keys are shuffled in arrays: each
task hashes its bucket's keys into cells. Once a cell's arrays are concatenated and sorted, duplicates are adjacent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import evaluate_once
from tillroll.session import changed_settings
from tillroll.workspace import materialize

_CELLS_PER_BUCKET = 8
_AGG_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def repartition_by_bucket(rows: DataFrame, key_col: str, n_buckets: int) -> DataFrame:
    """Add the bucket column ``lot`` (``key_col`` modulo ``n_buckets``) and repartition to one partition per bucket."""
    return rows.withColumn(
        "lot", F.pmod(key_col, F.lit(n_buckets)).cast("int")
    ).repartitionById(n_buckets, "lot")


def find_duplicate_keys(
    bucketed_df: DataFrame, key_col: str, n_buckets: int
) -> DataFrame:
    """Materialize the non-null values that occur more than once in the long column ``key_col``.

    Input must come from ``repartition_by_bucket``. A task holds a bucket in memory, so aim for about a million keys each.
    """
    keys = F.col("keys")
    n_cells = n_buckets * _CELLS_PER_BUCKET
    cell = F.pmod(F.xxhash64(key_col), F.lit(n_cells)).alias("cell")
    grouped_df = bucketed_df.groupBy("lot", cell).agg(
        F.collect_list(key_col).alias("keys")
    )
    # Two copies are enough to detect a duplicate, so cap hot keys to limit skew.
    is_skewed = F.size(keys) > 2 * F.size(F.array_distinct(keys))
    sorted_keys = F.col("in_order")
    capped_keys = F.filter(
        sorted_keys, lambda value, i: ~value.eqNullSafe(F.get(sorted_keys, i + 2))
    )
    capped_df = grouped_df.withColumn(
        "in_order", evaluate_once(F.when(is_skewed, F.sort_array(keys)))
    )
    capped_df = capped_df.select("cell", F.coalesce(capped_keys, keys).alias("keys"))

    cells_df = (
        repartition_by_bucket(capped_df, "cell", n_buckets)
        .groupBy("lot", "cell")
        .agg(F.collect_list(keys).alias("keys"))
    )
    cells_df = cells_df.select(
        evaluate_once(F.sort_array(F.flatten(keys))).alias("keys")
    )
    duplicate_keys = F.filter(keys, lambda value, i: value == F.get(keys, i + 1))
    with changed_settings(
        bucketed_df.sparkSession, {_AGG_FALLBACK_THRESHOLD_KEY: str(n_cells + 1)}
    ):
        return materialize(
            cells_df.select(F.explode(F.array_distinct(duplicate_keys)).alias(key_col))
        )
