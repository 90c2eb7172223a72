"""Aggregate duplicate rows into counts, and expand counts back into rows.

Partial aggregation runs before the shuffle, so even a heavily skewed value is shuffled only
once per task. Joining pre-aggregated rows multiplies the counts instead of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import get_shuffle_parallelism

MAX_INLINE_COPIES = 4
COPIES_PER_CHUNK = 100_000


def tally(rows: DataFrame, *columns: Column | str, count: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row counts in ``count``."""
    return rows.groupBy(*columns).agg(F.count("*").alias(count))


def value_counts(
    rows: DataFrame,
    value: Column,
    group_cols: Sequence[str] = (),
    weight: Column | str | None = None,
) -> DataFrame:
    """Count each non-null value per group, returning ``group_cols``, ``value`` and ``weight``.

    Each input row counts ``weight`` times, or once if no weight is given.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    counts = (
        rows.filter(value.isNotNull())
        .groupBy(*group_cols, value.alias("value"))
        .agg(frequency.alias("weight"))
    )
    return counts.filter(F.col("weight") > 0)


def repeat_rows(
    rows: DataFrame, count: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count`` times and drop that column. ``rows`` is read twice.

    A small input can expand into a very large output, so rows with high counts are split into chunks
    and repartitioned across all tasks before being exploded.
    """
    n_copies = F.col(count)
    inline_rows = rows.filter(n_copies.between(1, MAX_INLINE_COPIES))
    chunk_starts = F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(chunk)))
    chunks = rows.filter(n_copies > MAX_INLINE_COPIES).withColumn("_made", chunk_starts)
    repartitioned_chunks = (
        chunks.repartition(get_shuffle_parallelism(rows.sparkSession), *chunks.columns)
        .withColumn(count, F.least(n_copies - F.col("_made"), F.lit(chunk)))
        .drop("_made")
    )
    return (
        inline_rows.unionByName(repartitioned_chunks)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), n_copies)))
        .drop("_copy", count)
    )
