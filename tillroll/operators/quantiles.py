"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here they are range partitioned
into blocks of roughly equal size, regardless of their distribution. Cumulative block counts locate each
target rank, and only the blocks containing one are sorted. NaN is the largest value, as in Spark's sort order.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.joins import attach
from tillroll.operators.ranking import RANGE_ID_COLUMN, assign_range_ids
from tillroll.operators.weights import value_counts


def quantile_bounds(counts: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    """Return ``n_values``, ``min_value``, ``max_value`` and a struct per named quantile for each ``value_counts`` group.

    Quantile p lies at position ``p * (n - 1)`` of the n sorted values. Its struct holds the values
    ``below`` and ``above`` that position, in their original type, and the interpolation weight
    ``share``. Use ``interpolate_quantile`` or ``midpoint`` to convert it to a number.
    """
    if not all(0 <= probability <= 1 for probability in probabilities.values()):
        raise ValueError("fractions must lie between 0 and 1")
    group_cols = [name for name in counts.columns if name not in ("value", "weight")]
    partitioned_counts = assign_range_ids(
        counts, [*group_cols, "value"]
    ).withColumnRenamed(RANGE_ID_COLUMN, "block")

    max_rank = F.col("n_values") - 1
    positions = {
        name: F.lit(Decimal(str(probability))) * max_rank
        for name, probability in probabilities.items()
    }
    ranks = {
        name: (F.floor(position).cast("long"), F.ceil(position).cast("long"))
        for name, position in positions.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (F.col("before") <= rank) & (rank < F.col("before") + F.col("weight"))

    group_window = Window.partitionBy(*group_cols)
    target_blocks = (
        partitioned_counts.groupBy(*group_cols, "block")
        .agg(
            F.sum("weight").alias("weight"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .select(
            *group_cols,
            "block",
            "weight",
            _preceding_weight(group_window.orderBy("block")).alias("before"),
            F.sum("weight").over(group_window).alias("n_values"),
            F.min("least").over(group_window).alias("min_value"),
            F.max("greatest").over(group_window).alias("max_value"),
        )
        .filter(
            reduce(
                operator.or_,
                (contains_rank(rank) for pair in ranks.values() for rank in pair),
            )
        )
        .drop("weight")
    )
    block_window = Window.partitionBy(*group_cols, "block").orderBy("value")
    bounds = [
        F.struct(
            F.max(F.when(contains_rank(lower_rank), F.col("value"))).alias("below"),
            F.max(F.when(contains_rank(upper_rank), F.col("value"))).alias("above"),
            (max_rank * float(probabilities[name]) - lower_rank).alias("share"),
        ).alias(name)
        for name, (lower_rank, upper_rank) in ranks.items()
    ]
    return (
        attach(partitioned_counts, target_blocks, [*group_cols, "block"])
        .withColumn("before", F.col("before") + _preceding_weight(block_window))
        .groupBy(*group_cols, "n_values", "min_value", "max_value")
        .agg(*bounds)
    )


def exact_quantiles(
    rows: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``quantile_bounds`` over a column's non-null values and interpolate each quantile to a double."""
    bounds = quantile_bounds(
        value_counts(rows, F.col(value_col), group_cols, weight), probabilities
    )
    return bounds.withColumns(
        {name: interpolate_quantile(name) for name in probabilities}
    )


def interpolate_quantile(bounds_col: str) -> Column:
    """Return the quantile as a double, interpolating linearly between its bounds as Spark's ``percentile`` does."""
    lower, upper, fraction = (
        F.col(bounds_col)[field].cast("double") for field in ("below", "above", "share")
    )
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def midpoint(bounds_col: str) -> Column:
    """Return the median from the bounds of the 0.5 quantile. The result is exact for decimal values."""
    return (F.col(bounds_col)["below"] + F.col(bounds_col)["above"]) * F.lit(
        Decimal("0.5")
    )


def _preceding_weight(window: WindowSpec) -> Column:
    return F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("weight")
