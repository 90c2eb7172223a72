"""Iterative outlier removal (sigma clipping) using exact integer arithmetic.

Spark aggregates each group's remaining values into a bounded number of blocks. One task then iterates
on those aggregates while the clipping bounds fall between blocks. When a bound falls inside a block, Spark
re-aggregates the narrower range. Most groups converge in one or two passes, however many iterations they need.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import integer_divide
from tillroll.operators.joins import attach
from tillroll.operators.reshape import union_all
from tillroll.operators.weights import value_counts
from tillroll.workspace import materialize

MAX_BLOCKS = 2**18

_TRIM_STATE_SCHEMA = "n_values long, n_trims int, low long, high long, n_kept long, kept_sum decimal(38,0), settled boolean"


def trim_outliers(
    rows: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    deviations: int = 3,
    weight: str | None = None,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Per group, drop integers more than ``deviations`` standard deviations from the mean until convergence.

    The result has ``n_values``, ``n_kept``, the ``kept_min``, ``kept_max`` and ``kept_mean`` of the
    remaining values, and ``n_trims``, the number of iterations that removed at least one value.
    """
    if deviations < 1:
        raise ValueError("deviations must be at least 1")
    counts = materialize(
        value_counts(rows, F.col(value_col).cast("long"), group_cols, weight)
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    weighted_value = value.cast("decimal(38,0)") * F.col("weight")
    block_id = integer_divide(
        value - low, integer_divide(high - low, F.lit(max_blocks)) + 1
    )
    schema = f"{counts.select(*group_cols).schema.toNullable().toDDL()}, {_TRIM_STATE_SCHEMA}"

    active_groups = counts.groupBy(*group_cols).agg(
        F.sum("weight").alias("n_values"),
        F.lit(0).alias("n_trims"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    converged_dfs = []
    while not converged_dfs or not active_groups.isEmpty():
        blocks = (
            attach(counts, active_groups, group_cols)
            .filter(value.between(low, high))
            .groupBy(*group_cols, "n_values", "n_trims", block_id.alias("block"))
            .agg(
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
                F.sum("weight").alias("n"),
                F.sum(weighted_value).alias("sum"),
                F.sum(weighted_value * value).alias("squares"),
            )
        )
        trim_state = blocks.groupBy(*group_cols, "n_values", "n_trims").applyInPandas(
            _make_block_trimmer(deviations), schema
        )
        trim_state = materialize(trim_state)
        converged_dfs.append(trim_state.filter("settled"))
        active_groups = trim_state.filter(~F.col("settled")).select(
            *active_groups.columns
        )
    return union_all(converged_dfs).select(
        *group_cols,
        "n_values",
        "n_kept",
        low.alias("kept_min"),
        high.alias("kept_max"),
        (F.col("kept_sum").cast("double") / F.col("n_kept")).alias("kept_mean"),
        "n_trims",
    )


def _make_block_trimmer(
    deviations: int,
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Build the per-group ``applyInPandas`` function as a closure, so executors do not need this package installed."""

    def trim(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        *group_key, n_trims = key
        blocks = blocks.sort_values("block")
        block_mins, block_maxes, *moments = (
            [int(x) for x in blocks[c]]
            for c in ("least", "greatest", "n", "sum", "squares")
        )
        start, end = 0, len(block_mins)
        while True:
            n, sum_values, sum_squares = (sum(column[start:end]) for column in moments)
            # x is kept if |n * x - sum_values| <= deviations * sqrt(n * sum_squares - sum_values ** 2).
            threshold = math.isqrt(deviations**2 * (n * sum_squares - sum_values**2))
            low = max(block_mins[start], -((threshold - sum_values) // n))
            high = min(block_maxes[end - 1], (sum_values + threshold) // n)
            has_converged = (low, high) == (block_mins[start], block_maxes[end - 1])
            n_trims += not has_converged
            start, end = bisect_left(block_maxes, low), bisect_right(block_mins, high)
            if has_converged or block_mins[start] < low or block_maxes[end - 1] > high:
                return pd.DataFrame(
                    [
                        (
                            *group_key,
                            n_trims,
                            low,
                            high,
                            n,
                            Decimal(sum_values),
                            has_converged,
                        )
                    ]
                )

    return trim
