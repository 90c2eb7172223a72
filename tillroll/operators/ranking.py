"""Ranks, running totals and run detection for ordered data too large for one task.

A standard window sends an entire window partition to one task. These operators split the rows into
similarly sized range partitions, compute within each range, and then apply offsets from the other ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.workspace import materialize

RANGE_ID_COLUMN = "_slice"


def top_k_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``k`` up to 1,000, Spark applies the limit before the shuffle, so each task sends at most
    ``k`` rows per group regardless of the group's size.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= k)


def number_within_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``rank_col``. Null keys form their own group."""
    partitioned = assign_range_ids(rows, [*group_cols, *order], n_ranges)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a range's first group can have rows in earlier ranges, so at most one row per range is broadcast.
    offsets = (
        partitioned.groupBy(*group_cols, RANGE_ID_COLUMN)
        .count()
        .withColumn("_rows_before", F.sum("count").over(preceding_window))
    )
    offsets = F.broadcast(offsets.filter(F.col("_rows_before") > 0).drop("count"))
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_cols, RANGE_ID_COLUMN).orderBy(*order)
    )
    return salted_join(
        partitioned, offsets, [*group_cols, RANGE_ID_COLUMN], "left", null_safe=True
    ).select(
        *rows.columns, (F.zeroifnull("_rows_before") + local_row_number).alias(rank_col)
    )


def number_by_chunk_offsets(
    rows: DataFrame,
    group_cols: Sequence[str],
    chunk_col: str,
    position_col: str,
    rank_col: str,
) -> DataFrame:
    """Number rows like ``number_within_groups``, ordered by ``chunk_col`` and ``position_col``.

    Positions must be contiguous within each chunk (such as a file). Only the per-chunk counts are sorted.
    The input is materialized because positions may change each time the plan is evaluated.
    """
    materialized = materialize(rows)
    chunk_stats = materialized.groupBy(*group_cols, chunk_col).agg(
        F.count("*").alias("_rows"), F.max(position_col).alias("_last")
    )
    offset = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(chunk_col)
    ) - F.col("_last")
    offsets = materialize(
        chunk_stats.select(*group_cols, chunk_col, offset.alias("_shift"))
    )
    return salted_join(
        materialized, offsets, [*group_cols, chunk_col], null_safe=True
    ).select(*rows.columns, (F.col(position_col) + F.col("_shift")).alias(rank_col))


def running_total(
    rows: DataFrame,
    order: Sequence[Column | str],
    value_col: str,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` by ``order``, plus the ``running_total`` and ``grand_total`` of ``value_col``."""
    partitioned = assign_range_ids(rows, order, n_ranges)
    preceding_window = Window.orderBy(RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(RANGE_ID_COLUMN)
        .agg(F.count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            RANGE_ID_COLUMN,
            F.zeroifnull(F.sum("_rows").over(preceding_window)).alias("_rows_before"),
            F.zeroifnull(F.sum("_sum").over(preceding_window)).alias("_sum_before"),
            F.sum("_sum").over(Window.partitionBy()).alias("grand_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: there is one offset row per range, bounded by the number of shuffle partitions.
    return partitioned.join(F.broadcast(offsets), RANGE_ID_COLUMN).select(
        *rows.columns,
        (F.col("_rows_before") + F.count("*").over(cumulative_window)).alias("rank"),
        (F.col("_sum_before") + F.sum(value_col).over(cumulative_window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def collapse_runs(
    events: DataFrame,
    key_col: str,
    order: Sequence[str],
    state_cols: Sequence[str],
    n_ranges: int | None = None,
) -> DataFrame:
    """Collapse each key's consecutive events with equal ``state_cols`` (null-safe) into one row per run.

    ``order`` must sort each key's events without ties, and its first column is the event time. Neither
    key nor time may be null. The result has ``key_col``, a 1-based ``version``, ``state_cols``,
    ``valid_from`` and ``valid_to`` (the start of the next run, or null for the last run).
    """
    time_col = order[0]
    partitioned = assign_range_ids(
        events.select(key_col, *order, F.struct(*state_cols).alias("_state")),
        [key_col, *order],
        n_ranges,
    )
    local_window = Window.partitionBy(key_col, RANGE_ID_COLUMN).orderBy(*order)
    runs = (
        partitioned.withColumn(
            "_starts", ~F.col("_state").eqNullSafe(F.lag("_state").over(local_window))
        )
        .filter("_starts")
        .withColumns(
            {
                "_run": F.row_number().over(local_window),
                "_until": F.lead(time_col).over(local_window),
            }
        )
    )
    runs = materialize(runs)
    is_continuation = F.coalesce("_continues", F.lit(False))
    return (
        salted_join(
            runs,
            materialize(_resolve_range_boundaries(runs, key_col, time_col)),
            [key_col, RANGE_ID_COLUMN],
            "left",
        )
        .filter(~is_continuation | (F.col("_run") > 1))
        .select(
            key_col,
            (F.zeroifnull("_runs_before") + F.col("_run") - is_continuation.cast("int"))
            .cast("int")
            .alias("version"),
            "_state.*",
            F.col(time_col).alias("valid_from"),
            F.coalesce("_until", "_next_start").alias("valid_to"),
        )
    )


def _resolve_range_boundaries(
    runs: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Compute the adjustments that merge runs across range boundaries, with at most two rows per range."""
    boundary_keys = runs.groupBy(RANGE_ID_COLUMN).agg(
        F.explode(F.array_distinct(F.array(F.min(key_col), F.max(key_col)))).alias(
            key_col
        )
    )
    boundary_stats = (
        runs.join(F.broadcast(boundary_keys), [key_col, RANGE_ID_COLUMN])
        .groupBy(key_col, RANGE_ID_COLUMN)
        .agg(
            F.count("*").alias("runs"),
            F.min_by("_state", "_run").alias("first_state"),
            F.max_by("_state", "_run").alias("last_state"),
            F.min(time_col).alias("first_start"),
            F.min(F.when(F.col("_run") == 2, F.col(time_col))).alias("second_start"),
        )
    )
    key_window = Window.partitionBy(key_col).orderBy(RANGE_ID_COLUMN)
    is_continuation = F.col("_continues")
    n_new_runs = F.col("runs") - is_continuation.cast("int")
    first_new_start = F.when(is_continuation, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    following_window = (
        Window.partitionBy(key_col)
        .orderBy(F.desc(RANGE_ID_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return boundary_stats.withColumn(
        "_continues",
        F.col("first_state").eqNullSafe(F.lag("last_state").over(key_window)),
    ).select(
        key_col,
        RANGE_ID_COLUMN,
        "_continues",
        F.sum(n_new_runs)
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_runs_before"),
        F.min(first_new_start).over(following_window).alias("_next_start"),
    )


def assign_range_ids(
    rows: DataFrame, order: Sequence[Column | str], n_ranges: int | None = None
) -> DataFrame:
    """Partition rows by ``order`` into similarly sized ranges and add the partition ID as ``RANGE_ID_COLUMN``.

    The result is materialized because Spark resamples the range boundaries each time it evaluates the plan.
    """
    partitioned = (
        rows.repartitionByRange(n_ranges, *order)
        if n_ranges
        else rows.repartitionByRange(*order)
    )
    return materialize(partitioned.withColumn(RANGE_ID_COLUMN, F.spark_partition_id()))
