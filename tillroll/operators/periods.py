"""Monthly time series: range filtering, gap filling and animation frames for a time slider."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, calendar_months_between
from tillroll.operators.joins import attach, salted_join
from tillroll.workspace import materialize


def filter_month_range(
    rows: DataFrame, time_col: str, start_month: str, end_month: str
) -> DataFrame:
    """Keep rows whose ``time_col`` falls in ``start_month`` through ``end_month`` (``YYYY-MM``, inclusive).

    The bounds are constants, so the filter is pushed down to the scan.
    """
    return rows.filter(
        (F.col(time_col) >= month_start(start_month))
        & (F.col(time_col) < month_start(end_month, months_later=1))
    )


def rank_within_period(
    rows: DataFrame, period_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` within each period, by ``value_col`` descending with nulls first and ties broken by key."""
    window = Window.partitionBy(period_col).orderBy(
        F.desc_nulls_first(value_col), F.asc_nulls_last(key_col)
    )
    return rows.withColumn("rank", F.row_number().over(window))


def animation_frames(
    rows: DataFrame, period_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Add ``rank`` within each period and ``frame``, a 1-based index of the periods present in the data."""
    ranked = rank_within_period(rows, period_col, key_col, value_col)
    # Filter on rank 1 instead of selecting distinct periods so that both branches reuse the upstream shuffles.
    frame = F.row_number().over(Window.orderBy(F.asc_nulls_last(period_col)))
    return attach(
        ranked,
        ranked.filter(F.col("rank") == 1).select(period_col, frame.alias("frame")),
        [period_col],
    )


def fill_missing_months(
    series: DataFrame, month_col: str, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps so that each group has a row for every month in the series' overall range; ``value_col`` defaults to 0.

    ``month_col`` must contain the first day of each month.
    """
    series = materialize(series)
    bounds = series.agg(
        F.min(month_col).alias("_first"), F.max(month_col).alias("_last")
    )
    group_bounds = (
        attach(series.select(*group_cols).distinct(), bounds) if group_cols else bounds
    )
    month_offsets = group_bounds.withColumn(
        "_step",
        F.explode(F.sequence(F.lit(0), calendar_months_between("_first", "_last"))),
    )
    date_spine = month_offsets.select(
        *group_cols, F.add_months("_first", F.col("_step")).alias(month_col)
    )
    filled = salted_join(
        date_spine, series, [*group_cols, month_col], "left", null_safe=True
    )
    return filled.withColumn(value_col, F.zeroifnull(value_col))
