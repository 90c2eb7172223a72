"""Percent-of-total calculations, with small shares grouped into an "Other" bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import percent_of
from tillroll.functions.text import percent_text, plain_text
from tillroll.operators.joins import attach

# The "Other" bucket's label, the percentage below which keys are grouped into it, and the label for null keys.
OTHER = "Other"
MIN_PERCENT = 3
NULL_NAME = "None"


def share_of_total(
    rows: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``percent``: each row's ``value_col`` as a percentage of its group total, or of the grand total."""
    return (
        _with_total(rows, value_col, group_cols)
        .withColumn("percent", _percent(value_col))
        .drop("_total")
    )


def group_minor_keys(
    rows: DataFrame,
    key_col: str,
    value_col: str,
    group_cols: Sequence[str] = (),
    min_percent: float = MIN_PERCENT,
) -> DataFrame:
    """Keep the keys with at least ``min_percent`` of their group total and sum the rest into "Other".

    ``rows`` must have one row per group and key. The result has ``position`` (largest first, "Other"
    last), ``key_col``, ``value_col``, ``percent``, ``is_other`` and ``n_keys``. An existing key named
    "Other" stays separate from the "Other" bucket.
    """
    slices = _aggregate_slices(
        rows, key_col, value_col, group_cols, min_percent, F.count("*").alias("n_keys")
    )
    return slices.select(
        *group_cols, "position", key_col, value_col, "percent", "is_other", "n_keys"
    )


def share_labels(
    rows: DataFrame, key_col: str, value_col: str, min_percent: float = MIN_PERCENT
) -> DataFrame:
    """Return the slices of ``group_minor_keys``, each with a pie chart ``label``.

    The label of the "Other" bucket also lists every key it contains, largest first.
    """
    key_text = F.coalesce(F.col(key_col).cast("string"), F.lit(NULL_NAME))
    value_text = F.concat(
        plain_text(value_col),
        F.lit(" ("),
        percent_text(_percent(value_col)),
        F.lit(")"),
    )
    sortable_line = F.struct(
        -F.col(value_col),
        F.col(key_col).isNull(),
        key_col,
        F.concat(key_text, F.lit(": "), value_text).alias("text"),
    )
    lines = F.sort_array(
        F.collect_list(F.when(F.col("is_other"), sortable_line))
    ).getField("text")
    other_breakdown = F.when(
        F.col("is_other"), F.concat_ws("\n", F.lit("---"), "_lines")
    )
    slices = _aggregate_slices(
        rows, key_col, value_col, (), min_percent, lines.alias("_lines")
    )
    label = F.concat_ws("\n", key_text, value_text, other_breakdown)
    return slices.select(
        "position", key_col, value_col, "percent", "is_other", label.alias("label")
    )


def _aggregate_slices(
    rows: DataFrame,
    key_col: str,
    value_col: str,
    group_cols: Sequence[str],
    min_percent: float,
    extra_agg: Column,
) -> DataFrame:
    if min_percent <= 0:
        raise ValueError("min_percent must be above 0")
    # A group has at most 100 / min_percent + 1 slices, so each window partition is small.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        "is_other", F.desc(value_col), F.asc_nulls_last(key_col)
    )
    slice_name = F.when(F.col("is_other"), OTHER).otherwise(plain_text(key_col))
    return (
        _with_total(rows, value_col, group_cols)
        .withColumn(
            "is_other", F.coalesce(_percent(value_col) < min_percent, F.lit(True))
        )
        .groupBy(*group_cols, "_total", "is_other", slice_name.alias("_slice"))
        .agg(F.sum(value_col).alias("_size"), extra_agg)
        .withColumnsRenamed({"_slice": key_col, "_size": value_col})
        .withColumns(
            {
                "percent": _percent(value_col),
                "position": F.row_number().over(rank_window),
            }
        )
    )


def _with_total(
    rows: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    return attach(
        rows,
        rows.groupBy(*group_cols).agg(F.sum(value_col).alias("_total")),
        group_cols,
    )


def _percent(value_col: str) -> Column:
    return percent_of(F.col(value_col), F.col("_total"))
