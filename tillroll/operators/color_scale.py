"""Three-colour scales in the style of spreadsheet conditional formatting."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StructType

from tillroll.operators.joins import attach
from tillroll.operators.quantiles import midpoint, quantile_bounds
from tillroll.operators.weights import value_counts

# The colours of a column's minimum, median and maximum, as RRGGBB.
MIN_COLOR = "AA0000"
MEDIAN_COLOR = "FFFF00"
MAX_COLOR = "00AA00"

ANCHORS = ("min_value", "median_value", "max_value")
ANCHOR_COLORS = {
    "min_color": MIN_COLOR,
    "median_color": MEDIAN_COLOR,
    "max_color": MAX_COLOR,
}


def get_numeric_columns(schema: StructType, skip: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding those in ``skip``."""
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, NumericType) and field.name not in skip
    ]


def compute_column_anchors(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Apply ``compute_cell_anchors`` to the given columns, defaulting to all numeric columns."""
    columns = get_numeric_columns(rows.schema) if columns is None else columns
    return compute_cell_anchors(unpivot_columns(rows, columns), columns)


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Unpivot one or more columns into ``column_name`` (with ``prefix`` prepended) and ``cell`` (cast to double)."""
    numeric_df = rows.select(
        *(F.col(f"`{name.replace('`', '``')}`").cast("double") for name in columns)
    )
    return numeric_df.toDF(*(prefix + name for name in columns)).unpivot(
        [], None, "column_name", "cell"
    )


def compute_cell_anchors(
    cells: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``column_name``, ``n_values`` and the exact minimum, median and maximum for each of ``columns``.

    ``cells`` must contain ``column_name`` and ``cell``. Nulls are ignored, NaN is the largest value, and a
    column with no values has null anchors.
    """
    stats = quantile_bounds(
        value_counts(cells, F.col("cell"), ["column_name"], weight), {"median": 0.5}
    )
    stats = stats.withColumn("median_value", midpoint("median"))
    column_names = F.explode(F.lit(list(columns)).cast("array<string>")).alias(
        "column_name"
    )
    all_stats = (
        cells.sparkSession.range(1, numPartitions=1)
        .select(column_names)
        .join(stats, "column_name", "left")
    )
    return all_stats.select(
        "column_name",
        F.zeroifnull("n_values").alias("n_values"),
        *(F.col(name).cast("double") for name in ANCHORS),
    )


def color_scale(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``<column>_scale`` and ``<column>_color`` for the given columns, defaulting to all numeric columns.

    The scale is piecewise linear: 0 at the column's minimum, 0.5 at its median and 1 at its
    maximum. Null cells stay null.
    """
    scaled = rows
    for column in get_numeric_columns(rows.schema) if columns is None else columns:
        scaled = add_color_scale_from_counts(
            scaled, column, value_counts(rows, F.col(column))
        )
    return scaled


def add_color_scale_from_counts(
    rows: DataFrame, column: str, counts: DataFrame
) -> DataFrame:
    """Apply ``color_scale`` to one column using its precomputed ``value_counts``."""
    data_type = rows.schema[column].dataType

    def to_unscaled(value: Column) -> Column:
        # A decimal's unscaled value is an integer, so rounding ties stay exact in double arithmetic.
        value = value.cast("double")
        return (
            F.rint(value * 10.0**data_type.scale)
            if isinstance(data_type, DecimalType)
            else value
        )

    anchors = quantile_bounds(counts, {"median": 0.5}).select(
        to_unscaled(F.col("min_value")).alias("_low"),
        (
            (to_unscaled(F.col("median.below")) + to_unscaled(F.col("median.above")))
            / 2
        ).alias("_middle"),
        to_unscaled(F.col("max_value")).alias("_high"),
    )
    cell, low, median, high = (F.col(name) for name in ("_cell", *anchors.columns))
    scale_position = (
        F.when(cell < median, 0.5 * (cell - low) / (median - low))
        .when(cell > median, 0.5 + 0.5 * (cell - median) / (high - median))
        .when(cell == median, 0.5)
    )
    color = (
        F.when(
            cell < median,
            _interpolate_color(MIN_COLOR, MEDIAN_COLOR, cell - low, median - low),
        )
        .when(
            cell > median,
            _interpolate_color(MEDIAN_COLOR, MAX_COLOR, cell - median, high - median),
        )
        .when(cell == median, MEDIAN_COLOR)
    )
    with_anchors = attach(rows.withColumn("_cell", to_unscaled(F.col(column))), anchors)
    return with_anchors.select(
        *rows.columns,
        scale_position.alias(f"{column}_scale"),
        color.alias(f"{column}_color"),
    )


def _interpolate_color(start: str, end: str, offset: Column, span: Column) -> Column:
    """Interpolate from ``start`` to ``end`` at fraction ``offset / span``, rounding each channel half up."""
    rgb = F.lit(0)
    for start_channel, end_channel in zip(bytes.fromhex(start), bytes.fromhex(end)):
        rgb = (
            rgb * 256
            + start_channel
            + F.floor(
                (offset * (2 * (end_channel - start_channel)) + span) / (span * 2)
            )
        )
    return F.lpad(F.hex(rgb), 6, "0")
