"""Equal-width histograms whose edges and counts match ``numpy.histogram``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import attach
from tillroll.operators.weights import value_counts
from tillroll.workspace import materialize


def histogram(
    rows: DataFrame,
    value_col: str,
    n_bins: int,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``bin``, ``lower_edge``, ``upper_edge`` and ``n_values`` for every bin of every group.

    The bins span a group's non-null values, padded by 0.5 on each side if all values are equal. Each bin
    includes its lower edge, and the last also includes its upper edge. Empty bins are included.
    """
    if n_bins < 1:
        raise ValueError("bins must be at least 1")
    counts = materialize(
        value_counts(rows, F.col(value_col).cast("double"), group_cols, weight)
    )
    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = counts.groupBy(*group_cols).agg(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )

    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_width = (high - low) / n_bins

    def get_edge(index: Column) -> Column:
        return F.when(index == n_bins, high).otherwise(index * bin_width + low)

    # Floating-point division can be off by one bin near an edge, so check against the actual edges.
    estimated_bin = F.least(F.floor((value - low) / bin_width), F.lit(n_bins - 1)).cast(
        "int"
    )
    bin_index = (
        F.when(value < get_edge(estimated_bin), estimated_bin - 1)
        .when(
            (value >= get_edge(estimated_bin + 1)) & (estimated_bin < n_bins - 1),
            estimated_bin + 1,
        )
        .otherwise(estimated_bin)
    )
    return (
        attach(counts, ranges, group_cols)
        .groupBy(*group_cols, "low", "high", bin_index.alias("bin"))
        .agg(F.sum("weight").alias("n_values"))
        .groupBy(*group_cols, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "n_values"))).alias(
                "filled_bins"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
        .select(
            *group_cols,
            "bin",
            get_edge(F.col("bin")).alias("lower_edge"),
            get_edge(F.col("bin") + 1).alias("upper_edge"),
            F.zeroifnull(F.try_element_at("filled_bins", "bin")).alias("n_values"),
        )
    )


def overlaps_range(low: float, high: float) -> Column:
    """Return a predicate for bins that overlap the open interval (``low``, ``high``)."""
    return (F.col("upper_edge") > low) & (F.col("lower_edge") < high)


def bins_in_range(bins: DataFrame, low: float, high: float) -> DataFrame:
    """Return the bins that overlap (``low``, ``high``), with edges and counts unchanged."""
    return bins.filter(overlaps_range(low, high))
