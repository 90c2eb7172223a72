"""Least-squares regression and correlation from exact sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import divide_half_up


def fit_line_from_sums(sums: DataFrame) -> DataFrame:
    """Add the ``slope``, ``intercept`` and Pearson ``correlation`` for the regression of y on x.

    ``sums`` has ``n``, ``x``, ``y``, ``xx``, ``xy`` and ``yy``: the number of integer points and the
    decimal sums of their coordinates and products. The sums are centered on the integers nearest the
    means before casting to double, which avoids catastrophic cancellation and detects zero variance exactly.
    All three results are null if x is constant. The correlation is also null if y is constant.
    """
    n = F.col("n").cast("decimal(38,0)")
    rounded_means = {f"_centre_{axis}": divide_half_up(F.col(axis), n) for axis in "xy"}
    remainders = {
        f"_rest_{axis}": F.col(axis) - F.col(f"_centre_{axis}") * n for axis in "xy"
    }

    def compute_co_moment(a: str, b: str) -> Column:
        centered_sum = (
            F.col(a + b)
            - F.col(f"_centre_{a}") * F.col(b)
            - F.col(f"_centre_{b}") * F.col(f"_rest_{a}")
        )
        return centered_sum.cast("double") - (
            F.col(f"_rest_{a}") * F.col(f"_rest_{b}")
        ).cast("double") / F.col("n")

    xx = compute_co_moment("x", "x")
    xy = compute_co_moment("x", "y")
    yy = compute_co_moment("y", "y")
    slope = F.try_divide(xy, xx)
    return (
        sums.withColumns(rounded_means)
        .withColumns(remainders)
        .select(
            *sums.columns,
            slope.alias("slope"),
            (
                (F.col("y").cast("double") - slope * F.col("x").cast("double"))
                / F.col("n")
            ).alias("intercept"),
            F.try_divide(xy, F.sqrt(xx * yy)).alias("correlation"),
        )
    )
