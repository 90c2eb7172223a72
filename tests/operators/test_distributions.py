"""Test histograms, quantiles, color scales, outlier trimming and trend lines against Python reference results."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import LARGE_DATA_CONF, get_max_task_share
from tillroll.operators.color_scale import color_scale, compute_column_anchors
from tillroll.operators.histogram import bins_in_range, histogram
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.trendline import fit_line_from_sums
from tillroll.operators.trimming import trim_outliers
from tillroll.session import create_isolated_session
from tillroll.workspace import observed_steps

rng = random.Random(3)

SAMPLES = {
    "on edges": [step / 100 for step in range(101)],
    "constant": [5.0, 5.0],
    "single": [-3.0],
    "both signs": [rng.gauss(0, 1e4) for _ in range(300)],
    "narrow": [1e9 + rng.randrange(50) / 100 for _ in range(200)],
    None: [2.5] * 100 + [round(rng.lognormvariate(4, 2), 2) for _ in range(200)],
}


def create_grouped_df(spark, samples, data_type="double"):
    rows = [
        (group, value) for group, values in samples.items() for value in [*values, None]
    ]
    return spark.createDataFrame(
        [*rows, ("only nulls", None)], f"g string, x {data_type}"
    )


@pytest.mark.parametrize("bins", [1, 7, 50])
def test_histogram_matches_numpy(spark, bins):
    expected = []
    for group, values in SAMPLES.items():
        counts, edges = (array.tolist() for array in np.histogram(values, bins))
        expected += [
            (group, index, edges[index], edges[index + 1], counts[index])
            for index in range(bins)
        ]
    assert set(
        rows_of(histogram(create_grouped_df(spark, SAMPLES), "x", bins, ["g"]))
    ) == set(expected)


def test_range_filter_preserves_bin_edges_and_counts(spark):
    bins_df = histogram(create_grouped_df(spark, {"a": [0.0, 10.0, 1000.0]}), "x", 50)
    assert rows_of(bins_df.filter("n_values > 0")) == [
        (0, 0.0, 20.0, 2),
        (49, 980.0, 1000.0, 1),
    ]
    assert rows_of(bins_in_range(bins_df, 0, 500)) == rows_of(bins_df)[:25]


def test_quantiles_match_numpy(spark):
    probabilities = {
        "least": 0,
        "tenth": 0.1,
        "median": 0.5,
        "tail": 0.99,
        "greatest": 1,
    }
    expected = [
        (
            group,
            len(values),
            min(values),
            max(values),
            *np.quantile(values, list(probabilities.values())).tolist(),
        )
        for group, values in SAMPLES.items()
    ]
    assert_same_rows(
        exact_quantiles(create_grouped_df(spark, SAMPLES), "x", probabilities, ["g"]),
        expected,
    )


def test_weighted_quantiles_stay_exact_beyond_double_precision(spark):
    large_weight = 2**60
    df = spark.createDataFrame(
        [(1, large_weight), (2, 1), (3, large_weight), (99, 0)], "x int, w long"
    )
    assert rows_of(exact_quantiles(df, "x", {"median": 0.5}, weight="w")) == [
        (2 * large_weight + 1, 1, 3, 2.0)
    ]


def test_computes_anchors_for_every_numeric_column(spark):
    df = spark.createDataFrame(
        [("a", v, None, True) for v in (1, 2, 3, 10, None)],
        "t string, x int, `no.value` double, b boolean",
    )
    assert_same_rows(
        compute_column_anchors(df),
        [("x", 4, 1.0, 2.5, 10.0), ("no.value", 0, None, None, None)],
    )


def test_color_channels_round_half_up(spark):
    cents = list(range(1021))
    df = spark.createDataFrame(
        [(Decimal(c) / 100,) for c in cents] + [(None,)], "x decimal(12,2)"
    )

    def interpolate_color(c):
        red = (170, 0)
        yellow = (255, 255)
        green = (0, 170)
        start, end, fraction = (
            (red, yellow, Fraction(c, 510))
            if c < 510
            else (yellow, green, Fraction(c - 510, 510))
        )
        return (
            "".join(
                f"{math.floor(a + (b - a) * fraction + Fraction(1, 2)):02X}"
                for a, b in zip(start, end)
            )
            + "00"
        )

    assert_same_rows(
        color_scale(df),
        [(Decimal(c) / 100, c / 1020, interpolate_color(c)) for c in cents]
        + [(None, None, None)],
    )


def test_columns_are_scaled_independently(spark):
    df = spark.createDataFrame(
        [(1.0, 4), (2.0, 4), (9.0, 4)], "x double, constant long"
    )
    colors_df = color_scale(df).select("x_color", "constant_color")
    assert_same_rows(
        colors_df, [("AA0000", "FFFF00"), ("FFFF00", "FFFF00"), ("00AA00", "FFFF00")]
    )


def reference_trim_outliers(values):
    remaining, n_passes = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((x - mean) ** 2 for x in remaining) / len(remaining)
        inliers = [x for x in remaining if (x - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            return (
                len(values),
                len(remaining),
                min(remaining),
                max(remaining),
                float(mean),
                n_passes,
            )
        remaining, n_passes = inliers, n_passes + 1


@pytest.mark.parametrize("max_blocks", [4, 2**18])
def test_trimming_matches_brute_force_for_any_block_count(spark, max_blocks):
    samples = {
        "exactly three deviations": [0] * 9 + [10],
        "just over": [0] * 10 + [10],
        "constant": [7, 7],
        "huge": [10**12 - rng.randrange(5) for _ in range(50)] + [-(10**12)],
        None: [int(rng.lognormvariate(6, 0.8)) - 300 for _ in range(400)],
    }
    trimmed_df = trim_outliers(
        create_grouped_df(spark, samples, "long"), "x", ["g"], max_blocks=max_blocks
    )
    assert_same_rows(
        trimmed_df,
        [
            (group, *reference_trim_outliers(values))
            for group, values in samples.items()
        ],
    )


def test_trend_line_handles_large_offsets_and_constant_values(spark):
    offset = 10**11
    points = {
        "line": [(offset + i, offset - 3 * i) for i in range(5)],
        "flat": [(1, 7), (2, 7)],
        "upright": [(offset, 1), (offset, 2)],
    }
    rows = [
        (g, Decimal(x), Decimal(y)) for g, pairs in points.items() for x, y in pairs
    ]
    terms = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}
    grouped = spark.createDataFrame(
        rows, "g string, x decimal(12,0), y decimal(12,0)"
    ).groupBy("g")
    lines_df = fit_line_from_sums(
        grouped.agg(
            *(F.expr(f"sum({term})").alias(name) for name, term in terms.items())
        )
    )
    expected = [
        ("line", -3.0, 4.0 * offset, -1.0),
        ("flat", 0.0, 7.0, None),
        ("upright", None, None, None),
    ]
    assert_same_rows(
        lines_df.select("g", "slope", "intercept", "correlation"), expected
    )


def test_nan_sorts_as_largest_value(spark):
    df = spark.createDataFrame(
        [(float(x),) for x in (1, 2, 3, 4, 5, "nan", "nan", "-inf", "inf")], "x double"
    )
    [(_, n_values, minimum, median, maximum)] = compute_column_anchors(df).collect()
    assert (n_values, minimum, median) == (9, -math.inf, 4) and math.isnan(maximum)


def test_narrow_value_range_does_not_cause_partition_skew(spark):
    timestamps_df = create_isolated_session(spark, LARGE_DATA_CONF).range(
        1_700_000_000, 1_700_050_001, numPartitions=2
    )
    task_shares = []
    with observed_steps(lambda df: task_shares.append(get_max_task_share(df))):
        assert (
            exact_quantiles(timestamps_df, "id", {"median": 0.5}).first().median
            == 1_700_025_000
        )
    assert max(task_shares) < 0.2
