from __future__ import annotations

from datetime import date

import pytest

from tests.support.compare import assert_same_rows
from tillroll.operators.periods import (
    animation_frames,
    filter_month_range,
    fill_missing_months,
)

NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


@pytest.fixture
def series(spark):
    rows = [
        (NOVEMBER, "b", 5),
        (NOVEMBER, None, 5),
        (JANUARY, "b", 1),
        (JANUARY, None, None),
    ]
    return spark.createDataFrame(rows, "month date, state string, sales long")


def test_animation_frames_skip_missing_months_and_rank_nulls_as_largest(series):
    frames_df = animation_frames(series, "month", "state", "sales").select(
        "frame", "rank", "state"
    )
    assert_same_rows(frames_df, [(1, 1, "b"), (1, 2, None), (2, 1, None), (2, 2, "b")])


def test_fills_missing_months_for_every_group(series):
    sales = {"b": [5, 0, 1], None: [5, 0, 0]}
    expected = [
        (state, month, n)
        for state in sales
        for month, n in zip([NOVEMBER, DECEMBER, JANUARY], sales[state])
    ]
    assert_same_rows(fill_missing_months(series, "month", "sales", ["state"]), expected)


def test_filters_by_month_range_and_rejects_invalid_month(series):
    assert {
        row.month
        for row in filter_month_range(series, "month", "2023-12", "2024-01").collect()
    } == {JANUARY}
    with pytest.raises(ValueError):
        filter_month_range(series, "month", "2023-13", "2024-01")
