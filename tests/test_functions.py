from __future__ import annotations

import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows_of
from tillroll.functions import calendar, numbers, text
from tillroll.session import changed_settings


def apply(spark, expression, data_type, values):
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Asuncion", "Asia/Kathmandu"])
def test_timestamp_ntz_functions_ignore_session_time_zone(spark, zone):
    dst_gap_time = datetime(2023, 10, 1, 0, 30)
    next_day = datetime(2023, 10, 2, 0, 30, 0, 1)
    with changed_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = spark.createDataFrame(
            [(dst_gap_time, next_day)], "a timestamp_ntz, b timestamp_ntz"
        )
        result_df = timestamps_df.select(
            calendar.month_label("a"),
            calendar.truncate_to_hour("a"),
            calendar.seconds_between("b", "a"),
            calendar.month_start("2023-09", 1),
        )
        assert rows_of(result_df) == [
            (
                "2023-10",
                datetime(2023, 10, 1),
                Decimal("-86400.000001"),
                datetime(2023, 10, 1),
            )
        ]


def test_calendar_months_between_ignores_day_of_month(spark):
    month_diff = calendar.calendar_months_between(
        calendar.timestamp_ntz_literal("2023-01-31"), "x"
    )
    assert apply(
        spark,
        month_diff,
        "timestamp_ntz",
        [datetime(2023, 2, 1), datetime(2022, 12, 31), None],
    ) == [1, -1, None]


def test_month_label_zero_pads_year(spark):
    assert apply(
        spark, calendar.month_label("x"), "timestamp_ntz", [datetime(1, 2, 3), None]
    ) == ["0001-02", None]


def test_rounded_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("100.00", 20_001, "0.00"),
        ("100.00", 20_000, "0.01"),
        ("-0.05", 2, "-0.03"),
        ("-0.04", 3, "-0.01"),
    ]
    sums_df = spark.createDataFrame(
        [(Decimal(s), n) for s, n, _ in cases] + [(None, 0)], "s decimal(22,2), n long"
    )
    means = [
        row[0]
        for row in sums_df.select(numbers.rounded_mean(sums_df.s, sums_df.n)).collect()
    ]
    assert means == [Decimal(mean) for *_, mean in cases] + [None]


def test_money_text(spark):
    amounts = [
        Decimal("1234.5"),
        Decimal(0),
        Decimal(-7),
        Decimal("12345678901234567890.12"),
        None,
    ]
    expected = ["$1,234.50", "$0.00", "$-7.00", "$12,345,678,901,234,567,890.12", None]
    assert apply(spark, text.money_text("x"), "decimal(22,2)", amounts) == expected


def test_percent_text_matches_python_float_rounding(spark):
    percentages = [
        count / total * 100
        for total in (16, 2_000, 4_000, 20_000)
        for count in range(min(total, 4_000) + 1)
    ]
    assert apply(spark, text.percent_text("x"), "double", percentages) == [
        f"{pct:.1f}%" for pct in percentages
    ]


# Synthetic strings covering Unicode edge cases in accents, whitespace and case mapping.
SPELLINGS = [
    "São\u00a0 Luís\t",
    "SA\u0303O\nLUI\u0301S",
    "İZMİR",
    "Işık",
    "ΟΔΌΣ",
    "straße",
    "서울",
    "a\u2003\u3000b\u0085",
    " \u0301",
    "",
]


@pytest.mark.parametrize("locale", ["en", "tr"])
def test_text_normalization_matches_python_regardless_of_locale(spark, locale):
    def normalize(value):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", value)
            if unicodedata.category(c) != "Mn"
        )
        return " ".join(unaccented.split())

    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(locale))
    try:
        normalized = text.normalize_text(F.col("x"))
        actual = apply(
            spark,
            F.array(text.lower_case(normalized), text.upper_case(normalized)),
            "string",
            [*SPELLINGS, None],
        )
    finally:
        locale_class.setDefault(original_locale)
    assert actual == [
        [normalize(s).lower() or None, normalize(s).upper() or None]
        for s in [*SPELLINGS, ""]
    ]
