"""Exact arithmetic on monetary amounts and counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"
CENT = Decimal("0.01")


def total(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning null if the group has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if the group has no non-null values."""
    return F.zeroifnull(total(amount))


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, using a decimal type to keep products and sums exact."""
    return (amount * 100).cast("decimal(12,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or decimals without floating point, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Round ``dividend / divisor`` to the nearest integer, with ties away from zero.

    Returns null unless the divisor is positive.
    """
    magnitude = integer_divide(F.abs(dividend) * 2 + divisor, divisor * 2)
    return F.when(divisor > 0, F.when(dividend < 0, -magnitude).otherwise(magnitude))


def rounded_mean(value_sum: Column, count: Column, unit: int = 1) -> Column:
    """Return ``value_sum / (count * unit)`` rounded once to two decimal places, with ties away from zero.

    ``round(avg(x), 2)`` rounds twice, first to six places: 100.00 over 20,001 rows would come out
    as 0.01 instead of 0.00.
    """
    hundredths = divide_half_up(value_sum * 100, count.cast("decimal(20,0)") * unit)
    return (hundredths * F.lit(CENT)).cast(MONEY_TYPE)


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator * 100`` as an unrounded double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100
