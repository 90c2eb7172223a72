"""Number formatting for display and text normalization for place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(amount: Column | str) -> Column:
    """Format an amount as currency, such as ``$1,234.50`` or ``$-7.00``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def percent_text(percent: Column | str) -> Column:
    """Format a percentage to one decimal place, such as ``6.2%``, rounding the double's exact value half to even."""
    return F.concat(F.format_number(percent, 1), F.lit("%"))


def plain_text(number: str) -> Column:
    """Format a numeric column without thousands separators."""
    return F.col(number).cast("string")


def normalize_text(text: Column) -> Column:
    """Strip accents, then collapse and trim whitespace. Return null if the result is empty.

    Spark has no function for Unicode decomposition, but it ships ICU, which keeps this in the JVM.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        F.coalesce(text, F.lit("")),
        F.lit(False),
    )
    unaccented = F.regexp_replace(decomposed, r"\p{Mn}+", "")
    return F.nullif(
        F.trim(F.regexp_replace(unaccented, r"\p{IsWhite_Space}+", " ")), F.lit("")
    )


def lower_case(text: Column) -> Column:
    """Convert to lowercase using the Unicode root locale, regardless of the system locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: Column) -> Column:
    """Convert to uppercase using the Unicode root locale, regardless of the system locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")
