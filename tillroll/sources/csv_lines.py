"""Strict parsing of CSV lines against a table's declared schema.

Spark's CSV reader tolerates stray quotes, rounds extra decimal places and accepts many date formats.
Imports must reject such lines with a reason, so lines are validated against the exact format instead.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.sources.schemas import AMOUNT, ID, SCHEMAS, TIME, declared_schema

LOADED = "loaded"
BLANK = "blank"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Matches one field and its trailing comma: quoted with inner quotes doubled, or with no quotes at all.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'

# Required format of a non-empty field, by data type. Strings are unrestricted.
VALUE_PATTERNS = {
    ID: r"[0-9]{1,18}",
    AMOUNT: r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines_df.filter(F.col("line_no") > 1)


def parse_lines(lines_df: DataFrame, table: str, text_ids: bool = False) -> DataFrame:
    """Parse the data lines for ``table``, adding its typed columns and a validation ``outcome``.

    Whitespace is preserved and empty fields become null. Materialize the result before filtering on
    ``outcome``, or predicate pushdown will inline the parsing expression once per field.
    """
    schema = declared_schema(table, text_ids)
    line = F.col("line_text")
    fields = F.col("_fields")
    raw_cols = {field.name: F.col(f"_text_{field.name}") for field in schema}
    has_bad_value = reduce(
        operator.or_,
        (raw.isNotNull() & F.col(name).isNull() for name, raw in raw_cols.items()),
    )
    outcome = (
        F.when(line.isNull() | (line == ""), BLANK)
        .when(
            (F.array_size(fields) != len(schema)) | (F.array_join(fields, ",") != line),
            BAD_SHAPE,
        )
        .when(has_bad_value, BAD_VALUE)
        .otherwise(LOADED)
    )
    return (
        drop_headers(lines_df)
        .filter(F.col("table_name") == table)
        .withColumn(
            "_fields",
            F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN)),
        )
        .withColumns(
            {
                f"_text_{name}": _unquote(F.get(fields, i))
                for i, name in enumerate(raw_cols)
            }
        )
        .withColumns(
            {
                field.name: _parse_value(raw_cols[field.name], field.dataType)
                for field in schema
            }
        )
        .select(*lines_df.columns, *schema.names, outcome.alias("outcome"))
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines from ``parse_lines`` with a rejection ``reason``, for the quarantine table."""
    line_columns = SCHEMAS["shop_import_lines"].names
    return parsed_df.filter(F.col("outcome") != LOADED).select(
        *line_columns, F.col("outcome").alias("reason")
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines from ``parse_lines``."""
    return parsed_df.filter(F.col("outcome") == LOADED)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_value(raw: Column, data_type: DataType) -> Column:
    if data_type not in VALUE_PATTERNS:
        return raw
    return F.when(
        raw.rlike(rf"\A{VALUE_PATTERNS[data_type]}\z"), raw.try_cast(data_type)
    )
