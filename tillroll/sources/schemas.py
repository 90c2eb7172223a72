"""Declared table schemas and validation of source tables against them.

The source systems enforce no constraints: any value may be null, rows and keys may be duplicated and
foreign keys may be orphaned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.functions.calendar import timestamp_ntz_literal

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(12, 2)

_TIME_TYPES = (TimestampNTZType, TimestampType, DateType)

# Opaque keys are only used for joins, grouping and display, so a source may store them as strings.
OPAQUE_KEYS = frozenset({"order_id", "customer_id", "product_id", "seller_id"})

# Order statuses that jobs check for. Matching is exact: "Delivered" is a different status.
DELIVERED = "delivered"
SHIPPED = "shipped"
CANCELED = "canceled"
UNAVAILABLE = "unavailable"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_DETAILS = dict(
    customer_id=ID, status=TEXT, purchased_at=TIME, delivered_at=TIME, promised_at=TIME
)
ORDER_DETAILS = tuple(_ORDER_DETAILS)

REPORT_SCHEMAS = {
    "shop_orders": _build_schema(order_id=ID, **_ORDER_DETAILS),
    "shop_items": _build_schema(
        order_id=ID, product_id=ID, seller_id=ID, price=AMOUNT, freight=AMOUNT
    ),
    "shop_payments": _build_schema(order_id=ID, method=TEXT, amount=AMOUNT),
    "shop_customers": _build_schema(customer_id=ID, city=TEXT, state=TEXT),
    "shop_products": _build_schema(product_id=ID, category=TEXT),
    "shop_sellers": _build_schema(seller_id=ID),
    "shop_category_labels": _build_schema(category=TEXT, label=TEXT),
}

SCHEMAS = {
    **REPORT_SCHEMAS,
    "shop_order_changes": _build_schema(
        change_id=ID,
        order_id=ID,
        op=TEXT,
        changed_at=TIME,
        received_at=TIME,
        **_ORDER_DETAILS,
    ),
    "shop_import_lines": _build_schema(
        line_id=ID, file_name=TEXT, table_name=TEXT, line_no=ID, line_text=TEXT
    ),
}

# Maps declared "table" and "table.column" names to their source names, where they differ.
NameMapping = Mapping[str, str] | None


class SchemaError(ValueError):
    """Raised when a table or declared column is missing, or a column has an incompatible type."""


def declared_schema(table: str, text_ids: bool = False) -> StructType:
    """Return the schema for input that needs an explicit one, such as a stream or CSV, with integer or string IDs."""
    string_keys = OPAQUE_KEYS if text_ids else ()
    return _build_schema(
        **{
            field.name: TEXT if field.name in string_keys else field.dataType
            for field in SCHEMAS[table]
        }
    )


def resolve_source_name(
    names: NameMapping, table: str, column: str | None = None
) -> str:
    """Return the source name of a declared table or one of its columns."""
    return (names or {}).get(f"{table}.{column}" if column else table, column or table)


def resolve_source_fields(
    source_schema: StructType, table: str, names: NameMapping = None
) -> dict[str, StructField]:
    """Map each declared column of ``table`` to its source field, matching names case-insensitively.

    Raises a single ``SchemaError`` listing all missing and incompatible columns.
    """
    fields_by_name = {field.name.lower(): field for field in source_schema}
    fields, errors = {}, []
    for declared in SCHEMAS[table]:
        qualified_name = f"{table}.{declared.name}"
        field = fields[declared.name] = fields_by_name.get(
            resolve_source_name(names, table, declared.name).lower()
        )
        if field is None:
            errors.append(f"{qualified_name} is missing")
        elif not _is_compatible_type(field.dataType, declared):
            errors.append(
                f"{qualified_name} is {field.dataType.simpleString()}, not {declared.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return fields


def conform_to_schema(
    df: DataFrame, table: str, names: NameMapping = None
) -> DataFrame:
    """Select and cast the declared columns of ``table``, dropping all others."""
    if df.schema == SCHEMAS[table] and not names:
        return df
    fields = resolve_source_fields(df.schema, table, names)
    return df.select(
        *(
            _cast_field(fields[field.name], field.dataType).alias(field.name)
            for field in SCHEMAS[table]
        )
    )


def _is_compatible_type(source_type: DataType, declared: StructField) -> bool:
    allowed_types = {
        ID: IntegralType,
        TEXT: StringType,
        AMOUNT: NumericType,
        TIME: _TIME_TYPES,
    }[declared.dataType]
    return isinstance(source_type, (allowed_types, NullType)) or (
        isinstance(source_type, StringType) and declared.name in OPAQUE_KEYS
    )


def _cast_field(field: StructField, target_type: DataType) -> Column:
    column = F.col(f"`{field.name}`")
    source_type = field.dataType
    if isinstance(source_type, StringType):
        return column if source_type == TEXT else F.collate(column, "UTF8_BINARY")
    if isinstance(source_type, TimestampType):
        # Convert to TIMESTAMP_NTZ in UTC; a cast would use the session time zone.
        return timestamp_ntz_literal("1970-01-01") + F.expr(
            "INTERVAL 1 MICROSECOND"
        ) * F.unix_micros(column)
    return column.cast(target_type)
