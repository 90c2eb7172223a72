"""Data quality checks: column profiles and audits of the joins used by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.operators.reshape import summary_rows, union_all
from tillroll.operators.weights import tally
from tillroll.sources.schemas import REPORT_SCHEMAS, TEXT
from tillroll.sources.shop import Source, open_shop


def table_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, blank and distinct values per column, plus duplicate rows, for the seven report tables.

    Raises ``SchemaError`` with the table and column name if a declared column is missing or unusable.
    """
    shop = open_shop(spark, source)
    return union_all(
        profile_columns(shop.table(name)).select(F.lit(name).alias("table_name"), "*")
        for name in REPORT_SCHEMAS
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile a DataFrame in a single scan, returning one row of exact counts per column."""
    weight = F.col("_copies")
    n_rows = _sum_where(F.lit(True), weight)

    def profile_field(field: StructField) -> Column:
        column = F.col(field.name)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            n_rows.alias("n_rows"),
            _sum_where(column.isNull(), weight).alias("n_null"),
            F.count_distinct(column).alias("n_distinct"),
            _sum_where(
                F.trim(column) == "" if field.dataType == TEXT else F.lit(False), weight
            ).alias("n_blank"),
            (n_rows - F.count("*")).alias("n_repeated_rows"),
        )

    return summary_rows(
        tally(df, *df.columns, count="_copies"),
        [profile_field(field) for field in df.schema],
    )


def join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the left rows dropped or duplicated by each report join, along with its output rows.

    The metrics are derived from per-key row counts, without running the joins.
    """
    shop = open_shop(spark, source)
    tables = {
        "orders": shop.orders,
        "items": shop.items,
        "payments": shop.payments,
        "customers": shop.customers,
        "products": shop.products,
        "sellers": shop.sellers,
        "labels": shop.category_labels,
    }
    joins_by_key = {
        "customer_id": [("orders", "customers")],
        "order_id": [
            ("items", "orders"),
            ("payments", "orders"),
            ("items", "payments"),
        ],
        "product_id": [("items", "products")],
        "seller_id": [("items", "sellers")],
        "category": [("products", "labels")],
    }
    return union_all(
        _audit_foreign_keys(tables, join_key, joins)
        for join_key, joins in joins_by_key.items()
    )


def _audit_foreign_keys(
    tables: Mapping[str, DataFrame], join_key: str, joins: Sequence[tuple[str, str]]
) -> DataFrame:
    """Audit all joins on ``join_key`` using one shared shuffle."""
    table_names = sorted({name for table_pair in joins for name in table_pair})
    rows_per_key = (
        union_all(
            tables[name].select(join_key, F.lit(index).alias("table"))
            for index, name in enumerate(table_names)
        )
        .groupBy(join_key)
        .agg(
            *(
                F.count_if(F.col("table") == index).alias(name)
                for index, name in enumerate(table_names)
            )
        )
    )
    has_key = F.col(join_key).isNotNull()

    def audit_join(left_name: str, right_name: str) -> Column:
        left_count = F.col(left_name)
        right_count = F.col(right_name)
        return F.struct(
            F.lit(f"{left_name}_{right_name}").alias("link"),
            _sum_where(F.lit(True), left_count).alias("n_rows"),
            _sum_where(~has_key, left_count).alias("n_null_key"),
            _sum_where(has_key & (right_count == 0), left_count).alias("n_unmatched"),
            _sum_where(has_key & (right_count > 1), left_count).alias("n_multiplied"),
            _sum_where(has_key, left_count * right_count).alias("n_joined"),
        )

    return summary_rows(rows_per_key, [audit_join(*table_pair) for table_pair in joins])


def _sum_where(condition: Column, count: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, count)))
