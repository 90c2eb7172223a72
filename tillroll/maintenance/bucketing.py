"""Bucketed copies of the tables, for running many reports on the same data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tillroll.session import run_concurrently
from tillroll.sources.schemas import OPAQUE_KEYS, REPORT_SCHEMAS
from tillroll.sources.shop import Shop


def bucket_tables(
    spark: SparkSession, shop: Shop, namespace: str, buckets: int
) -> Shop:
    """Create the seven report tables in a catalog namespace, each bucketed by its leading ID column, and open them.

    An order's rows, items and payments share a bucket, so per-order aggregations and joins between
    them need no shuffle. Each bucket is read by a single task: if the data is heavily skewed towards one
    order, use unbucketed tables. Existing tables are never overwritten; use a new namespace for each copy.
    """
    shop.checked(REPORT_SCHEMAS)
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])

    def copy_table(table_name: str) -> None:
        df = shop.table(table_name)
        key = df.columns[0]
        writer = (
            df.hint("rebalance", buckets, key).write.bucketBy(buckets, key)
            if key in OPAQUE_KEYS
            else df.write
        )
        writer.saveAsTable(f"{namespace}.{table_name}", "parquet")

    run_concurrently(
        spark, [partial(copy_table, table_name) for table_name in REPORT_SCHEMAS]
    )
    return Shop.from_catalog(spark, namespace)
