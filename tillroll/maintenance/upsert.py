"""An orders table maintained by upserts from the change log."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, timestamp_ntz_literal
from tillroll.maintenance.arrivals import Watermark, get_incremental_rows
from tillroll.maintenance.changes import CHANGE_ORDER_COLUMNS, is_deletion, last_changes
from tillroll.operators.joins import salted_join
from tillroll.sinks.table import Table
from tillroll.sources.schemas import ORDER_DETAILS, SCHEMAS
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import materialize, new_scratch_path, short_lived


class CurrentOrders:
    """An orders table partitioned by purchase month, so that a merge rewrites only the affected partitions.

    Each row records the change that produced it, and deletions are kept as tombstones. A change is applied
    only if it is newer than the stored row, so batches are idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, split_by="month")

    def start_from(self, orders: DataFrame) -> None:
        """Write ``orders`` as the initial snapshot, unless the table already exists."""
        if self.table.current() is None:
            log_schema = SCHEMAS["shop_order_changes"]
            null_cols = {
                name: F.lit(None).cast(log_schema[name].dataType)
                for name in (*CHANGE_ORDER_COLUMNS, "op")
            }
            self.table.replace(_to_storage_rows(orders.withColumns(null_cols)))

    def follow(self, change_log: DataFrame) -> None:
        """Merge the changes appended to the change log since the last call."""
        self.merge(
            *get_incremental_rows(
                change_log, "received_at", self.table.current().note.get("bookmark")
            )
        )

    @short_lived()
    def merge(self, changes: DataFrame, watermark: Watermark | None = None) -> None:
        """Upsert a batch of changes as one new table version. A batch with no newer changes is a no-op."""
        target = self.table.read()
        incoming = materialize(_to_storage_rows(last_changes(changes)))
        seq = F.struct(*CHANGE_ORDER_COLUMNS)
        partition = F.struct("month", _is_purchase().alias("is_purchase"))
        matched = (
            salted_join(target, incoming.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id")
            .agg(
                F.max(seq).alias("stored_place"),
                F.collect_set(partition).alias("stored_in"),
            )
        )
        updates = materialize(
            incoming.join(matched, "order_id", "left").filter(
                F.coalesce(seq > F.col("stored_place"), F.lit(True))
            )
        )
        affected = (
            updates.select(F.inline(F.array(partition)))
            .union(updates.select(F.inline("stored_in")))
            .distinct()
            .collect()
        )
        months = list({row.month for row in affected})
        if not months:
            return
        partition_filter = F.col("month").isin(months) | (
            F.col("month").isNull() & F.lit(None in months)
        )
        unchanged = salted_join(
            target.filter(partition_filter),
            updates.select("order_id"),
            "order_id",
            "left_anti",
        )
        metadata = {
            "bookmark": watermark,
            "purchase_months": sorted(row.month for row in affected if row.is_purchase),
        }
        self.table.replace_splits(
            unchanged.unionByName(updates.select(*target.columns)), months, **metadata
        )

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Return the current orders, optionally only those purchased in ``months``, using partition pruning."""
        predicate = (
            ~is_deletion()
            if months is None
            else F.col("month").isin(*months) & _is_purchase()
        )
        return self.table.read().filter(predicate).select("order_id", *ORDER_DETAILS)

    def months_changed_since(self, version: int) -> list[str]:
        """Return the purchase months with orders inserted, updated or deleted after table version ``version``."""
        commits = map(
            self.table.version, range(version + 1, self.table.current().number + 1)
        )
        return sorted(
            {month for commit in commits for month in commit.note["purchase_months"]}
        )


def orders_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch_starts: Sequence[str] = ("2025-01-24",),
) -> DataFrame:
    """Merge the change log into ``output/current_orders`` in batches and return the current orders.

    Each timestamp in ``batch_starts`` is the inclusive ``received_at`` lower bound of a new batch.
    """
    shop = open_shop(spark, source)
    orders = CurrentOrders(
        spark, f"{output or new_scratch_path(spark, 'orders_upsert')}/current_orders"
    )
    orders.start_from(shop.orders)
    for start, end in pairwise([None, *sorted(batch_starts), None]):
        batch = shop.order_changes
        if start:
            batch = batch.filter(F.col("received_at") >= timestamp_ntz_literal(start))
        if end:
            batch = batch.filter(F.col("received_at") < timestamp_ntz_literal(end))
        orders.merge(batch)
    return orders.read()


def _is_purchase() -> Column:
    return ~is_deletion() & F.col("purchased_at").isNotNull()


def _to_storage_rows(rows: DataFrame) -> DataFrame:
    """Project to the table schema. Rows with no purchase time, such as deletions, are partitioned by change month."""
    month = month_label(F.coalesce("purchased_at", "changed_at"))
    return rows.select(
        "order_id", *ORDER_DETAILS, *CHANGE_ORDER_COLUMNS, "op", month.alias("month")
    )
