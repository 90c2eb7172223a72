"""Streaming jobs over the order change log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import (
    SECONDS_PER_HOUR,
    days_between,
    truncate_to_hour,
    hours_between,
    seconds_between,
)
from tillroll.maintenance.changes import is_deletion, last_changes
from tillroll.plans.lookups import has_status
from tillroll.sinks.table import Table
from tillroll.sources.schemas import CANCELED, DELIVERED, SHIPPED, TIME, UNAVAILABLE
from tillroll.streaming.job import StreamJob, UpsertJob
from tillroll.workspace import materialize


class HourlyChanges(UpsertJob):
    """Count changes by event-time hour, operation and status, deduplicated on ``change_id``."""

    keys = ("hour_start", "op", "status")

    def start(self, changes: DataFrame, late_after_hours: int = 72) -> StreamingQuery:
        """Start the query. Changes received over ``late_after_hours`` after their event time are counted separately."""
        is_late = (
            seconds_between("changed_at", "received_at")
            > late_after_hours * SECONDS_PER_HOUR
        )
        counts_df = (
            changes.withColumns(
                {"hour_start": truncate_to_hour("changed_at"), "too_late": is_late}
            )
            .select("change_id", *self.keys, "too_late")
            .dropDuplicates(["change_id"])
            .groupBy(*self.keys)
            .agg(
                F.count_if(~F.col("too_late")).alias("n_changes"),
                F.count_if("too_late").alias("n_too_late"),
            )
        )
        return self._start(counts_df)


class TransitTimes(UpsertJob):
    """Compute the hours between each order's first shipped and first delivered events, once both are known."""

    keys = ("order_id",)

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start the query. State is two timestamps per order, regardless of the number of changes."""

        def min_changed_at(status: str) -> Column:
            return F.min(F.when(has_status(status), F.col("changed_at")))

        transit_times_df = (
            changes.filter(~is_deletion() & F.col("status").isin(SHIPPED, DELIVERED))
            .groupBy("order_id")
            .agg(
                min_changed_at(SHIPPED).alias("shipped_at"),
                min_changed_at(DELIVERED).alias("arrived_at"),
            )
            .withColumn("transit_hours", hours_between("shipped_at", "arrived_at"))
            .filter(F.col("transit_hours").isNotNull())
        )
        return self._start(transit_times_df)


class OverdueOrders(StreamJob):
    """Track open orders past their promised delivery date, as of the latest event time seen.

    The table stores open orders in two partitions, ``overdue`` and ``awaited``, so an order can become
    overdue without a new change event. Closed orders are removed, which keeps the table small enough
    to overwrite as event time advances.
    """

    @cached_property
    def open_orders(self) -> Table:
        return self._table("open_orders", split_by="list")

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start the query on the ``changes`` stream."""
        return self._start(
            last_changes(changes, ["status", "delivered_at", "promised_at"])
        )

    def read(self) -> DataFrame:
        return self.open_orders.read().filter(F.col("list") == "overdue").drop("list")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(batch_df)
        is_closed = (
            is_deletion()
            | has_status(DELIVERED)
            | has_status(CANCELED)
            | has_status(UNAVAILABLE)
        )
        is_open = (
            ~is_closed
            & F.col("delivered_at").isNull()
            & F.col("promised_at").isNotNull()
        )
        open_df = changes_df.filter(is_open).select("order_id", "status", "promised_at")
        current = self.open_orders.current()
        if current:
            unchanged_df = self.open_orders.read(current).join(
                changes_df, "order_id", "left_anti"
            )
            open_df = unchanged_df.select(*open_df.columns).unionByName(open_df)
        prev_max_event_time = F.lit(current.note["clock"] if current else None).cast(
            TIME
        )
        max_event_time = changes_df.agg(
            F.greatest(F.max("changed_at"), prev_max_event_time).cast("string")
        ).first()[0]
        overdue_days = days_between("promised_at", F.lit(max_event_time).cast(TIME))
        overdue_cols = {
            "overdue_days": overdue_days,
            "list": F.when(overdue_days > 0, "overdue").otherwise("awaited"),
        }
        self.open_orders.replace(
            open_df.withColumns(overdue_cols), clock=max_event_time, batch_id=batch_id
        )
