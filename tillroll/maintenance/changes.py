"""Order state and history derived from the change log, ordered by event time rather than arrival time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import hours_between
from tillroll.operators.joins import salted_join
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.ranking import collapse_runs
from tillroll.sinks.table import store
from tillroll.sources.schemas import ORDER_DETAILS
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import new_scratch_path, short_lived

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def is_deletion() -> Column:
    """Return whether a change deletes its order. All other operations carry the order's full after-image."""
    return F.col("op").eqNullSafe("delete")


def last_changes(
    changes: DataFrame, detail_cols: Sequence[str] = ORDER_DETAILS
) -> DataFrame:
    """Return the latest change per order: ``order_id``, ``CHANGE_ORDER_COLUMNS``, ``op`` and ``detail_cols``.

    ``max`` ignores duplicates and arrival order, allows partial aggregation before the shuffle and supports streaming.
    """
    latest_change = F.max(F.struct(*CHANGE_ORDER_COLUMNS, "op", *detail_cols))
    return (
        changes.groupBy("order_id")
        .agg(latest_change.alias("last"))
        .select("order_id", "last.*")
    )


def apply_changes(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the output of ``last_changes`` to the orders. A changed order has one row, or none if it was deleted."""
    unchanged = salted_join(
        orders, latest_changes.select("order_id"), "order_id", "left_anti"
    )
    return unchanged.unionByName(
        latest_changes.filter(~is_deletion()).select(*orders.columns)
    )


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Build versioned status periods (SCD Type 2) for each order, from ``valid_from`` until ``valid_to``.

    Consecutive changes with the same status are merged into one period; a deletion gets its own period.
    """
    status = F.when(~is_deletion(), F.col("status"))
    events = changes.select(
        "order_id",
        *CHANGE_ORDER_COLUMNS,
        status.alias("status"),
        is_deletion().alias("is_deleted"),
    )
    return collapse_runs(
        events.distinct(), "order_id", CHANGE_ORDER_COLUMNS, ["status", "is_deleted"]
    )


@short_lived()
def order_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each order's statuses and their validity periods to ``output/order_status_history``."""
    periods = build_status_periods(open_shop(spark, source).order_changes)
    return store(
        periods,
        f"{output or new_scratch_path(spark, 'order_status_history')}/order_status_history",
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count the transitions between each pair of statuses and report the hours spent in the earlier status.

    The median and 90th percentile are exact. Deletions are excluded.
    """
    periods = build_status_periods(open_shop(spark, source).order_changes).filter(
        ~F.col("is_deleted")
    )
    previous_periods = periods.select(
        "order_id",
        (F.col("version") + 1).alias("version"),
        F.col("status").alias("from_status"),
        hours_between("valid_from", "valid_to").alias("hours"),
    )
    transitions = previous_periods.join(
        periods.withColumnRenamed("status", "to_status"), ["order_id", "version"]
    )
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9}
    duration_stats = exact_quantiles(
        transitions, "hours", quantiles, ["from_status", "to_status"]
    )
    return duration_stats.select(
        "from_status", "to_status", F.col("n_values").alias("n_moves"), *quantiles
    )
