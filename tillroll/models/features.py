"""Helpers for building the order features available at purchase time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import timestamp_ntz_literal
from tillroll.operators.joins import salted_join
from tillroll.plans.lookups import has_status, deduplicate_product_categories
from tillroll.sources.schemas import CANCELED
from tillroll.sources.shop import Shop
from tillroll.workspace import materialize

# Models train on data before this date and score orders purchased on or after it.
CUTOFF = "2024-07-01"

# Upper bound for log-scale predictions: no amount or duration in the tables has a larger logarithm.
_MAX_LOG = 25.0


def bought_before(cutoff: str) -> Column:
    """Return whether an order was purchased before ``cutoff``. Null if unknown, matching neither side of a split."""
    return F.col("purchased_at") < timestamp_ntz_literal(cutoff)


def deduplicate_orders(shop: Shop, since: str | None = None) -> DataFrame:
    """Return one row per order, with the latest of each timestamp and whether any of its rows is canceled.

    If ``since`` is given, only orders purchased on or after it are returned.
    """
    max_exprs = (
        F.max(name).alias(name)
        for name in ("customer_id", "purchased_at", "delivered_at", "promised_at")
    )
    orders = (
        shop.orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*max_exprs, F.max(has_status(CANCELED)).alias("was_canceled"))
    )
    return orders.filter(~bought_before(since)) if since else orders


def categorised_items(shop: Shop) -> DataFrame:
    """Add the product ``category`` to each item (null if unknown) without duplicating rows."""
    return salted_join(
        shop.items, deduplicate_product_categories(shop), "product_id", "left"
    )


def distinct_order_levels(rows: DataFrame, level_col: str) -> DataFrame:
    """Return the distinct pairs of ``order_id`` and ``level_col``, with the latter aliased as ``level``."""
    pairs = rows.filter(F.col("order_id").isNotNull()).select(
        "order_id", F.col(level_col).alias("level")
    )
    return materialize(pairs.distinct())


def to_log(value: Column) -> Column:
    """Return ``ln(1 + value)``, clamping negative inputs to 0. Nulls are preserved."""
    return F.log1p(F.when(value < 0, 0.0).otherwise(value.cast("double")))


def from_log(log_value: Column) -> Column:
    """Invert ``to_log``, clamping the input so that the result is finite and non-negative. Nulls are preserved."""
    return F.expm1(
        F.when(log_value < 0, 0.0)
        .when(log_value > _MAX_LOG, _MAX_LOG)
        .otherwise(log_value)
    )
