"""Incremental refresh of the monthly sales per state as orders change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.calendar import month_label
from tillroll.maintenance.upsert import CurrentOrders
from tillroll.operators.joins import salted_join
from tillroll.plans.sales import sales_by_month_and_state
from tillroll.sinks.table import Table
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize, new_scratch_path, short_lived


@short_lived()
def state_sales_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh ``output/state_sales`` from the change log, running an initial load if needed.

    New changes are merged into a copy of the orders. Only the old and new month partitions of changed orders
    are recomputed; all others keep their files, and a run with no new changes writes nothing.
    Returns the refreshed sales, with the totals from the initial load as ``previous_sales``.
    """
    shop = open_shop(spark, source)
    output = output or new_scratch_path(spark, "state_sales_refresh")
    initial_sales = Table(spark, f"{output}/first_state_sales")
    sales = Table(spark, f"{output}/state_sales", "month")
    orders = CurrentOrders(spark, f"{output}/state_sales_orders")
    if sales.current() is None:
        orders.start_from(shop.orders)
        sales.replace(
            initial_sales.read(initial_sales.replace(_monthly_sales(shop))),
            orders_version=1,
        )

    orders.follow(shop.order_changes)
    if changed_months := orders.months_changed_since(
        sales.current().note["orders_version"]
    ):
        affected_orders = materialize(orders.read(changed_months))
        items = salted_join(
            shop.items,
            affected_orders.select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
        recomputed_sales = _monthly_sales(
            shop.replacing(shop_orders=affected_orders, shop_items=items)
        )
        sales.replace_splits(
            recomputed_sales,
            changed_months,
            orders_version=orders.table.current().number,
        )
    previous_sales = initial_sales.read().withColumnRenamed(
        "total_sales", "previous_sales"
    )
    return salted_join(
        sales.read(), previous_sales, ["month", "state"], "left", null_safe=True
    )


def _monthly_sales(shop: Shop) -> DataFrame:
    return sales_by_month_and_state(shop).withColumn("month", month_label("month"))
