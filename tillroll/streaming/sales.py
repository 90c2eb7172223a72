"""Streaming sales aggregations."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import month_label
from tillroll.functions.numbers import total
from tillroll.operators.reshape import union_all
from tillroll.plans.lookups import orders_with_month, order_places
from tillroll.sinks.table import Table
from tillroll.sources.shop import Shop
from tillroll.streaming.job import StreamJob, is_batch_committed
from tillroll.workspace import materialize

GROUP_KEYS = ("month", "state")


class StateSales(StreamJob):
    """Aggregate item counts and sales by purchase month and customer state, from streaming items and static orders.

    The first micro-batch loads each order's months and customer states into the state store. Later batches
    look up only the orders that their items reference.
    """

    @cached_property
    def places(self) -> Table:
        return self._table("order_places")

    @cached_property
    def totals(self) -> Table:
        return self._table("totals", keys=GROUP_KEYS)

    def start(self, items: DataFrame, shop: Shop) -> StreamingQuery:
        """Start the query on the ``items`` stream. Orders and customers are joined only on the first run."""
        if self.places.current() is None:
            orders_df = order_places(
                orders_with_month(shop).dropna(subset="order_id"), shop
            )
            order_groups = F.collect_list(
                F.struct(month_label("month").alias("month"), "state", "order_rows")
            )
            self.places.replace(
                orders_df.groupBy("order_id").agg(order_groups.alias("places"))
            )
        # In update mode, an aggregation emits the state of exactly the keys present in the micro-batch.
        lookup_input_df = union_all([self.places.read_once(), items.select("order_id")])
        lookup_df = lookup_input_df.groupBy("order_id").agg(
            F.max("places").alias("places")
        )
        return self._start(
            union_all(
                [lookup_df, items.select("order_id", "price", F.lit(1).alias("unit"))]
            )
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.totals, batch_id):
            return self._replay(batch_df)
        n_order_rows = F.col("order_rows")
        sales_df = materialize(
            batch_df.groupBy("order_id")
            .agg(
                F.max("places").alias("places"),
                F.count("unit").alias("n_items"),
                total("price").alias("sales"),
            )
            .filter(F.col("n_items") > 0)
            .select("n_items", "sales", F.inline("places"))
            .withColumns(
                {
                    "n_items": F.col("n_items") * n_order_rows,
                    "total_sales": F.col("sales") * n_order_rows,
                }
            )
            .transform(_aggregate_sales)
        )
        if self.totals.current():
            sales_df = _aggregate_sales(
                sales_df.unionByName(self.totals.read(matching=sales_df))
            )
        self.totals.append(sales_df, batch_id=batch_id)


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*GROUP_KEYS).agg(
        F.sum("n_items").alias("n_items"), total("total_sales").alias("total_sales")
    )
