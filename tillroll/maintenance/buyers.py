"""Approximate distinct buyer counts for any range of months, without rescanning the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label
from tillroll.operators.joins import salted_join
from tillroll.plans.lookups import customer_states, orders_with_month
from tillroll.sinks.table import store
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import new_scratch_path

# A HyperLogLog sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
REGISTER_BITS = 14

ROLLUP_LEVELS = ("month_state", "month", "state", "all")


def approx_distinct_buyers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write buyer sketches per month and state to ``output/buyer_sketches`` and return ``compute_buyer_totals``."""
    path = (
        f"{output or new_scratch_path(spark, 'approx_distinct_buyers')}/buyer_sketches"
    )
    return compute_buyer_totals(store(buyer_sketches(open_shop(spark, source)), path))


def buyer_sketches(shop: Shop) -> DataFrame:
    """Return the exact ``n_orders`` and a mergeable HLL sketch of ``buyers`` per ``month`` and ``state``."""
    return (
        salted_join(orders_with_month(shop), customer_states(shop), "customer_id")
        .groupBy("month", "state")
        .agg(
            F.sum("customer_rows").alias("n_orders"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("buyers"),
        )
        .withColumn("month", month_label("month"))
    )


def compute_buyer_totals(sketches: DataFrame) -> DataFrame:
    """Count orders and estimate buyers at each of ``ROLLUP_LEVELS``. Pre-filter the sketches for a month range."""
    return (
        sketches.cube("month", "state")
        .agg(
            F.get(F.lit(list(ROLLUP_LEVELS)), F.grouping_id().cast("int")).alias(
                "level"
            ),
            F.sum("n_orders").alias("n_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("n_buyers"),
        )
        .select("level", "month", "state", "n_orders", "n_buyers")
    )
