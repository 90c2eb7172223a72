"""Data quality checks that separate valid orders from invalid ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.operators.reshape import union_all
from tillroll.operators.weights import repeat_rows, tally
from tillroll.plans.lookups import has_status
from tillroll.session import run_concurrently
from tillroll.sinks.table import store
from tillroll.sources.schemas import DELIVERED
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize, new_scratch_path, short_lived

OK = "ok"
NO_ID = "no_id"


@short_lived()
def order_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid, deduplicated orders to ``output/clean_orders`` and all other rows to ``output/order_quarantine``.

    Returns every input row with its ``verdict``, read back from the two tables.
    """
    output = output or new_scratch_path(spark, "order_validation")
    validated = materialize(_validate_distinct_orders(open_shop(spark, source)))
    verdict = F.col("verdict")
    duplicates = validated.filter(F.col("copies") > 1).withColumns(
        {
            "verdict": F.when(verdict == NO_ID, NO_ID).otherwise("copy"),
            "copies": F.col("copies") - 1,
        }
    )
    tables = {
        "clean_orders": validated.filter(verdict == OK).drop("verdict", "copies"),
        "order_quarantine": union_all(
            [
                validated.filter(verdict != OK).drop("copies"),
                repeat_rows(duplicates, "copies"),
            ]
        ),
    }
    writes = [partial(store, df, f"{output}/{name}") for name, df in tables.items()]
    clean, quarantined = run_concurrently(spark, writes)
    return union_all([clean.withColumn("verdict", F.lit(OK)), quarantined])


def _validate_distinct_orders(shop: Shop) -> DataFrame:
    """Return each distinct order row with its count in ``copies`` and the ``verdict`` for its first occurrence."""
    distinct_rows = tally(shop.orders, *shop.orders.columns, count="copies")
    # Read the same columns and rows as the join below so that both reuse the shuffle from the duplicate count.
    variants = distinct_rows.groupBy("order_id").agg(
        F.count_if(F.col("copies") > 0).alias("n_variants")
    )
    flagged = salted_join(
        distinct_rows,
        variants.filter(F.col("n_variants") > 1),
        "order_id",
        "left",
        null_safe=True,
    )
    customers = tally(shop.customers, "customer_id", count="customer_rows")
    purchased_at = F.col("purchased_at")
    verdict = (
        F.when(F.col("order_id").isNull(), NO_ID)
        .when(F.col("n_variants").isNotNull(), "conflict")
        .when(F.col("customer_rows").isNull(), "no_customer")
        .when(purchased_at.isNull(), "no_purchase_time")
        .when(
            (F.col("delivered_at") < purchased_at)
            | (F.col("promised_at") < purchased_at),
            "bad_times",
        )
        .when(
            has_status(DELIVERED) & F.col("delivered_at").isNull(), "no_delivery_time"
        )
        .otherwise(OK)
    )
    with_customers = salted_join(flagged, customers, "customer_id", "left")
    return with_customers.select(
        *shop.orders.columns, verdict.alias("verdict"), "copies"
    )
