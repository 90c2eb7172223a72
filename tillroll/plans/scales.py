"""Colour scales and their anchors for the report's sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.color_scale import (
    compute_cell_anchors,
    color_scale,
    add_color_scale_from_counts,
)
from tillroll.operators.joins import salted_join
from tillroll.operators.reshape import summary_rows, union_all
from tillroll.operators.weights import repeat_rows, tally, value_counts
from tillroll.plans.sales import monthly_sales
from tillroll.plans.shipping import items_with_freight, payments_with_amount
from tillroll.session import get_shuffle_parallelism
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import materialize


def numeric_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact minimum, median and maximum of both columns of ``freight_vs_payment``, the largest sheet.

    To avoid building the sheet, values are weighted by their join multiplicity within each order:
    payments times order rows for a freight value, and items times order rows for an amount.
    """
    shop = open_shop(spark, source)
    cells = union_all(
        df.select(
            "order_id", F.lit(name).alias("column_name"), F.col(name).alias("cell")
        )
        for name, df in {
            "freight": items_with_freight(shop),
            "amount": payments_with_amount(shop),
        }.items()
    )
    # Both uses of cells below share the shuffle from this aggregation.
    cells = tally(cells.dropna(), "order_id", "column_name", "cell", count="n_cells")
    is_freight = F.col("column_name") == "freight"
    order_rows = F.count_if(F.col("column_name").isNull())
    order_weights = (
        union_all([cells, shop.orders.select("order_id")])
        .groupBy("order_id")
        .agg(
            (F.sum(F.when(~is_freight, F.col("n_cells"))) * order_rows).alias(
                "freight_copies"
            ),
            (F.sum(F.when(is_freight, F.col("n_cells"))) * order_rows).alias(
                "amount_copies"
            ),
        )
    )
    weight = F.when(is_freight, F.col("freight_copies")).otherwise(
        F.col("amount_copies")
    )
    weighted = salted_join(cells, order_weights, "order_id").withColumn(
        "copies", weight * F.col("n_cells")
    )
    return compute_cell_anchors(weighted, ["freight", "amount"], weight="copies")


def approx_numeric_profile(
    spark: SparkSession, source: Source, rank_error: float = 0.0002
) -> DataFrame:
    """Compute colour scale anchors for all price, freight and amount values in a single scan of each table.

    Count, minimum and maximum are exact; the median has a relative rank error of at most ``rank_error``.
    """
    shop = open_shop(spark, source)

    def profile_table(df: DataFrame, *columns: str) -> DataFrame:
        summaries = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("n_values"),
                F.min(name).alias("min_value"),
                F.percentile_approx(
                    F.col(name).cast("double"), 0.5, round(1 / rank_error)
                ).alias("median_value"),
                F.max(name).alias("max_value"),
            )
            for name in columns
        ]
        # A single task merges the sketches, so coalesce to bound their number by cluster size, not input splits.
        return summary_rows(df.coalesce(get_shuffle_parallelism(spark)), summaries)

    return union_all(
        [
            profile_table(shop.items, "price", "freight"),
            profile_table(shop.payments, "amount"),
        ]
    )


def payment_color_scale(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ``payment_values`` row with its position and colour on the red-yellow-green scale."""
    shop = open_shop(spark, source)
    payments = salted_join(
        payments_with_amount(shop),
        tally(shop.orders, "order_id", count="order_rows"),
        "order_id",
    )
    amounts = materialize(value_counts(payments, F.col("amount"), weight="order_rows"))
    return repeat_rows(
        add_color_scale_from_counts(amounts, "value", amounts), "weight"
    ).toDF("amount", "scale", "color")


def sales_color_scale(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ``monthly_sales`` row with its position and colour on the red-yellow-green scale."""
    return color_scale(materialize(monthly_sales(spark, source))).orderBy("month")
