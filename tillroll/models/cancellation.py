"""Cancellation risk model based on order value, product categories and payment methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.features import (
    CUTOFF,
    bought_before,
    categorised_items,
    deduplicate_orders,
    distinct_order_levels,
    to_log,
)
from tillroll.models.regression import Examples, Regression
from tillroll.operators.weights import tally
from tillroll.plans.lookups import item_totals
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize, new_scratch_path

# Cancellations are rare, so a categorical level needs many orders before its rate is reliable.
PRIOR_ORDERS = 100

MODEL = "models/cancellation"


def cancellation_risk(
    spark: SparkSession, source: Source, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Train on orders purchased before ``cutoff``, save the model and score orders purchased from then on."""
    examples = cancellation_examples(open_shop(spark, source))
    model = Regression(
        spark, f"{output or new_scratch_path(spark, 'cancellation_risk')}/{MODEL}"
    )
    was_canceled = F.col("was_canceled")
    model.fit(
        examples.where(bought_before(cutoff)),
        was_canceled.cast("double"),
        PRIOR_ORDERS,
        outcome=was_canceled,
    )
    return _predict_cancel_risk(model, examples.where(~bought_before(cutoff)))


def score_cancellation(
    spark: SparkSession, source: Source, output: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the saved model's ``cancel_risk`` and the actual outcome for orders purchased on or after ``cutoff``."""
    return _predict_cancel_risk(
        Regression(spark, f"{output}/{MODEL}"),
        cancellation_examples(open_shop(spark, source), since=cutoff),
    )


def cancellation_examples(shop: Shop, since: str | None = None) -> Examples:
    """Build one example per order, including orders with no items or payments."""
    link_tables = {
        "methods": distinct_order_levels(shop.payments, "method"),
        "categories": distinct_order_levels(categorised_items(shop), "category"),
    }
    orders = deduplicate_orders(shop, since).select(
        "order_id", "purchased_at", "was_canceled"
    )
    orders = orders.join(item_totals(shop.items), "order_id", "left")
    for feature, levels in link_tables.items():
        orders = orders.join(
            tally(levels, "order_id", count=f"n_{feature}"), "order_id", "left"
        )
    numeric_features = {
        "log_value": to_log(F.zeroifnull("sales")),
        "log_items": to_log(F.zeroifnull("n_items")),
    }
    return Examples(
        materialize(orders).withColumns(numeric_features),
        list(numeric_features),
        links=link_tables,
    )


def _predict_cancel_risk(model: Regression, examples: Examples) -> DataFrame:
    return model.predict(examples).select(
        "order_id", "was_canceled", F.col("prediction").alias("cancel_risk")
    )
