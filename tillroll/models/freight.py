"""Estimate an item's freight cost from its price, category and destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import truncate_to_day
from tillroll.models.features import (
    CUTOFF,
    bought_before,
    categorised_items,
    from_log,
    deduplicate_orders,
    to_log,
)
from tillroll.models.regression import Examples, Regression
from tillroll.operators.joins import salted_join
from tillroll.plans.lookups import deduplicate_customer_states
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize, new_scratch_path

PRIOR_ITEMS = 5

MODEL = "models/freight"


def freight_estimate(
    spark: SparkSession, source: Source, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Train on items purchased before ``cutoff``, save the model and score items purchased on or after it."""
    examples = freight_examples(open_shop(spark, source))
    model = Regression(
        spark, f"{output or new_scratch_path(spark, 'freight_estimate')}/{MODEL}"
    )
    freight = F.col("freight")
    model.fit(
        examples.where(bought_before(cutoff) & freight.isNotNull()),
        to_log(freight),
        PRIOR_ITEMS,
    )
    return _predict_freight(model, examples.where(~bought_before(cutoff)))


def score_freight(
    spark: SparkSession, source: Source, output: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return items purchased on or after ``cutoff`` with ``estimated_freight`` from the saved model."""
    return _predict_freight(
        Regression(spark, f"{output}/{MODEL}"),
        freight_examples(open_shop(spark, source), since=cutoff),
    )


def freight_examples(shop: Shop, since: str | None = None) -> Examples:
    """Build one example per item that has a matching order.

    Freight is flat for cheap items and grows with price for expensive ones, hence the squared
    term. The day feature captures rate increases over time.
    """
    orders = salted_join(
        deduplicate_orders(shop, since),
        deduplicate_customer_states(shop),
        "customer_id",
        "left",
    )
    items = salted_join(
        categorised_items(shop),
        orders.select("order_id", "purchased_at", "state"),
        "order_id",
    )
    log_price = F.when(F.col("price") > 0, to_log(F.col("price")))
    numeric_features = {
        "log_price": log_price,
        "log_price_squared": log_price**2,
        "day": F.unix_date(truncate_to_day("purchased_at")),
    }
    return Examples(
        materialize(items).withColumns(numeric_features),
        list(numeric_features),
        ["category", "state"],
    )


def _predict_freight(model: Regression, examples: Examples) -> DataFrame:
    estimate = from_log(F.col("prediction")).alias("estimated_freight")
    return model.predict(examples).select(*SCHEMAS["shop_items"].names, estimate)
