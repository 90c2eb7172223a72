"""Models for delivery time and late delivery risk.

Both models learn the effects of state, season and sellers on delivery time. An order's delivery time
depends on its slowest seller, so that seller's effect is a separate feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import days_between, timestamp_ntz_literal
from tillroll.models.features import (
    CUTOFF,
    bought_before,
    from_log,
    deduplicate_orders,
    distinct_order_levels,
    to_log,
)
from tillroll.models.regression import Examples, Regression
from tillroll.operators.joins import salted_join
from tillroll.operators.weights import tally
from tillroll.plans.lookups import is_late, deduplicate_customer_states
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize, new_scratch_path

PRIOR_ORDERS = 2

DAYS_MODEL = "models/delivery_days"
LATE_MODEL = "models/late_delivery"


def delivery_days_model(
    spark: SparkSession, source: Source, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Train on orders delivered before ``cutoff``, save the model and score orders purchased from then on."""
    examples = delivery_examples(open_shop(spark, source))
    model = Regression(
        spark,
        f"{output or new_scratch_path(spark, 'delivery_days_model')}/{DAYS_MODEL}",
    )
    model.fit(
        examples.where(_delivered_before(cutoff)), _log_delivery_days(), PRIOR_ORDERS
    )
    return _predict_delivery_days(model, examples.where(~bought_before(cutoff)))


def score_delivery_days(
    spark: SparkSession, source: Source, output: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the saved model's ``predicted_days`` and the actual days for orders purchased on or after ``cutoff``."""
    examples = delivery_examples(open_shop(spark, source), since=cutoff)
    return _predict_delivery_days(Regression(spark, f"{output}/{DAYS_MODEL}"), examples)


def late_delivery_risk(
    spark: SparkSession, source: Source, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Train on deliveries before ``cutoff`` with a promised date, save the model and score orders purchased since."""
    examples = delivery_examples(open_shop(spark, source))
    model = Regression(
        spark, f"{output or new_scratch_path(spark, 'late_delivery_risk')}/{LATE_MODEL}"
    )
    training = examples.where(
        _delivered_before(cutoff) & F.col("promised_at").isNotNull()
    )
    model.fit(training, _log_delivery_days(), PRIOR_ORDERS, outcome=is_late())
    return _predict_late_risk(model, examples.where(~bought_before(cutoff)))


def score_late_delivery(
    spark: SparkSession, source: Source, output: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the saved model's ``late_risk`` and the actual outcome for orders purchased on or after ``cutoff``."""
    examples = delivery_examples(open_shop(spark, source), since=cutoff)
    return _predict_late_risk(Regression(spark, f"{output}/{LATE_MODEL}"), examples)


def delivery_examples(shop: Shop, since: str | None = None) -> Examples:
    """Build one example per order, including orders with no matching customer or items."""
    sellers = distinct_order_levels(shop.items, "seller_id")
    orders = deduplicate_orders(shop, since).join(
        tally(sellers, "order_id", count="n_sellers"), "order_id", "left"
    )
    numeric_features = {
        "log_promised_days": to_log(days_between("purchased_at", "promised_at")),
        "log_sellers": F.log("n_sellers"),
    }
    df = materialize(
        salted_join(
            orders, deduplicate_customer_states(shop), "customer_id", "left"
        ).drop("customer_id")
    )
    df = df.withColumns({**numeric_features, "season": F.month("purchased_at")})
    return Examples(
        df, list(numeric_features), ["state", "season"], {"sellers": sellers}
    )


def _predict_delivery_days(model: Regression, examples: Examples) -> DataFrame:
    return model.predict(examples).select(
        "order_id",
        days_between("purchased_at", "delivered_at").alias("actual_days"),
        from_log(F.col("prediction")).alias("predicted_days"),
    )


def _predict_late_risk(model: Regression, examples: Examples) -> DataFrame:
    return model.predict(examples).select(
        "order_id", is_late().alias("was_late"), F.col("prediction").alias("late_risk")
    )


def _delivered_before(cutoff: str) -> Column:
    return bought_before(cutoff) & (
        F.col("delivered_at") < timestamp_ntz_literal(cutoff)
    )


def _log_delivery_days() -> Column:
    """Return log-scaled delivery days, so effects multiply and the mean is near the median, which keeps MAE low."""
    return to_log(days_between("purchased_at", "delivered_at"))
