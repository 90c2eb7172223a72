"""Evaluation of saved models on orders whose outcomes are now known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import cancellation, delivery, freight
from tillroll.models.features import CUTOFF
from tillroll.models.regression import Regression
from tillroll.operators.ranking import running_total
from tillroll.operators.reshape import union_all
from tillroll.sources.shop import Source, open_shop


def mean_absolute_error(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return the MAE as ``measure``, ``n_rows`` and ``value``, ignoring rows where either column is null."""
    error = F.abs(F.col(actual) - F.col(predicted))
    return scored.agg(
        F.lit("mean_absolute_error").alias("measure"),
        F.count(error).alias("n_rows"),
        F.avg(error).alias("value"),
    )


def roc_area(scored: DataFrame, outcome: str, risk: str) -> DataFrame:
    """Return the exact area under the ROC curve (AUC) as ``measure``, ``n_rows`` and ``value``."""
    counts_by_score = (
        scored.dropna(subset=[outcome, risk])
        .groupBy(risk)
        .agg(
            F.count_if(outcome).alias("hits"),
            F.count_if(~F.col(outcome)).alias("misses"),
        )
    )
    positives = F.sum("hits")
    negatives = F.sum("misses")
    u_statistic = F.sum(F.col("hits") * (F.col("running_total") - F.col("misses") / 2))
    return running_total(counts_by_score, [risk], "misses").agg(
        F.lit("roc_area").alias("measure"),
        F.zeroifnull(positives + negatives).alias("n_rows"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("value"),
    )


# Maps each model path to (scoring function, metric function, label column, prediction column).
MODEL_METRICS = {
    delivery.DAYS_MODEL: (
        delivery.score_delivery_days,
        mean_absolute_error,
        "actual_days",
        "predicted_days",
    ),
    delivery.LATE_MODEL: (
        delivery.score_late_delivery,
        roc_area,
        "was_late",
        "late_risk",
    ),
    cancellation.MODEL: (
        cancellation.score_cancellation,
        roc_area,
        "was_canceled",
        "cancel_risk",
    ),
    freight.MODEL: (
        freight.score_freight,
        mean_absolute_error,
        "freight",
        "estimated_freight",
    ),
}


def model_accuracy(
    spark: SparkSession, source: Source, output: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return one metric row per model saved in ``output``, evaluated on orders purchased on or after ``cutoff``."""
    shop = open_shop(spark, source)
    results = [
        metric_fn(score_fn(spark, shop, output, cutoff), *columns).select(
            F.lit(path.split("/")[-1]).alias("model"), "*"
        )
        for path, (score_fn, metric_fn, *columns) in MODEL_METRICS.items()
        if Regression(spark, f"{output}/{path}").exists()
    ]
    if not results:
        raise FileNotFoundError(f"no model has been stored in {output}")
    return union_all(results)
