"""Regression on numeric features and high-cardinality categorical features, such as the seller.

Categorical features are target encoded. Each level is replaced by its effect: the mean residual left
by the preceding categorical features, shrunk toward zero for rare levels. Effects are stored in tables
and joined, so millions of levels need not fit in memory, and the final regression has only a few weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.sinks.files import Journal
from tillroll.sinks.table import Table
from tillroll.workspace import materialize, short_lived

RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class Examples:
    """A dataset for training or scoring.

    ``numbers`` and ``traits`` name the numeric and categorical feature columns of ``rows``. ``links`` maps
    each multi-valued categorical feature to its distinct ``order_id`` and ``level`` pairs. When it is
    used, ``rows`` has one row per order, with the number of levels in ``n_<feature>``.
    """

    rows: DataFrame
    numbers: Sequence[str]
    traits: Sequence[str] = ()
    links: Mapping[str, DataFrame] = field(default_factory=dict)

    def where(self, condition: Column) -> Examples:
        """Return the examples that satisfy ``condition``."""
        return replace(self, rows=self.rows.filter(condition))

    def features(self, means: Mapping[str, float | None]) -> dict[str, Column]:
        """Return the feature columns, imputing the mean for null numeric values and zero for unseen levels."""
        effect_columns = [
            f"{feature}_effect" for feature in (*self.traits, *self.links)
        ]
        peak_columns = [f"{feature}_peak" for feature in self.links]
        return {
            name: F.coalesce(name, F.lit(means.get(name) or 0.0))
            for name in (*self.numbers, *effect_columns, *peak_columns)
        }


class Regression:
    """A regression model persisted in ``folder``. Refitting replaces it atomically once the new fit completes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._fits = Journal(spark, f"{self.folder}/_fits")

    def exists(self) -> bool:
        """Return whether a fit has been saved."""
        return self._fits.last_number() > 0

    @short_lived()
    def fit(
        self,
        examples: Examples,
        target: Column,
        prior_weight: float,
        outcome: Column | None = None,
    ) -> None:
        """Fit a linear model of ``target``, or a logistic model of ``outcome`` using encodings fitted on ``target``.

        Each effect is smoothed as if its level had ``prior_weight`` extra examples with zero residual.
        """
        target_mean, *numeric_means = examples.rows.agg(
            *map(F.avg, (target, *examples.numbers))
        ).first()
        model_params = None
        if target_mean is not None:
            label = (target if outcome is None else outcome).cast("double")
            train_df = examples.rows.withColumns(
                {"_rest": target - target_mean, "label": label}
            )
            versions = {}
            for feature in (*examples.traits, *examples.links):
                train_df, versions[feature] = self._fit_effects(
                    train_df, feature, examples.links.get(feature), prior_weight
                )
            means = dict(zip(examples.numbers, numeric_means))
            weights = _fit_weights(
                train_df, examples.features(means), is_probability=outcome is not None
            )
            model_params = {"effects": versions, "means": means, **weights}
        self._fits.add(model_params)

    def predict(self, examples: Examples) -> DataFrame:
        """Return the examples' rows with a ``prediction`` column, which is null if there was no training data."""
        if not self.exists():
            raise FileNotFoundError(f"no model has been stored in {self.folder}")
        model_params = self._fits.read(self._fits.last_number())
        if model_params is None:
            return examples.rows.withColumn("prediction", F.lit(None).cast("double"))
        rows = examples.rows
        for feature, version in model_params["effects"].items():
            table = self._effects(feature)
            effects = table.read(table.version(version))
            rows = _add_target_encoding(
                rows,
                feature,
                examples.links.get(feature),
                effects,
                F.col("_sum") / F.col("_weight"),
            )
        features = examples.features(model_params["means"])
        score = sum(
            (
                features[name] * weight
                for name, weight in model_params["weights"].items()
            ),
            F.lit(model_params["intercept"]),
        )
        prediction = (
            1 / (1 + F.exp(-score)) if model_params["is_probability"] else score
        )
        return rows.select(*examples.rows.columns, prediction.alias("prediction"))

    def _fit_effects(
        self,
        rows: DataFrame,
        feature: str,
        order_levels: DataFrame | None,
        prior_weight: float,
    ) -> tuple[DataFrame, int]:
        """Fit and save a feature's effects; return the rows with updated residuals (``_rest``) and the table version."""
        if order_levels is None:
            row_weight = F.lit(1.0)
            observations = rows.withColumn("level", F.col(feature))
        else:
            order_levels = materialize(
                salted_join(
                    order_levels,
                    rows.select("order_id", "_rest", f"n_{feature}"),
                    "order_id",
                )
            )
            row_weight = 1 / F.col(f"n_{feature}")
            observations = order_levels
        weighted_residual = row_weight * F.col("_rest")
        table = self._effects(feature)
        version = table.replace(
            observations.groupBy("level").agg(
                F.sum(weighted_residual).alias("_sum"),
                (F.sum(row_weight) + prior_weight).alias("_weight"),
            )
        )
        # Use leave-one-out encoding, or target leakage would make the regression overfit rare levels.
        leave_one_out_effect = (F.col("_sum") - weighted_residual) / (
            F.col("_weight") - row_weight
        )
        rows = _add_target_encoding(
            rows, feature, order_levels, table.read(version), leave_one_out_effect
        )
        rows = rows.withColumn(
            "_rest", F.col("_rest") - F.zeroifnull(f"{feature}_effect")
        )
        return rows if order_levels is None else materialize(rows), version.number

    def _effects(self, feature: str) -> Table:
        return Table(self.spark, f"{self.folder}/{feature}_effects")


def _add_target_encoding(
    rows: DataFrame,
    feature: str,
    order_levels: DataFrame | None,
    effects: DataFrame,
    effect: Column,
) -> DataFrame:
    """Add ``<feature>_effect``. For a multi-valued feature this is the mean effect, and ``<feature>_peak`` the maximum."""
    if order_levels is None:
        joined = salted_join(
            rows,
            effects.withColumnRenamed("level", feature),
            feature,
            "left",
            null_safe=True,
        )
        return joined.select(*rows.columns, effect.alias(f"{feature}_effect"))
    effect = F.zeroifnull(effect)
    order_effects = (
        salted_join(order_levels, effects, "level", "left", null_safe=True)
        .groupBy("order_id")
        .agg(
            F.avg(effect).alias(f"{feature}_effect"),
            F.max(effect).alias(f"{feature}_peak"),
        )
    )
    return rows.join(order_effects, "order_id", "left")


def _fit_weights(
    rows: DataFrame, features: Mapping[str, Column], is_probability: bool
) -> dict[str, Any]:
    train_df = rows.select(
        array_to_vector(F.array(*features.values())).alias("features"), "label"
    )
    estimator = (
        LogisticRegression(family="binomial", tol=1e-4)
        if is_probability
        else LinearRegression(solver="normal")
    )
    model = estimator.setRegParam(RIDGE_PENALTY).fit(train_df)
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return {
        "is_probability": is_probability,
        "intercept": model.intercept,
        "weights": weights,
    }
