"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import truncate_to_day
from tillroll.functions.numbers import sum_or_zero
from tillroll.models.features import to_log
from tillroll.operators.joins import attach
from tillroll.plans.lookups import delivered_orders, with_item_totals
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize

MEASURES = ("recency_days", "n_orders", "spend")


def customer_segments(
    spark: SparkSession, source: Source, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with delivered items into ``n_segments`` using k-means, numbered by ascending spend.

    The three features are log-transformed and standardised so that none dominates due to scale or skew.
    """
    customers = customer_activity(open_shop(spark, source))
    log_features = [to_log(F.col(name)) for name in MEASURES]
    stats = customers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    if stats[0][0] is None:
        return customers.withColumn("segment", F.lit(0))
    scaled = F.array(
        *(
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(log_features, stats)
        )
    )
    features_df = customers.withColumn("features", array_to_vector(scaled))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=n_segments, seed=seed, tol=0.01, solver="row").fit(features_df)
    centroid_spend = [
        centroid[MEASURES.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def customer_activity(shop: Shop) -> DataFrame:
    """Compute each customer's recency in days, order count and spend from delivered orders with items."""
    orders = (
        delivered_orders(shop)
        .dropna(subset=["customer_id", "purchased_at"])
        .groupBy("order_id", "customer_id")
        .agg(
            F.max(truncate_to_day("purchased_at")).alias("day"),
            F.count("*").alias("order_rows"),
        )
    )
    customers = materialize(
        with_item_totals(orders, shop)
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("n_orders"),
            sum_or_zero(F.col("sales") * F.col("order_rows")).alias("spend"),
        )
    )
    return attach(customers, customers.agg(F.max("last_day").alias("today"))).select(
        "customer_id",
        F.datediff("today", "last_day").alias("recency_days"),
        "n_orders",
        "spend",
    )
