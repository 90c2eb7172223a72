from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows_of
from tillroll.operators.heavy_hitters import heavy_hitters
from tillroll.operators.sampling import stratified_sample


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(1_000).select(
        F.when(F.col("id") > 2, "large").alias("g"), (F.col("id") % 400).alias("x")
    )
    sampled_rows = rows_of(stratified_sample(df, ["g"], 20))
    assert Counter((g, weight) for g, _, weight in sampled_rows) == {
        ("large", 997 / 20): 20,
        (None, 1.0): 3,
    }
    assert_same_rows(
        stratified_sample(df.orderBy(F.desc("x")).repartition(5), ["g"], 20),
        sampled_rows,
    )
    assert Counter(rows_of(stratified_sample(df, ["g"], 20, seed=1))) != Counter(
        sampled_rows
    )


def test_sampling_frequency_is_proportional_to_copy_count(spark):
    scenarios = {
        "few": [("a", 6), ("b", 3), ("c", 1)],
        "many": [("a", 6 * 10**11), ("b", 3 * 10**11), ("c", 10**11)],
    }
    rows = [
        (scenario, stratum, x, n)
        for scenario, counts in scenarios.items()
        for stratum in range(1_000)
        for x, n in counts
    ]
    df = spark.createDataFrame(rows, "mix string, stratum int, x string, n long")
    sample_counts = Counter(
        (row.mix, row.x)
        for row in stratified_sample(df, ["mix", "stratum"], 4, copies="n").collect()
    )
    for scenario in scenarios:
        for x, share in {"a": 0.6, "b": 0.3, "c": 0.1}.items():
            assert abs(sample_counts[scenario, x] / 4_000 - share) < 0.025


def test_heavy_hitters_stay_within_error_bounds_on_sketch_overflow(spark):
    n_rows, bucket = 400_000, F.col("id") % 1_000
    value = (
        F.when(bucket < 330, -1)
        .when(bucket < 340, -2)
        .when(bucket < 345, -3)
        .otherwise(F.col("id"))
    )
    results = {
        row.x: row
        for row in heavy_hitters(
            spark.range(n_rows, numPartitions=6).select(value.alias("x")),
            "x",
            0.01,
            0.002,
        ).collect()
    }
    assert set(results) == {-1, -2}
    for x, share in {-1: 0.33, -2: 0.01}.items():
        assert (
            abs(results[x].estimate - share * n_rows) <= 0.002 * n_rows
            and results[x].total == n_rows
        )
