from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import (
    LARGE_DATA_CONF,
    get_executed_plan_nodes,
    get_max_task_share,
)
from tillroll.operators.joins import attach, many_to_many_join, salted_join
from tillroll.operators.weights import repeat_rows, tally
from tillroll.session import changed_settings


def create_keyed_df(spark, value_col, n_rows, seed):
    rng = random.Random(seed)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(30), None]),
            rng.choice([None, 7, rng.randrange(99)]),
        )
        for _ in range(n_rows)
    ]
    return spark.createDataFrame(rows, f"key int, {value_col} int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    left = create_keyed_df(spark, "a", 60, 1)
    right = create_keyed_df(spark, "b", 40, 2)
    assert_same_rows(
        salted_join(left, right, "key", how), rows_of(left.join(right, "key", how))
    )


def test_salted_join_matches_int_and_long_keys(spark):
    left = create_keyed_df(spark, "a", 60, 1)
    right = create_keyed_df(spark, "b", 40, 2).withColumn(
        "key", F.col("key").cast("long")
    )
    assert_same_rows(salted_join(left, right, "key"), rows_of(left.join(right, "key")))


def test_hot_key_is_split_by_salted_join_but_not_plain_join(spark):
    facts_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    lookup_df = tally(
        spark.range(120_000), (F.col("id") % 60_000).alias("key"), count="n"
    )

    def uses_skew_join(joined_df):
        return any(
            "skew=true" in node
            for node in get_executed_plan_nodes(
                joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("n")))
            )
        )

    with changed_settings(spark, LARGE_DATA_CONF):
        assert not uses_skew_join(facts_df.join(lookup_df, "key"))
        assert uses_skew_join(salted_join(facts_df, lookup_df, "key"))


def test_attach_is_null_safe_and_avoids_join_for_global_aggregate(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "g string, v int")
    group_totals_df = attach(df, df.groupBy("g").agg(F.sum("v").alias("s")), ["g"])
    assert_same_rows(group_totals_df, [("a", 1, 1), (None, 2, 5), (None, 3, 5)])
    global_total_df = attach(df, df.agg(F.sum("v").alias("s")))
    assert_same_rows(global_total_df, [("a", 1, 6), (None, 2, 6), (None, 3, 6)])
    assert not any("Join" in node for node in get_executed_plan_nodes(global_total_df))


@pytest.mark.parametrize("lane_rows", [3, 1_000])
def test_many_to_many_join_matches_plain_join(spark, lane_rows):
    a = create_keyed_df(spark, "a", 120, 3)
    b = create_keyed_df(spark, "b", 90, 4)
    c = create_keyed_df(spark, "c", 9, 5)
    assert_same_rows(
        many_to_many_join([a, b, c], "key", lane_rows),
        rows_of(a.join(b, "key").join(c, "key")),
    )


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    left, right = (
        spark.range(400, numPartitions=1).select(
            (F.col("id") * 0).alias("key"), F.col("id").alias(name)
        )
        for name in "ab"
    )
    assert (
        get_max_task_share(many_to_many_join([left, right], "key", lane_rows=20)) < 0.25
    )


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    counts = {"none": 0, "one": 1, "full": 10, "over": 11, None: 2_000}
    repeated_df = repeat_rows(
        spark.createDataFrame(list(counts.items()), "name string, n long"),
        "n",
        chunk=10,
    )
    assert_same_rows(
        repeated_df, [(name,) for name, n in counts.items() for _ in range(n)]
    )
    assert get_max_task_share(repeated_df) < 0.25


def test_repeat_rows_repartitions_small_table_with_moderate_counts(spark):
    counts_df = spark.range(200, numPartitions=1).withColumn("n", F.lit(50))
    assert get_max_task_share(repeat_rows(counts_df, "n")) < 0.25
