"""Test that range-partitioned ranking operators match plain window results regardless of partition boundaries."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import get_executed_plan_nodes
from tillroll.operators.ranking import (
    collapse_runs,
    number_within_groups,
    running_total,
    top_k_per_group,
)

PARTITION_COUNTS = [1, 3, 40]


def scored_df(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{i % 9}"]),
            i,
            rng.choice([5, 5, rng.randrange(100)]),
        )
        for i in range(200)
    ]
    return spark.createDataFrame(rows, "g string, id int, score int")


@pytest.mark.parametrize("slices", PARTITION_COUNTS)
def test_running_total(spark, slices):
    sorted_rows = sorted(rows_of(scored_df(spark)), key=lambda row: (-row[2], row[1]))
    totals = list(accumulate(row[2] for row in sorted_rows))
    expected = [
        (*row, index + 1, totals[index], totals[-1])
        for index, row in enumerate(sorted_rows)
    ]
    assert_same_rows(
        running_total(scored_df(spark), [F.desc("score"), "id"], "score", slices),
        expected,
    )


@pytest.mark.parametrize("slices", PARTITION_COUNTS)
def test_number_within_groups(spark, slices):
    order_by = [F.desc("score"), "id"]
    expected_df = scored_df(spark).withColumn(
        "place", F.row_number().over(Window.partitionBy("g").orderBy(*order_by))
    )
    assert_same_rows(
        number_within_groups(scored_df(spark), ["g"], order_by, "place", slices),
        rows_of(expected_df),
    )


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    plan_nodes = get_executed_plan_nodes(
        top_k_per_group(scored_df(spark), ["g"], [F.desc("score"), "id"], 2, "place")
    )
    assert any(
        node.startswith("WindowGroupLimit") and "Partial" in node for node in plan_nodes
    )


@pytest.mark.parametrize("slices", PARTITION_COUNTS)
def test_collapse_runs(spark, slices):
    rng = random.Random(6)
    states = {
        1: [rng.choice(["a", "b", None]) for _ in range(80)],
        2: ["a"] * 50 + [None] * 50 + ["a"],
        3: [None],
        4: ["a"] * 30,
    }
    events = [
        (key, index // 3, index, state)
        for key, history in states.items()
        for index, state in enumerate(history)
    ]
    expected = []
    for key, history in states.items():
        starts = [
            (state, next(run)[0] // 3)
            for state, run in groupby(enumerate(history), key=lambda event: event[1])
        ]
        ends = [start for _, start in starts[1:]] + [None]
        expected += [
            (key, run_index + 1, state, start, ends[run_index])
            for run_index, (state, start) in enumerate(starts)
        ]
    rng.shuffle(events)
    df = spark.createDataFrame(events, "key int, time int, id int, state string")
    assert_same_rows(
        collapse_runs(df, "key", ["time", "id"], ["state"], slices), expected
    )
