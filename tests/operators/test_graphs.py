"""Test co-occurrence and connected components against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import Baskets, find_frequent_pairs


@pytest.mark.parametrize(
    ("max_basket", "listed_baskets"), [(64, 8), (4, 8), (4, 2), (0, 1)]
)
def test_frequent_pairs_are_independent_of_basket_limits(
    spark, max_basket, listed_baskets
):
    rng = random.Random(8)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 4, 4, 5, 12])) for _ in range(70)
    ]
    baskets += [range(50), range(40, 70)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(
        rows + rows[:40] + [(None, 1), (None, 2), (1, None)], "b int, i int"
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = find_frequent_pairs(Baskets.of(df, "b", "i"), max_basket, listed_baskets)
    assert_same_rows(
        pairs_df, [(*pair, n) for pair, n in pair_counts.items() if n >= 2]
    )


def test_large_basket_is_counted_without_materializing_all_pairs(spark):
    large_df = spark.range(200_000).select(
        F.lit(0).cast("long").alias("b"), F.col("id").alias("i")
    )
    small_df = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 7), (2, -1)], "b long, i long"
    )
    assert_same_rows(
        find_frequent_pairs(Baskets.of(large_df.union(small_df), "b", "i")), [(5, 6, 2)]
    )


def test_finds_components_in_chain_star_and_small_graphs(spark):
    rng = random.Random(9)
    chain = rng.sample(range(1_000, 1_300), 300)
    groups = [chain, list(range(2_000, 2_200)), [7, 8], [9]]
    edges = [
        *pairwise(chain),
        *((2_100, leaf) for leaf in groups[1]),
        (7, 8),
        (8, 7),
        (9, 9),
        (None, 3),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "x long, y long"), "x", "y"
    )
    assert_same_rows(
        components_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )
