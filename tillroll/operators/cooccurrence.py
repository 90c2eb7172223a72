"""Exact item co-occurrence counts that avoid enumerating every pair in a large basket.

* A small basket has at most ``max_basket_size`` items, so its pair count is a bounded multiple of its size.
* Each item has a short index of the largest of its large baskets. Those baskets are counted by
  intersecting two items' indexes, so the largest baskets never generate pairs on their own.
* A frequent pair that occurs only in indexed baskets lies in the intersection of two of them, and every
  pair in such an intersection belongs in the result. That work is proportional to the output size.
* If an item is in more large baskets than its index holds, it is paired with the members of the
  remaining, smaller ones using a salted many-to-many join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import many_to_many_join, salted_join
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.reshape import union_all
from tillroll.operators.weights import tally
from tillroll.workspace import materialize

MAX_BASKET_SIZE = 64
MAX_INDEXED_BASKETS = 8
MIN_SHARED_BASKETS = 2


@dataclass(frozen=True)
class Baskets:
    """Distinct non-null (``basket``, ``item``) pairs, with the basket count and the maximum basket size."""

    members: DataFrame
    count: int
    largest: int

    @classmethod
    def of(cls, rows: DataFrame, basket_col: str, item_col: str) -> Baskets:
        members = materialize(
            rows.select(
                F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
            )
            .dropna()
            .distinct()
        )
        return cls(
            members,
            *_basket_sizes(members)
            .agg(F.count("*"), F.zeroifnull(F.max("size")))
            .first(),
        )


def find_frequent_pairs(
    baskets: Baskets,
    max_basket_size: int = MAX_BASKET_SIZE,
    max_indexed_baskets: int = MAX_INDEXED_BASKETS,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share two or more baskets, with the count in ``n_shared``.

    The two limits only select the counting strategy for each basket; they do not affect the result.
    """
    members = baskets.members
    if baskets.largest <= max_basket_size:
        counts = tally(
            _small_basket_pairs(members), "item_a", "item_b", count="n_shared"
        )
    else:
        large_baskets = materialize(
            _basket_sizes(members).filter(F.col("size") > max_basket_size)
        )
        counts = _count_pairs_with_large_baskets(
            members, large_baskets, max_indexed_baskets
        )
    return counts.filter(F.col("n_shared") >= MIN_SHARED_BASKETS)


def _basket_sizes(members: DataFrame) -> DataFrame:
    return tally(members, "basket", count="size")


def _count_pairs_with_large_baskets(
    members: DataFrame, large_baskets: DataFrame, max_indexed_baskets: int
) -> DataFrame:
    large_basket_members = salted_join(members, large_baskets, "basket")
    indexed = top_k_per_group(
        large_basket_members,
        ["item"],
        [F.desc("size"), "basket"],
        max_indexed_baskets,
        "place",
    )
    indexed = materialize(indexed.select("basket", "item"))
    unindexed = materialize(
        large_basket_members.join(indexed, ["basket", "item"], "left_anti").drop("size")
    )
    basket_index = materialize(
        indexed.groupBy("item").agg(
            F.sort_array(F.collect_list("basket")).alias("baskets")
        )
    )

    small_basket_pairs = _small_basket_pairs(
        salted_join(members, large_baskets, "basket", "left_anti")
    )
    enumerated_pairs = union_all(
        [small_basket_pairs, _unindexed_pairs(unindexed, indexed)]
    ).withColumn("seen", F.lit(True))
    candidates = union_all([enumerated_pairs, _index_overlap_pairs(basket_index)])
    candidates = candidates.groupBy("item_a", "item_b").agg(
        F.count("seen").alias("n_seen")
    )
    for side in ("a", "b"):
        candidates = salted_join(
            candidates,
            basket_index.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
            "left",
        )
    n_indexed = F.zeroifnull(F.array_size(F.array_intersect("baskets_a", "baskets_b")))
    return candidates.select(
        "item_a", "item_b", (F.col("n_seen") + n_indexed).alias("n_shared")
    )


def _small_basket_pairs(members: DataFrame) -> DataFrame:
    baskets = members.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return _explode_pairs(baskets.select("items"), "items", "item_a", "item_b")


def _unindexed_pairs(unindexed: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return one row per large basket and item pair where the basket is missing from at least one item's index."""
    members = union_all(
        [
            indexed.withColumn("is_listed", F.lit(True)),
            unindexed.withColumn("is_listed", F.lit(False)),
        ]
    )
    return (
        many_to_many_join(
            [members.withColumnRenamed("item", "partner"), unindexed], "basket"
        )
        .filter(F.col("is_listed") | (F.col("item") < F.col("partner")))
        .select(
            F.least("item", "partner").alias("item_a"),
            F.greatest("item", "partner").alias("item_b"),
        )
    )


def _index_overlap_pairs(basket_index: DataFrame) -> DataFrame:
    """Return the item pairs whose indexes have at least two baskets in common."""
    basket_pairs = _explode_pairs(basket_index, "baskets", "basket_a", "basket_b")
    sides = [
        basket_pairs.withColumnRenamed("item", name) for name in ("item_a", "item_b")
    ]
    item_pairs = many_to_many_join(sides, ["basket_a", "basket_b"])
    return item_pairs.filter(F.col("item_a") < F.col("item_b")).select(
        "item_a", "item_b"
    )


def _explode_pairs(
    rows: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode a sorted array of bounded length into one row per pair of elements."""
    remaining = F.slice(array_col, F.col("_place") + 2, F.array_size(array_col))
    exploded = rows.select("*", F.posexplode(array_col).alias("_place", first_col))
    return exploded.withColumn(second_col, F.explode(remaining)).drop(
        array_col, "_place"
    )
