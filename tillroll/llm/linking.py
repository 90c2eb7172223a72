"""Connected components of similar items, computed from shared buckets without an all-pairs comparison.

The first pass compares each bucket member with the bucket's leader only, which links large duplicate
clusters in linear time. The second pass compares the only pairs that can still change a component: members of
the same bucket that are not yet connected. The result is identical to comparing all pairs within each bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import BloomFilter
from tillroll.operators.components import label_components
from tillroll.operators.joins import salted_join
from tillroll.session import get_shuffle_parallelism
from tillroll.workspace import materialize

MEMBERS_PER_SALT = 64


def drop_singleton_buckets(postings: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` has multiple rows and add ``bucket_size``. For singletons, only keys are shuffled."""
    bucket_sizes = postings.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    collisions = materialize(bucket_sizes.filter(F.col("bucket_size") > 1))
    return salted_join(
        postings.filter(BloomFilter(collisions.select("bucket")).might_hold("bucket")),
        collisions,
        "bucket",
    )


def find_linked_components(
    postings: DataFrame,
    may_match: Callable[[Column, Column], Column],
    confirm: Callable[[DataFrame], DataFrame],
    repost: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each ``node`` that has a verified match with its component (``group``), labelled by one of its nodes.

    ``postings`` is read twice. It has ``bucket``, ``node`` and two node properties: ``weight`` (the member with the
    highest weight is the bucket's leader) and a compact ``sketch``. ``may_match`` prefilters a pair by its sketches,
    and ``confirm`` filters the remaining pairs ``(a, b)`` to verified matches, preserving all their columns.
    Before the second pass, ``repost`` can reindex each remaining ``node`` and its ``group`` with more selective
    buckets and sketches, provided that matching nodes from different groups still share a bucket.
    """

    def find_edges(pairs: DataFrame, *extra_columns: Column) -> DataFrame:
        candidates = pairs.filter(may_match(F.col("sketch"), F.col("other.sketch")))
        return confirm(
            candidates.select(
                F.col("node").alias("a"), F.col("other.node").alias("b"), *extra_columns
            ).distinct()
        )

    postings = postings.select("bucket", "node", "weight", "sketch")
    leaders = postings.groupBy("bucket").agg(
        F.max(F.struct("weight", "node", "sketch")).alias("other")
    )
    leader_pairs = materialize(
        salted_join(postings, leaders, "bucket").filter(
            F.col("node") != F.col("other.node")
        )
    )
    components = materialize(
        label_components(find_edges(leader_pairs), "a", "b").toDF("node", "group")
    )

    members = salted_join(leader_pairs.drop("other"), components, "node", "left")
    members = _filter_multi_group_buckets(
        members.withColumn("group", F.coalesce("group", "node"))
    )
    if repost:
        members = _filter_multi_group_buckets(
            materialize(repost(members.select("node", "group").distinct()))
        )
    pairs = _generate_cross_group_pairs(materialize(members))
    cross_group_edges = find_edges(
        pairs, F.col("group").alias("group_a"), F.col("other.group").alias("group_b")
    )
    merged = materialize(
        label_components(cross_group_edges, "group_a", "group_b").toDF(
            "group", "merged"
        )
    )
    relabeled = salted_join(components, merged, "group", "left").select(
        "node", F.coalesce("merged", "group").alias("group")
    )
    return relabeled.union(merged).distinct()


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``of_a`` and ``of_b`` to ``pairs`` by joining each side to ``values``, a (node, value) lookup table."""
    for side in ("a", "b"):
        pairs = salted_join(pairs, values.toDF(side, f"of_{side}"), side)
    return pairs


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple groups, adding the ``largest`` group and the salt count (``lanes``)."""
    multi_group_buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.ceil(F.sum("count") / MEMBERS_PER_SALT).alias("lanes"),
        )
        .filter(F.col("groups") > 1)
    )
    return salted_join(members, multi_group_buckets, "bucket")


def _generate_cross_group_pairs(members: DataFrame) -> DataFrame:
    """Pair members of the same bucket from different groups. A bucket's largest group is never joined to itself.

    Large buckets are salted (``lane``), and members outside the largest group are replicated across all salt values.
    """
    salted = members.withColumn("lane", F.pmod(F.xxhash64("node"), "lanes"))
    replicated = members.filter(F.col("group") != F.col("largest")).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        F.struct("group", "node", "sketch").alias("other"),
    )
    join_keys = ["bucket", "lane"]
    n_partitions = get_shuffle_parallelism(members.sparkSession)
    pairs = salted.repartition(n_partitions, *join_keys).join(
        replicated.repartition(n_partitions, *join_keys), join_keys
    )
    return pairs.filter(
        (F.col("group") == F.col("largest")) | (F.col("group") > F.col("other.group"))
    )
