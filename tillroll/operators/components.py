"""Connected components by randomised contraction, after Bögeholz, Brand and Todor (ICDE 2020).

In each iteration, every node selects its minimum-hash neighbour and is labelled with that neighbour or
that neighbour's own selection, whichever has the lower hash. Nodes with the same label are merged, so a
star collapses in one iteration and a chain shrinks to about a third. This repeats until no edges remain.
A high-degree node's neighbours are never collected: minima are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node``, ``component`` (the component's smallest node) and ``component_size`` for each node in ``edges``."""
    labels = materialize(label_components(edges, src_col, dst_col))
    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labels, components, "name").drop("name")


def label_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` in ``edges`` with its label (``name``), an arbitrary node of its component."""
    edges = materialize(
        edges.select(F.col(src_col).alias("a"), F.col(dst_col).alias("b")).dropna()
    )
    label_mappings: list[DataFrame] = []
    while (n_edges := edges.count()) or not label_mappings:
        label_mappings.append(
            materialize(
                _propagate_labels(edges, step=len(label_mappings)), at_most=2 * n_edges
            )
        )
        edges = materialize(_contract_edges(edges, label_mappings[-1]), at_most=n_edges)

    # Compose the mappings from last (smallest) to first to keep all but the final join small.
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = salted_join(mapping, labels.toDF("name", "final_name"), "name", "left")
        labels = joined.select("node", F.coalesce("final_name", "name").alias("name"))
    return labels


def _propagate_labels(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(step), node_col)

    neighbours = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbours = neighbours.groupBy("node").agg(
        F.min_by("neighbour", hash_node("neighbour")).alias("pick")
    )
    label = F.when(hash_node("pick") < hash_node("next_pick"), F.col("pick")).otherwise(
        F.col("next_pick")
    )
    two_hops = salted_join(
        min_neighbours, min_neighbours.toDF("pick", "next_pick"), "pick", null_safe=True
    )
    return two_hops.select("node", label.alias("name"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = salted_join(edges, labels.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
