"""Near-duplicate document detection using an inverted-index join on MinHash signature coordinates.

Each document is represented as its set of word shingles, with ASCII letters lowercased; a text shorter than
a shingle counts as one shingle. It is indexed under every (coordinate, value) pair of its signature, and two
documents are candidates if they collide in enough posting lists. As in DivideSkip (Li, Lu and Lu, ICDE 2008),
a document's posting lists are sorted by length, and only the short prefix in which any match must appear is
joined. The long lists are skipped in that join, then intersected per pair to complete the collision count.
Candidates are finally verified against their full shingle sets.

Identical texts are treated as a single node throughout. Null texts and texts without words never match.
A null ``doc_id`` sorts last.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.bloom import BloomFilter
from tillroll.llm.linking import (
    find_linked_components,
    drop_singleton_buckets,
    join_pair_values,
)
from tillroll.llm.steps import (
    get_first_row_per_group,
    pack_rows_with_key,
    evaluate_once,
    stored_result,
)
from tillroll.llm.words import (
    WORD_PATTERN,
    chunked_udf,
    offsets,
    splitmix64,
    split_words,
    struct_array,
    text_or_empty,
    window_hashes,
)
from tillroll.operators.joins import salted_join
from tillroll.workspace import materialize

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``jaccard``.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; it is far lower for more similar pairs.
    """

    jaccard: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.jaccard <= 1
            or self.shingle_words < 1
            or self.collisions_needed() < 1
        ):
            raise ValueError(
                f"{self} needs a jaccard in (0, 1], a shingle and enough coordinates for its miss rate"
            )

    def collisions_needed(self) -> int:
        """Return the minimum number of equal coordinates for a candidate pair, based on the binomial CDF."""
        n, p = self.coordinates, self.jaccard
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    def is_met(self, part: Column, total: Column) -> Column:
        threshold = Fraction(self.jaccard).limit_denominator(10_000)
        return part * threshold.denominator >= total * threshold.numerator

    def is_within_reach(self, one: Column, other: Column) -> Column:
        """Check whether two sets of size ``n_shingles`` can meet the threshold if each shares at most ``n_open``."""
        max_overlap = F.least(one["n_open"], other["n_open"])
        return self.is_met(
            max_overlap, one["n_shingles"] + other["n_shingles"] - max_overlap
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Duplicate
    rows get the same result. Other columns are ignored, and empty input returns no rows.
    """
    component = F.coalesce("first_id", "doc_id")
    return _assign_groups(docs, similarity).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each connected component, including identical rows, to one row with the smallest id.

    All columns are preserved.
    """
    groups = materialize(
        _assign_groups(docs, similarity).select("key", "group").dropna().distinct()
    )
    keyed = pack_rows_with_key(docs, _text_key())
    is_candidate = BloomFilter(groups.select("key")).might_hold("key") & text_or_empty(
        "row.text"
    ).rlike(WORD_PATTERN)
    candidates = salted_join(keyed.filter(is_candidate), groups, "key", "left")
    return (
        keyed.filter(~is_candidate)
        .select("row.*")
        .union(get_first_row_per_group(candidates, F.coalesce("group", "key")))
    )


@stored_result
def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``key`` and ``n_shingles`` per row, with ``group`` and ``first_id`` for possible duplicates."""
    minhash_udf = chunked_udf(
        partial(
            _compute_minhash,
            shingle_words=similarity.shingle_words,
            coordinates=similarity.coordinates,
        ),
        "n_shingles long, signature array<long>",
    )
    sketches = docs.select(
        "doc_id", _text_key().alias("key"), minhash_udf("text").alias("sketch")
    )
    sketches = materialize(sketches.select("doc_id", "key", "sketch.*"))

    min_collisions = similarity.collisions_needed()
    nodes = materialize(_get_candidate_nodes(sketches, min_collisions))
    prefix = F.slice("lists", 1, F.size("lists") - min_collisions + 1)
    size_sketch = F.struct("n_shingles", F.col("n_shingles").alias("n_open"))
    texts = materialize(_fetch_node_texts(nodes, docs))
    components = find_linked_components(
        nodes.select(
            F.explode(prefix).alias("bucket"),
            "node",
            "weight",
            size_sketch.alias("sketch"),
        ),
        may_match=similarity.is_within_reach,
        confirm=partial(_confirm, nodes=nodes, texts=texts, similarity=similarity),
        repost=partial(_build_prefix_postings, texts=texts, similarity=similarity),
    )
    members = salted_join(nodes, components, "node", "left").select(
        F.col("node").alias("key"),
        F.coalesce("group", "node").alias("group"),
        "first_id",
    )
    min_ids = members.groupBy("group").agg(F.min("first_id").alias("first_id"))
    members = salted_join(members.drop("first_id"), min_ids, "group")
    return salted_join(sketches.drop("signature"), members, "key", "left")


def _text_key() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _get_candidate_nodes(sketches: DataFrame, needed: int) -> DataFrame:
    """Return the nodes in at least ``needed`` shared posting lists, with those ``lists`` sorted shortest first.

    A text that appears in long lists is central to its duplicate cluster, so it is weighted higher as a bucket leader.
    """
    postings = sketches.select(
        "doc_id", "key", "n_shingles", F.explode("signature").alias("bucket")
    )
    weight = F.aggregate(
        "lists.bucket_size", F.lit(0.0), lambda acc, size: acc + F.log(size)
    )
    return (
        drop_singleton_buckets(postings)
        .groupBy(F.col("key").alias("node"), "n_shingles")
        .agg(
            F.sort_array(F.collect_set(F.struct("bucket_size", "bucket"))).alias(
                "lists"
            ),
            F.min("doc_id").alias("first_id"),
        )
        .filter(F.size("lists") >= needed)
        .withColumns({"weight": weight, "lists": F.col("lists.bucket")})
    )


def _fetch_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(evaluate_once(_text_key()).alias("node"), "text")
    return texts.filter(
        BloomFilter(nodes.select("node")).might_hold("node")
    ).dropDuplicates(["node"])


def _confirm(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    has_enough_collisions = (
        F.size(F.array_intersect("of_a", "of_b")) >= similarity.collisions_needed()
    )
    pairs = (
        join_pair_values(pairs, nodes.select("node", "lists"))
        .filter(has_enough_collisions)
        .drop("of_a", "of_b")
    )
    overlap_udf = chunked_udf(
        partial(_compute_shingle_overlaps, shingle_words=similarity.shingle_words),
        "shared long, either long",
    )
    overlap = overlap_udf(F.struct("of_a", "of_b"))
    return join_pair_values(pairs, texts).filter(
        similarity.is_met(overlap["shared"], overlap["either"])
    )


def _build_prefix_postings(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Reindex documents that collide but are not yet connected, using exact prefix filtering.

    These mostly consist of a common passage, or are variants just below the threshold of a large duplicate cluster.
    Signatures cannot distinguish them from true matches, and comparing all pairs would be quadratic. With shingles
    ordered rarest first, two sets can share at most the ``n_open`` shingles from their first common one onwards.
    For frequent shingles, that bound is too low to meet the threshold.
    """
    shingle_udf = chunked_udf(
        partial(_hash_shingles, shingle_words=similarity.shingle_words), "array<long>"
    )
    shingle_sets = salted_join(members, texts, "node").select(
        "node", "group", evaluate_once(shingle_udf("text")).alias("set")
    )
    shingles = shingle_sets.withColumn("n_shingles", F.size("set")).withColumn(
        "bucket", F.explode("set")
    )
    cross_group_shingles = (
        shingles.groupBy("bucket")
        .agg(
            F.count("*").alias("frequency"),
            F.min("n_shingles").alias("smallest"),
            (F.min(F.xxhash64("group")) < F.max(F.xxhash64("group"))).alias("is_open"),
        )
        .filter("is_open")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "bucket")
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("n_open"), F.lit(0)
    )
    return (
        salted_join(shingles, cross_group_shingles, "bucket")
        .withColumn("n_open", F.row_number().over(frequency_window).cast("long"))
        .filter(similarity.is_met(F.col("n_open"), min_union_size))
        .select(
            "bucket", "node", "group", F.struct("n_shingles", "n_open").alias("sketch")
        )
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the distinct 64-bit shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    shingle_sets = []
    hashes = words.distinct_hashes()
    for batch in words.few_at_a_time():
        windows = window_hashes(batch, hashes, shingle_words)[0].view(np.int64)
        for start, count in zip(batch.starts, batch.counts()):
            shingles = np.sort(
                windows[start : start + max(count - shingle_words + 1, min(count, 1))]
            )
            shingle_sets.append(
                np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )
    return pa.array(shingle_sets, pa.list_(pa.int64()))


def _compute_minhash(
    texts: pa.Array, shingle_words: int, coordinates: int
) -> pa.StructArray:
    """Compute each text's shingle count and MinHash signature, with the coordinate mixed into every value."""
    shingle_sets = _hash_shingles(texts, shingle_words)
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    multipliers = splitmix64(
        np.arange(1, coordinates + 1, dtype=np.uint64)
    ) | np.uint64(1)
    min_hashes = np.full((len(texts), coordinates), ~np.uint64(0))
    for row, shingles in enumerate(
        np.split(shingle_sets.values.to_numpy().view(np.uint64), np.cumsum(sizes[:-1]))
    ):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = np.multiply.outer(
                multipliers, shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes[row], permuted.min(axis=1), out=min_hashes[row])
    entries = (min_hashes[sizes > 0] ^ multipliers).view(np.int64).ravel()
    signatures = pa.ListArray.from_arrays(offsets((sizes > 0) * coordinates), entries)
    return struct_array(n_shingles=sizes, signature=signatures)


def _compute_shingle_overlaps(
    pairs: pa.StructArray, shingle_words: int
) -> pa.StructArray:
    """Compute the intersection and union sizes of each pair's shingle sets, comparing words rather than hashes."""

    @lru_cache(maxsize=2)
    def get_shingles(text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        )

    sizes = np.zeros((2, len(pairs)), np.int64)
    for row, (left, right) in enumerate(
        zip(*(map(get_shingles, side.to_pylist()) for side in pairs.flatten()))
    ):
        intersection_size = len(left & right)
        sizes[:, row] = intersection_size, len(left) + len(right) - intersection_size
    return struct_array(shared=sizes[0], either=sizes[1])
