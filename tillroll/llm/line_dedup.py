"""Exact and near-duplicate line removal across a corpus, using only DataFrame functions.

Each line is normalised to its lowercase alphanumeric runs, separated by single spaces. Its SimHash is
computed over its distinct words, weighted by length. The 64 bits are split into blocks: by the pigeonhole
principle, two fingerprints within a small Hamming distance agree on most blocks (Manku, Jain and
Das Sarma, WWW 2007). Because one changed word can flip many bits, lines are also bucketed by their n-gram
signatures (see ``compute_ngram_signatures``), regardless of Hamming distance. Candidate pairs are verified
by edit distance, and only the first occurrence in the corpus of each connected component is kept.

Both candidate searches are approximate: lines that are identical after normalisation are always found, and
lines with changed words almost always. Character edits spread throughout a line (one in ten or more) can
cause false negatives, as they leave few n-grams intact. No line is removed without a verified match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import BloomFilter
from tillroll.llm.edit_distance import filter_by_edit_distance
from tillroll.llm.gram_signatures import (
    NUM_LONG_KEYS,
    LONG_LINE_LENGTH,
    NUM_SHORT_KEYS,
    compress_signature,
    signatures_match,
    compute_ngram_signatures,
    has_long_grams,
    long_key,
    short_key,
)
from tillroll.llm.linking import find_linked_components, join_pair_values
from tillroll.llm.repeated_keys import repartition_by_bucket, find_duplicate_keys
from tillroll.llm.steps import id_sort_key, evaluate_once, stored_result
from tillroll.operators.joins import salted_join
from tillroll.operators.weights import tally
from tillroll.session import changed_settings
from tillroll.workspace import materialize

_POSTINGS_PER_TASK = 1_000_000
# Keys are processed in batches so each batch's shuffle files can be deleted before the next.
_KEY_BATCH_SIZE = 24
# Buckets up to this size are pruned early with an all-pairs sketch comparison.
_SMALL_BUCKET_SIZE = 32
# The lowest bit of each 16-bit lane of a long.
_LANE_MASK = 0x0001_0001_0001_0001
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}


@dataclass(frozen=True)
class LineSimilarity:
    """Line matching thresholds. Lines match if ``1 - edit distance / longer length`` is at least ``edit_similarity``.

    Two lines are candidates if their n-gram signatures are similar, or if their fingerprints differ in at most
    ``radius`` of ``blocks`` blocks and in at most ``max_bits`` bits.

    The defaults give 32-bit keys, suitable for a few billion distinct lines. For a hundred times as many,
    use 8 blocks, which gives 40-bit keys.
    """

    edit_similarity: float = 0.8
    radius: int = 3
    blocks: int = 6
    max_bits: int = 10

    def __post_init__(self) -> None:
        if not (0 < self.edit_similarity <= 1 and 0 <= self.radius < self.blocks <= 64):
            raise ValueError(
                f"{self} needs an edit similarity in (0, 1] and more blocks than its radius"
            )

    def masks(self) -> list[int]:
        """Return a signed 64-bit fingerprint mask for each combination of matching blocks."""
        block_masks = [
            sum(1 << bit for bit in range(offset, 64, self.blocks))
            for offset in range(self.blocks)
        ]
        return [
            mask - (mask >> 63 << 64)
            for mask in map(sum, combinations(block_masks, self.blocks - self.radius))
        ]

    def edits_allowed(self, left_length: Column, right_length: Column) -> Column:
        edits_per_10000 = round((1 - self.edit_similarity) * 10_000)
        return (
            F.greatest(left_length, right_length).cast("long")
            * edits_per_10000
            / 10_000
        ).cast("int")

    def may_match(self, left: Column, right: Column) -> Column:
        """Prefilter a candidate pair by its sketches.

        Short lines often collide by chance, so their sketches include ``text`` to reject such pairs before a shuffle.
        """
        max_edits = self.edits_allowed(left["length"], right["length"])
        simhash_matches = (
            F.bit_count(left["simhash"].bitwiseXOR(right["simhash"])) <= self.max_bits
        )
        within_edit_distance = (
            F.call_function("levenshtein", left["text"], right["text"], max_edits) >= 0
        )
        return (
            F.when(F.abs(left["length"] - right["length"]) > max_edits, False)
            .when(
                left["text"].isNotNull() & right["text"].isNotNull(),
                within_edit_distance,
            )
            .otherwise(
                simhash_matches
                | signatures_match(left["signature"], right["signature"])
            )
        )


def drop_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence of each.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original line count ``n_lines``, and
    the zero-based indices of the ``dropped_lines``.

    Text is split on line feeds. The first occurrence is the earliest line of the smallest ``doc_id``, nulls last.
    Lines without a letter or digit are always kept. A null text stays null and has no lines; a text that loses
    all its lines becomes empty. Rows with the same id and text are treated as one document and get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("version"), "text")
    joined = salted_join(
        docs,
        _find_duplicate_lines(docs, similarity),
        ["doc_id", "version"],
        "left",
        null_safe=True,
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped_lines"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return joined.withColumn("lines", F.split("text", "\n")).select(
        "doc_id",
        F.coalesce(deduplicated_text, "text").alias("text"),
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.coalesce("dropped_lines", F.array()).alias("dropped_lines"),
    )


@stored_result
def _find_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``dropped_lines`` for each document that has duplicate lines to remove."""
    lines = docs.select(
        "doc_id",
        "version",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    fingerprints = _compute_fingerprints(lines, similarity)
    hashed_lines = lines.select(
        "doc_id",
        "version",
        "line_no",
        evaluate_once(F.xxhash64("line")).alias("spelling"),
    )
    occurrences = salted_join(
        hashed_lines, fingerprints.select("spelling", "node"), "spelling"
    ).drop("spelling")
    occurrences = materialize(occurrences)
    duplicate_counts = materialize(
        tally(occurrences, "node", count="weight").filter(F.col("weight") > 1)
    )
    postings = _build_postings(fingerprints, duplicate_counts, similarity)
    confirm = partial(
        _confirm,
        normals=_fetch_normalized_candidates(lines, postings),
        similarity=similarity,
    )
    components = materialize(
        find_linked_components(postings, similarity.may_match, confirm)
    )

    bloom_filter = BloomFilter(
        duplicate_counts.select("node").union(components.select("node"))
    )
    members = salted_join(
        occurrences.filter(bloom_filter.might_hold("node")), components, "node", "left"
    ).select(
        F.coalesce("group", "node").alias("group"),
        id_sort_key("doc_id", "version", "line_no").alias("place"),
    )
    first_occurrences = members.groupBy("group").agg(F.min("place").alias("first"))
    return (
        salted_join(members, first_occurrences, "group")
        .filter(F.col("place") != F.col("first"))
        .groupBy("place.doc_id", "place.version")
        .agg(F.sort_array(F.collect_set("place.line_no")).alias("dropped_lines"))
    )


def _compute_fingerprints(
    lines: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Materialize a fingerprint for each distinct line that contains a word.

    Each row has the hash of the raw line (``spelling``) and the hash (``node``), ``length``, ``simhash`` and
    ``signatures`` of the normalised line. Lines with short n-grams also include the normalised ``text``.

    Every step groups by ``spelling``, so the distinct lines are shuffled only once.
    """
    with changed_settings(lines.sparkSession, _ANSI_DISABLED_CONF):
        normalized = lines.select(
            F.xxhash64("line").alias("spelling"), _normalize_line().alias("normal")
        )
        normalized, length = normalized.dropDuplicates(["spelling"]), F.length("normal")
        max_edits = similarity.edits_allowed(length, length)
        signatures = (
            compute_ngram_signatures(normalized, max_edits)
            .groupBy("spelling")
            .agg(F.collect_list(F.struct("gram_size", "signature")).alias("signatures"))
        )
        simhashes = _compute_simhashes(
            normalized, is_short=length - max_edits < LONG_LINE_LENGTH
        )
        return materialize(simhashes.join(signatures.hint("merge"), "spelling"))


def _compute_simhashes(normals: DataFrame, is_short: Column) -> DataFrame:
    """Compute each line's SimHash, packing the counters for four bits into the 16-bit lanes of each sum.

    A lane may safely overflow into the next, because only the vote margin is read. The margin grows with the
    square root of the word count, so it fits even for lines of several megabytes. Duplicate rows would multiply
    the margin, so the input must be unique on ``spelling``.
    """
    votes = [
        F.expr(
            f"sum((shiftrightunsigned(hash, {bit}) & {_LANE_MASK}) * weight) AS votes{bit}"
        )
        for bit in range(16)
    ]
    margins = (
        f"2 * votes{bit} + ({2**15 - 1} - total) * {_LANE_MASK}" for bit in range(16)
    )
    bits = (
        f"shiftleft(shiftrightunsigned({margin}, 15) & {_LANE_MASK}, {bit})"
        for bit, margin in enumerate(margins)
    )
    text = F.when(is_short, F.col("normal")).otherwise("")
    # Without ``evaluate_once``, the line's hash and length would be recomputed for every exploded word.
    line = evaluate_once(
        F.struct(
            F.xxhash64("normal").alias("node"),
            F.length("normal").alias("length"),
            text.alias("text"),
        )
    )
    return (
        normals.withColumn("line", line)
        .select(
            "spelling",
            "line.*",
            F.explode(F.array_distinct(F.split("normal", " "))).alias("word"),
        )
        .withColumns({"hash": F.xxhash64("word"), "weight": F.octet_length("word")})
        .groupBy("spelling", "node", "length", "text")
        .agg(F.sum("weight").alias("total"), *votes)
        .filter(F.col("total") > 0)
        .withColumn("text", F.nullif("text", F.lit("")))
        .select(
            "spelling",
            "node",
            "length",
            "text",
            F.expr(" | ".join(bits)).alias("simhash"),
        )
    )


def _normalize_line() -> Column:
    # Match every run of separators except a single space, which needs no replacement.
    separator = r"[^\p{javaLetterOrDigit}\p{M}]"
    return F.trim(
        F.regexp_replace(F.lower("line"), f"{separator}(?:{separator}++|(?<! ))", " ")
    )


@stored_result
def _build_postings(
    fingerprints: DataFrame, repeats: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Build postings for buckets that contain multiple lines.

    Similar lines share many keys, so buckets with identical members are merged.
    """
    signatures = fingerprints.select("spelling", F.inline("signatures"))
    find_collisions = partial(
        _iter_key_collision_batches,
        batch_postings=fingerprints.count() * _KEY_BATCH_SIZE,
    )
    by_blocks = find_collisions(
        fingerprints.withColumn("gram_size", F.lit(0)), _block_key, similarity.masks()
    )
    by_short_grams = find_collisions(
        materialize(signatures.filter(~has_long_grams())),
        short_key,
        range(NUM_SHORT_KEYS),
    )
    by_long_grams = find_collisions(
        signatures.filter(has_long_grams()), long_key, range(NUM_LONG_KEYS)
    )
    collisions = reduce(DataFrame.union, [*by_long_grams, *by_blocks, *by_short_grams])

    bucket_stats = collisions.groupBy("bucket").agg(
        F.bit_xor("spelling").alias("members"), F.count("*").alias("bucket_size")
    )
    bucket = F.xxhash64("members", "gram_size").alias("bucket")
    merged = salted_join(collisions, bucket_stats, "bucket").select(
        bucket, "bucket_size", "spelling", "gram_size"
    )
    merged = materialize(merged.distinct())
    candidates = fingerprints.filter(
        BloomFilter(merged.select("spelling")).might_hold("spelling")
    )
    with_sketches = materialize(
        salted_join(
            merged, _build_sketches(candidates), ["spelling", "gram_size"]
        ).drop("gram_size")
    )
    postings = _prune_unmatched_postings(with_sketches, similarity)
    return salted_join(postings, repeats, "node", "left").fillna(1, "weight")


def _build_sketches(fingerprints: DataFrame) -> DataFrame:
    """Build one ``sketch`` per line and ``gram_size``, using size 0 for the SimHash block buckets."""
    simhash_entry = F.struct(
        F.lit(0).alias("gram_size"), F.lit(None).cast("array<long>").alias("signature")
    )
    exploded = fingerprints.select(
        "*", F.inline(F.concat("signatures", F.array(simhash_entry)))
    )
    signature = F.when(has_long_grams(), compress_signature(F.col("signature")))
    sketch = F.struct("simhash", "length", "text", signature.alias("signature"))
    return exploded.select("spelling", "gram_size", "node", sketch.alias("sketch"))


def _prune_unmatched_postings(
    postings: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Deduplicate postings by bucket and node, dropping members of small buckets that have no candidate match there.

    Most collisions are false positives, so this keeps them out of the linking stages. Larger buckets are not pruned.
    """
    member = F.struct("node", "sketch", "spelling")
    is_small = F.col("bucket_size") <= _SMALL_BUCKET_SIZE
    small_buckets = postings.filter(is_small).select("bucket", member)
    left, right = F.col("one"), F.col("other")
    is_candidate = F.when(
        left["node"] < right["node"],
        similarity.may_match(left["sketch"], right["sketch"]),
    )
    pairs = (
        small_buckets.toDF("bucket", "one")
        .join(small_buckets.toDF("bucket", "other"), "bucket")
        .filter(is_candidate)
    )
    return (
        pairs.select("bucket", F.inline(F.array(left, right)))
        .union(
            postings.filter(~is_small).select("bucket", "node", "sketch", "spelling")
        )
        .groupBy("bucket", "node", "sketch")
        .agg(F.min("spelling").alias("spelling"))
    )


def _block_key(mask: Column) -> Column:
    return F.xxhash64(mask, F.col("simhash").bitwiseAND(mask))


def _iter_key_collision_batches(
    sketches: DataFrame,
    key: Callable[[Column], Column],
    choices: Sequence[int],
    batch_postings: int,
) -> Iterator[DataFrame]:
    """Yield materialized batches of lines whose ``key`` collides with another line's for any of the ``choices``."""
    n_sketches = max(sketches.count(), 1)
    batch_size = min(max(batch_postings // n_sketches, _KEY_BATCH_SIZE), len(choices))
    n_partitions = math.ceil(n_sketches * batch_size / _POSTINGS_PER_TASK)
    repartitioned = repartition_by_bucket(sketches, "spelling", n_partitions)
    for start in range(0, len(choices), batch_size):
        exploded = repartitioned.withColumn(
            "choice", F.explode(F.lit(list(choices[start : start + batch_size])))
        )
        keyed = exploded.select(
            evaluate_once(key(F.col("choice"))).alias("bucket"),
            "spelling",
            "gram_size",
            "lot",
        )
        duplicate_keys = find_duplicate_keys(keyed, "bucket", n_partitions)
        candidates = keyed.drop("lot").filter(
            BloomFilter(duplicate_keys).might_hold("bucket")
        )
        yield materialize(salted_join(candidates, duplicate_keys, "bucket"))


def _fetch_normalized_candidates(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Fetch the normalised text of lines that share a bucket, filtering out the rest during the scan."""
    is_candidate = BloomFilter(postings.select("spelling")).might_hold("spelling")
    hashed_lines = lines.select(
        "line", evaluate_once(F.xxhash64("line")).alias("spelling")
    )
    normalized = (
        hashed_lines.filter(is_candidate)
        .select(_normalize_line().alias("normal"))
        .distinct()
    )
    return materialize(normalized.select(F.xxhash64("normal").alias("node"), "normal"))


def _confirm(
    pairs: DataFrame, normals: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the candidate pairs within the edit distance threshold."""
    left, right = F.col("of_a"), F.col("of_b")
    max_edits = similarity.edits_allowed(F.length(left), F.length(right))
    return filter_by_edit_distance(
        join_pair_values(pairs, normals), left, right, max_edits
    ).select(*pairs.columns)
