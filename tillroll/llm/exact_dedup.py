"""Two-pass exact deduplication that uses Bloom filters to reduce the shuffle.

The first pass inserts each text's hash into a distributed sparse counting filter
(Sanders, Schlag and Müller, 2013), shuffling only cell indices rather than rows. Cells with a count above one
go into a compact filter that is sent to every task. In the second pass, rows rejected by that filter are
guaranteed unique and skip the shuffle. Only the remaining candidates are shuffled and compared by full SHA-256.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space.
Null text is treated as empty, and empty texts are duplicates of each other. A null ``doc_id`` sorts last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import BloomFilter
from tillroll.llm.steps import get_first_row_per_group, pack_rows_with_key
from tillroll.llm.words import text_or_empty
from tillroll.operators.joins import salted_join
from tillroll.workspace import materialize

CELLS_PER_ROW = 256

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def find_exact_duplicate_groups(
    docs: DataFrame, cells_per_row: int = CELLS_PER_ROW
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    ``keep_id`` is the smallest id in the duplicate group. Repeated rows each count toward ``group_size`` and
    get the same ``kept`` flag. Other columns are ignored, and empty input returns no rows.
    """
    digests_df = materialize(docs.select("doc_id", _text_digest().alias("key")))
    is_candidate = _is_duplicate_candidate(digests_df, cells_per_row)
    candidates_df = digests_df.filter(is_candidate)
    groups_df = candidates_df.groupBy("key").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_df = digests_df.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return unique_df.unionByName(salted_join(candidates_df, groups_df, "key")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.equal_null("doc_id", "keep_id").alias("kept"),
        F.lower(F.hex("key")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, cells_per_row: int = CELLS_PER_ROW
) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id even if rows repeat. All columns are preserved."""
    keyed_df = pack_rows_with_key(docs, _text_digest())
    is_candidate = _is_duplicate_candidate(
        materialize(keyed_df.select("key")), cells_per_row
    )
    return (
        keyed_df.filter(~is_candidate)
        .select("row.*")
        .union(get_first_row_per_group(keyed_df.filter(is_candidate), "key"))
    )


def _text_digest() -> Column:
    return F.unhex(
        F.sha2(
            F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
        )
    )


def _is_duplicate_candidate(digests_df: DataFrame, cells_per_row: int) -> Column:
    """Build a predicate on ``key`` that matches all duplicate digests and about one in ``cells_per_row`` others."""
    cell = F.pmod(F.xxhash64("key"), F.lit(max(digests_df.count(), 1) * cells_per_row))
    collisions_df = (
        digests_df.groupBy(cell.alias("cell")).count().filter(F.col("count") > 1)
    )
    return BloomFilter(materialize(collisions_df.select("cell"))).might_hold(cell)
