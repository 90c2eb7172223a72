"""Exact filtering of text pairs by an edit distance threshold, using only DataFrame functions.

Levenshtein distance is quadratic in the text length, so it is computed only as a fallback. Most similar pairs
are accepted by a cheap upper bound, and most others are rejected by a lower bound from their prefixes or
suffixes. Neither optimization changes the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import evaluate_once

_LOOKAHEAD_WORDS = 6
_MAX_EXACT_GAP_LENGTH = 64
_SEGMENT_LENGTH = 500
_LONG_TEXT_LENGTH = 8 * _SEGMENT_LENGTH
_PROBE_LENGTH = 32
# Unrelated texts need about three edits per four characters, so this many characters per allowed edit reject them.
_AFFIX_CHARS_PER_EDIT = 1.55


def filter_by_edit_distance(
    pairs_df: DataFrame, left: Column, right: Column, max_edits: Column
) -> DataFrame:
    """Return the rows where ``left`` is within ``max_edits`` edits of ``right``. Both texts must be non-null."""
    rows = pairs_df.select(
        F.struct("*").alias("pair"),
        left.alias("a"),
        right.alias("b"),
        max_edits.alias("allowed"),
    )
    a = F.col("a")
    b = F.col("b")
    max_edits = F.col("allowed")
    is_distant = (F.length(a) <= _LONG_TEXT_LENGTH) & _affix_exceeds_distance(
        a, b, max_edits
    )
    rows = rows.withColumn("is_distant", evaluate_once(is_distant)).filter(
        ~F.col("is_distant")
    )
    rows = _transform_pair(rows, lambda text: F.split(text, " "))
    rows = rows.withColumn(
        "fits", evaluate_once(_word_alignment_upper_bound(a, b) <= max_edits)
    )
    rows = _transform_pair(rows, lambda words: F.when(~F.col("fits"), words))
    rows = _transform_pair(_strip_common_affixes(rows), _join_words)
    return rows.filter(F.col("fits") | _is_within_distance(a, b, max_edits)).select(
        "pair.*"
    )


def _transform_pair(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to columns ``a`` and ``b``, evaluating it only once for each."""
    pair = F.struct(*(transform(F.col(side)).alias(side) for side in "ab"))
    return rows.withColumn("both", evaluate_once(pair)).withColumns(
        {side: F.col("both")[side] for side in "ab"}
    )


def _join_words(words: Column) -> Column:
    """Join words with a space after each. A trailing space on both texts does not affect their distance."""
    return F.array_join(F.array_append(words, ""), " ")


def _word_alignment_upper_bound(words: Column, other_words: Column) -> Column:
    """Compute an upper bound on the edit distance by greedily aligning equal words and summing the gap costs.

    The accumulator tracks the running ``cost`` and the number of words consumed from each text. It skips ahead
    in ``other_words`` only to reach two consecutive matching words. Within a gap, the lookahead is doubled on
    every second attempt, quadrupled on every fourth, and so on, to recover from an insertion of any length.
    """

    def make_state(cost: Column, n_words: Column, n_other_words: Column) -> Column:
        return F.struct(
            cost.alias("cost"), n_words.alias("words"), n_other_words.alias("others")
        )

    def cost_up_to(acc: Column, pos: Column, other_pos: Column) -> Column:
        gaps = [
            _slice_words(words, acc["words"], pos),
            _slice_words(other_words, acc["others"], other_pos),
        ]
        return acc["cost"] + _bind_once(
            F.array(*map(_join_words, gaps)), lambda pair: _gap_cost(pair[0], pair[1])
        )

    def align_word(acc: Column, pos: Column) -> Column:
        word, other_pos = F.get(words, pos), acc["others"]

        def realign(match_pos: Column) -> Column:
            is_match = (match_pos >= other_pos) & F.get(words, pos + 1).eqNullSafe(
                F.get(other_words, match_pos + 1)
            )
            return F.when(
                is_match,
                make_state(cost_up_to(acc, pos, match_pos), pos + 1, match_pos + 1),
            ).otherwise(acc)

        attempt = pos - acc["words"] + 1
        lookahead = _LOOKAHEAD_WORDS * attempt.bitwiseAND(-attempt)
        offset = (
            F.array_position(
                _slice_words(other_words, other_pos, other_pos + lookahead), word
            ).cast("int")
            - 1
        )
        match_pos = other_pos + F.when(
            word == F.get(other_words, other_pos + 1), 1
        ).otherwise(offset)
        is_aligned = (pos == acc["words"]) & (word == F.get(other_words, other_pos))
        return F.when(
            is_aligned, make_state(acc["cost"], pos + 1, other_pos + 1)
        ).otherwise(_bind_once(match_pos, realign))

    positions = F.sequence(F.lit(0), F.size(words) - 1)
    initial = make_state(F.lit(0), F.lit(0), F.lit(0))
    return F.aggregate(
        positions,
        initial,
        align_word,
        lambda acc: cost_up_to(acc, F.size(words), F.size(other_words)),
    )


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    """Return the words in the index range ``[start, end)``. Unlike ``slice``, this does not read the whole array."""
    return F.transform(
        F.array_repeat(start, end - start),
        lambda base, offset: F.get(words, base + offset),
    )


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once regardless of how often it is referenced."""
    return F.transform(F.array(expr), func)[0]


def _gap_cost(left: Column, right: Column) -> Column:
    max_length = F.greatest(F.length(left), F.length(right))
    return F.when(
        max_length <= _MAX_EXACT_GAP_LENGTH, F.levenshtein(left, right)
    ).otherwise(max_length)


def _strip_common_affixes(rows: DataFrame) -> DataFrame:
    """Strip the common leading and trailing words from ``a`` and ``b``, which preserves their distance."""
    first_mismatch = F.array_position(
        F.zip_with("a", "b", lambda a, b: a.eqNullSafe(b)), False
    ).cast("int")
    for _ in ("from the start", "from the end"):
        rows = rows.withColumn("first_unequal", first_mismatch)
        rows = _transform_pair(
            rows,
            lambda words: F.reverse(
                F.slice(words, F.col("first_unequal"), F.size(words))
            ),
        )
    return rows


def _is_within_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check the distance threshold, trying the cheapest bounds first. The segment bound runs in linear time."""
    within_segment_bound = _segment_upper_bound(left, right) <= max_edits
    return (
        F.when((F.length(left) > _LONG_TEXT_LENGTH) & within_segment_bound, True)
        .when(_affix_exceeds_distance(left, right, max_edits), False)
        .when(
            F.length(left).between(2 * _SEGMENT_LENGTH, _LONG_TEXT_LENGTH)
            & within_segment_bound,
            True,
        )
        .otherwise(F.call_function("levenshtein", left, right, max_edits) >= 0)
    )


def _affix_exceeds_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the prefixes or suffixes alone are more than ``max_edits`` edits apart.

    This is a lower bound: trimming the same number of characters from the same end of both texts never increases
    their distance. An affix is compared in full only if a short probe suggests the texts are unrelated there.
    """
    affix_length = (max_edits * _AFFIX_CHARS_PER_EDIT).cast("int")
    n_trimmed = F.greatest(F.length(left), F.length(right)) - affix_length

    def exceeds_threshold(affix: Callable[[Column, Column], Column]) -> Column:
        probe_edits = F.levenshtein(
            affix(left, F.lit(_PROBE_LENGTH)), affix(right, F.lit(_PROBE_LENGTH))
        )
        affix_edits = F.levenshtein(
            affix(left, F.length(left) - n_trimmed),
            affix(right, F.length(right) - n_trimmed),
        )
        return F.when(
            (n_trimmed > affix_length) & (2 * probe_edits > _PROBE_LENGTH),
            affix_edits > max_edits,
        ).otherwise(False)

    return exceeds_threshold(F.left) | exceeds_threshold(F.right)


def _segment_upper_bound(left: Column, right: Column) -> Column:
    """Split both texts into the same number of segments and sum the distances between corresponding segments."""
    n_segments = F.ceil(F.octet_length(left) / _SEGMENT_LENGTH)

    def get_segment(text: Column, index: Column) -> Column:
        length = F.ceil(F.length(text) / n_segments)
        return F.substr(text, (index * length + 1).cast("int"), length.cast("int"))

    def add_segment_distance(acc: Column, index: Column) -> Column:
        return acc + F.levenshtein(get_segment(left, index), get_segment(right, index))

    return F.aggregate(
        F.sequence(F.lit(0), n_segments - 1), F.lit(0), add_segment_distance
    )
