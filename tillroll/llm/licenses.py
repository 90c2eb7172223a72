"""Licence notice detection using an exact set-similarity join (PPJoin; Xiao, Wang, Lin and Yu, WWW 2008).

A block of text matches a template if it contains a given fraction of the template's distinct words, in any
order. Words are ranked by the number of blocks in the corpus that contain them, rarest first. A block is a
candidate only if it has enough template words (length filter), its prefix overlaps the template's prefix
(prefix filter), and enough words remain on both sides after the shared word (positional filter). Candidates
are then verified, so there are no false positives or false negatives. Uses only built-in DataFrame functions.

Words are case-insensitive runs of ASCII letters, digits and non-ASCII characters. A block ends at a blank line
or with a line that ends a sentence, so a notice that is wrapped over several lines stays in one block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.license_texts import PHRASES, TEMPLATES
from tillroll.llm.steps import evaluate_once
from tillroll.llm.words import text_or_empty
from tillroll.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Scan the full text of each document for licence phrases and notices.

    Returns one row per input row with ``doc_id``, ``n_words`` and two arrays of matches, sorted by position:

    * ``phrases``: the zero-based ``word`` index at which a phrase starts, and its ``label``.
    * ``notices``: the zero-based ``block`` index, the template's ``label`` and the ``containment`` score.

    ``templates`` are (label, text) pairs. Every label that a block matches is reported, including ties.
    A null text is treated as empty and has no matches. Rows with null or duplicate ids are scanned
    independently, other columns are ignored, and empty input returns no rows.
    """
    word_sets = [(label, set(_split_words(text))) for label, text in templates]
    if not (
        0 < min_containment <= 1 and word_sets and all(words for _, words in word_sets)
    ):
        raise ValueError(
            "A licence scan needs a containment in (0, 1] and templates that have words"
        )
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))

    blocks = F.split(F.lower(text_or_empty()), BLOCK_END_PATTERN)
    tokenized_blocks = F.transform(
        blocks, lambda block: F.regexp_extract_all(block, F.lit(WORD_PATTERN), 0)
    )
    # Materialise only template words, since other words cannot contribute to an overlap.
    filtered_blocks = F.transform(
        "blocks",
        lambda block: F.array_distinct(
            F.filter(block, lambda word: word.isin(vocabulary))
        ),
    )
    scanned = materialize(
        docs.select("doc_id", evaluate_once(tokenized_blocks).alias("blocks"))
        .withColumn("words", evaluate_once(F.flatten("blocks")))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_phrase_positions(phrases).alias("phrases"),
            filtered_blocks.alias("blocks"),
        )
    )
    notices = (
        _find_matching_blocks(
            scanned.select("row", F.posexplode("blocks").alias("block", "words")),
            word_sets,
            min_containment,
        )
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("block", "label", "containment"))
            ).alias("notices")
        )
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _find_phrase_positions(phrases: Mapping[str, str]) -> Column:
    def find_matches(phrase_words: list[str], label: str) -> Column:
        def match_at(word: Column, position: Column) -> Column:
            is_match = (word == phrase_words[0]) & (
                F.slice("words", position + 1, len(phrase_words)) == F.lit(phrase_words)
            )
            return F.when(
                is_match,
                F.struct(
                    position.cast("long").alias("word"), F.lit(label).alias("label")
                ),
            )

        matches = F.array_compact(F.transform("words", match_at))
        return F.when(
            F.array_contains("words", max(phrase_words, key=len)), matches
        ).otherwise(F.array())

    empty_matches = F.array().cast("array<struct<word: long, label: string>>")
    return F.sort_array(
        F.concat(
            empty_matches,
            *(
                find_matches(_split_words(phrase), label)
                for phrase, label in phrases.items()
            ),
        )
    )


def _find_matching_blocks(
    blocks: DataFrame, word_sets: list[tuple[str, set[str]]], min_containment: float
) -> DataFrame:
    """Return the highest ``containment`` for each matching block and label.

    Collected and broadcast data is limited to one row per template word.
    """
    block_counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    vocabulary = {word for _, words in word_sets for word in words}
    words_by_frequency = sorted(
        vocabulary, key=lambda word: (block_counts.get(word, 0), word)
    )
    rank_by_word = {word: rank for rank, word in enumerate(words_by_frequency, 1)}

    prefixes = []
    for label, words in word_sets:
        ranks = sorted(map(rank_by_word.get, words))
        required_overlap = math.ceil(
            Fraction(min_containment).limit_denominator(10_000) * len(ranks)
        )
        prefixes += [
            {
                "rank": rank,
                "label": label,
                "template": ranks,
                "needed": required_overlap,
                "template_left": len(ranks) - position,
            }
            for position, rank in enumerate(ranks[: len(ranks) - required_overlap + 1])
        ]
    min_overlap = min(prefix["needed"] for prefix in prefixes)

    # Search the most frequent words first, so that most lookups exit early.
    ranks = F.transform(
        "words",
        lambda word: len(rank_by_word)
        + 1
        - F.array_position(F.lit(words_by_frequency[::-1]), word),
    )
    return (
        blocks.filter(F.size("words") >= min_overlap)
        .select("row", "block", evaluate_once(F.sort_array(ranks)).alias("ranks"))
        .select(
            "*",
            F.posexplode(F.slice("ranks", 1, F.size("ranks") - min_overlap + 1)).alias(
                "place", "rank"
            ),
        )
        .join(
            F.broadcast(
                blocks.sparkSession.createDataFrame(pa.Table.from_pylist(prefixes))
            ),
            "rank",
        )
        .filter(
            F.least(F.size("ranks") - F.col("place"), "template_left")
            >= F.col("needed")
        )
        .withColumn("overlap", F.size(F.array_intersect("ranks", "template")))
        .filter(F.col("overlap") >= F.col("needed"))
        .groupBy("row", "block", "label")
        .agg(F.max(F.col("overlap") / F.size("template")).alias("containment"))
    )
