"""Quality filtering based on tokeniser fertility, i.e. how well public vocabularies fit a text.

Texts are tokenised word by word, and three metrics are averaged across the vocabularies:

* ``chars_per_token``: low for all-caps text, noise and encoding errors, high for runs of one symbol.
* ``byte_share``: the fraction of tokens that are byte fallbacks for out-of-vocabulary characters.
* ``token_entropy``: the token entropy over consecutive windows of up to 64 tokens, normalised by its maximum.
  It is low for lists and repetitive text and, unlike whole-text entropy, does not grow with length.

Typical values vary by language, so outlier bands are computed per language and script.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.vocabularies import WordTokenizer, load_word_tokenizer
from tillroll.llm.words import (
    LARGE_CHUNK_BYTES,
    Words,
    chunked_udf,
    iter_chunks,
    offsets,
    segment_sums,
    split_words,
    struct_array,
    take_segments,
    window_hashes,
)
from tillroll.operators.joins import salted_join
from tillroll.workspace import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "byte_share", "token_entropy")
# Unicode scripts with their own bands. All other scripts, and texts without letters, are classified as "Other".
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Thai Han Hiragana Katakana Hangul".split()
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
ENTROPY_WINDOW = 64
_MAX_WORD_LENGTH = 1_000
_WORD_BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the fertility filter.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of its words are in repeated windows.

    A band extends ``reach`` interquartile ranges (IQRs) beyond the quartiles of the remaining texts with the same
    language and script. It is wider for texts shorter than the median, whose metrics have higher variance. The IQR
    is floored at ``min_spread``. A null language, or one with fewer than ``min_texts`` texts, falls back to the
    bands of its script.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 3.0
    min_spread: float = 0.01
    min_texts: int = 20


def check_fertility(
    docs: DataFrame,
    vocabulary_files: Sequence[str | Path],
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Compute fertility metrics for each document and check them against ``rules``.

    Returns one row per input row with ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``script``, the
    ``METRIC_COLUMNS`` and ``out_of_band`` (the names of the metrics outside their band).

    ``docs`` must also have a ``lang`` column. ``vocabulary_files`` are SentencePiece models or ``.tiktoken`` ranks.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    8-word windows that occur more than once. Texts are never truncated. A null or empty text has counts and metrics
    of 0 and is rejected. Band bounds are inclusive. Duplicate rows and null ids are each counted, other columns are
    ignored, and empty input returns no rows.
    """
    tokenizers = [load_word_tokenizer(path) for path in vocabulary_files]
    fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "script string",
        *(f"{name} double" for name in METRIC_COLUMNS),
    ]
    metrics_udf = chunked_udf(
        partial(_compute_text_metrics, tokenizers=tokenizers),
        ", ".join(fields),
        LARGE_CHUNK_BYTES,
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = materialize(
        docs.select("doc_id", "lang", metrics_udf("text").alias("measured"))
        .select("doc_id", "lang", "measured.*")
        .withColumn(
            "base_failed", (F.col("n_words") < max(rules.min_words, 1)) | too_repetitive
        )
    )
    for name, keys in {
        "of_language": ["script", "lang"],
        "of_script": ["script"],
    }.items():
        metrics_df = salted_join(
            metrics_df,
            materialize(_compute_quartiles(metrics_df, keys, name)),
            keys,
            "left",
        )
    group_stats = F.when(
        F.col("of_language.texts") >= rules.min_texts, F.col("of_language")
    ).otherwise(F.col("of_script"))
    out_of_band = F.array_compact(
        F.array(
            *(
                F.when(_is_out_of_band(name, group_stats, rules), name)
                for name in METRIC_COLUMNS
            )
        )
    )
    passes_checks = ~F.col("base_failed") & (F.size(out_of_band) == 0)
    return metrics_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_checks.alias("kept"),
        "script",
        *METRIC_COLUMNS,
        out_of_band.alias("out_of_band"),
    )


def _compute_quartiles(
    metrics_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Compute quartiles per group. Rounding first limits the aggregation state to a few thousand counters per group."""
    quartiles = [
        F.percentile(F.round(metric, 3), [0.25, 0.75]).alias(metric)
        for metric in METRIC_COLUMNS
    ]
    median_words = F.exp(F.percentile(F.round(F.log("n_words"), 2), 0.5)).alias(
        "median_words"
    )
    group_stats = F.struct(F.count("*").alias("texts"), median_words, *quartiles)
    return (
        metrics_df.filter(~F.col("base_failed"))
        .groupBy(*keys)
        .agg(group_stats.alias(output_col))
    )


def _is_out_of_band(metric: str, group_stats: Column, rules: FertilityRules) -> Column:
    q1 = group_stats[metric][0]
    q3 = group_stats[metric][1]
    length_factor = F.sqrt(
        F.greatest(F.try_divide(group_stats["median_words"], "n_words"), F.lit(1.0))
    )
    margin = rules.reach * F.greatest(q3 - q1, F.lit(rules.min_spread)) * length_factor
    return ~F.col(metric).between(q1 - margin, q3 + margin)


def _compute_text_metrics(
    texts: pa.Array, tokenizers: Sequence[WordTokenizer]
) -> pa.StructArray:
    words = split_words(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    hashes = words.distinct_hashes()
    word_chars = np.concatenate(
        [batch.totals(lengths) for batch in words.few_at_a_time()]
    )
    metrics = np.mean(
        [_compute_fertility(words, word_chars, tokenizer) for tokenizer in tokenizers],
        axis=0,
    )
    n_symbols, n_dup_lines = zip(
        *(_count_symbols_and_duplicate_lines(text.as_py() or "") for text in texts)
    )
    return struct_array(
        n_words=words.counts(),
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=np.concatenate(
            [
                _count_words_in_repeated_windows(batch, hashes)
                for batch in words.few_at_a_time()
            ]
        ),
        script=_detect_dominant_scripts(words, lengths),
        **dict(zip(METRIC_COLUMNS, metrics)),
    )


def _compute_fertility(
    words: Words, word_chars: np.ndarray, tokenizer: WordTokenizer
) -> list[np.ndarray]:
    encoded = [
        tokenizer.encode(_split_long_words(chunk))
        for chunk in iter_chunks(words.distinct, _WORD_BATCH_BYTES)
    ]
    word_tokens, lengths = map(np.concatenate, zip(*encoded))
    word_starts, batch_stats = offsets(lengths), []
    for batch in words.few_at_a_time():
        tokens, starts = take_segments(word_tokens, word_starts, batch.codes)
        starts = starts[batch.starts]
        batch_stats.append(
            [
                np.diff(starts),
                segment_sums(tokenizer.is_byte[tokens], starts),
                _compute_token_entropy(tokens, np.diff(starts)),
            ]
        )
    n_tokens, n_byte_tokens, entropy = np.hstack(batch_stats)
    return [
        word_chars / np.maximum(n_tokens, 1),
        n_byte_tokens / np.maximum(n_tokens, 1),
        entropy,
    ]


def _split_long_words(words: pa.Array) -> list[str]:
    """Insert spaces into very long words, because tokenisation time is quadratic in word length."""
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    for index in np.flatnonzero(pc.binary_length(words).to_numpy() > _MAX_WORD_LENGTH):
        word = word_list[index]
        word_list[index] = " ".join(
            word[start : start + _MAX_WORD_LENGTH]
            for start in range(0, len(word), _MAX_WORD_LENGTH)
        )
    return word_list


def _compute_token_entropy(tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Compute each text's normalised token entropy over windows of nearly equal size.

    Each window is a matrix row. Rows are sorted so that run lengths give the token frequencies.
    """
    n_windows = -(-n_tokens // ENTROPY_WINDOW)
    window_offsets = offsets(n_windows)
    text_indices = np.repeat(np.arange(len(n_tokens)), n_windows)
    base_sizes, remainders = np.divmod(n_tokens[text_indices], n_windows[text_indices])
    sizes = base_sizes + (
        np.arange(len(text_indices)) - window_offsets[text_indices] < remainders
    )

    rows = np.tile(
        np.arange(-ENTROPY_WINDOW - 1, 0, dtype=np.int32)[::-1], (len(sizes), 1)
    )
    rows[np.arange(ENTROPY_WINDOW + 1) < sizes[:, None]] = tokens
    rows.sort(axis=1)
    run_starts = np.flatnonzero(np.diff(rows.ravel(), prepend=np.int32(0)))
    n_log_n = np.arange(ENTROPY_WINDOW + 1) * np.log(
        np.maximum(np.arange(ENTROPY_WINDOW + 1), 1)
    )
    run_offsets = np.searchsorted(run_starts, window_offsets * rows.shape[1])
    redundancy = segment_sums(
        n_log_n[np.diff(run_starts, append=rows.size)], run_offsets
    )
    max_entropy = segment_sums(n_log_n[sizes], window_offsets)
    return (max_entropy - redundancy) / np.maximum(max_entropy, 1)


def _count_symbols_and_duplicate_lines(text: str) -> tuple[int, int]:
    encoded = text.encode()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return len(encoded) - len(encoded.translate(None, SYMBOLS)), len(lines) - len(
        set(lines)
    )


def _count_words_in_repeated_windows(
    words: Words, distinct_hashes: np.ndarray
) -> np.ndarray:
    hashes, window_sizes = window_hashes(words, distinct_hashes, REPEAT_WINDOW)
    text_window_keys = hashes + words.owners().astype(np.uint64)
    cumulative_starts = offsets(
        pd.Series(text_window_keys).duplicated(keep=False).to_numpy()
        & (window_sizes == REPEAT_WINDOW)
    )
    cumulative_ends = np.concatenate(
        [np.zeros(REPEAT_WINDOW - 1, np.int64), cumulative_starts]
    )[: len(hashes)]
    return segment_sums(cumulative_starts[1:] > cumulative_ends, words.starts)


def _detect_dominant_scripts(words: Words, lengths: np.ndarray) -> pa.Array:
    """Return the script with the most characters in each text. A word is assigned its first match in ``SCRIPTS``."""
    script_ids = np.zeros(len(lengths), np.int8)
    unassigned = np.arange(len(lengths))
    for script_id, unicode_property in enumerate([*SCRIPTS, "L"], 1):
        matches = np.array(
            pc.match_substring_regex(
                words.distinct.take(unassigned), rf"\p{{{unicode_property}}}"
            ),
            bool,
        )
        script_ids[unassigned[matches]], unassigned = script_id, unassigned[~matches]
    names = ["Other", *SCRIPTS, "Other"]
    weights = lengths * (script_ids > 0)
    dominant_ids = []
    for batch in words.few_at_a_time():
        bin_indices = batch.owners() * len(names) + script_ids[batch.codes]
        char_counts = np.bincount(
            bin_indices, weights[batch.codes], len(batch.counts()) * len(names)
        )
        dominant_ids.append(char_counts.reshape(-1, len(names)).argmax(axis=1))
    return pa.array(names).take(np.concatenate(dominant_ids))
