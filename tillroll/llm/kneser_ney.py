"""Byte-level interpolated Kneser-Ney models of the words in two classes of text.

A model predicts each byte of a word, and then the end-of-word marker, from the preceding bytes. Only the
highest-order n-grams are counted per class. All lower orders use continuation counts shared by both classes,
so a sequence unseen in either class is about equally likely under both, even though one class usually
has ten times as much text as the other.

An n-gram of up to eight bytes is packed into one integer, with its last byte least significant.

The count table is never loaded in full by any process. It is sharded by the two bytes preceding the predicted
byte. Backoff stays within a shard for n-grams of three or more bytes; only the unigram and bigram levels,
with at most 65,536 entries each, are shared across shards.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.words import iter_chunks, offsets

DISCOUNT = 0.75
MAX_ORDER = 8
SHARD_BYTES = 2
_WORD_BATCH_BYTES = 1 << 19


def word_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all words and each word's start offset, ignoring case and surrounding punctuation.

    A space marks both word boundaries. N-grams near the start of a word are truncated at the boundary marker.
    """
    normalized = normalize_words(words)
    lengths = pc.binary_length(normalized).to_numpy() + 1
    starts = offsets(lengths)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(normalized)], normalized), " "
    )[0].as_buffer()
    stream = np.frombuffer(b" " * MAX_ORDER + joined.to_pybytes() + b" ", np.uint8)
    byte_windows = np.ndarray(starts[-1], ">u8", stream, offset=1, strides=1).astype(
        np.uint64
    )
    positions = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)
    return byte_windows & _suffix_mask(np.minimum(positions + 2, order)), starts


def iter_ngram_chunks(
    words: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``word_ngrams`` for each chunk of consecutive words."""
    return (
        word_ngrams(chunk, order) for chunk in iter_chunks(words, _WORD_BATCH_BYTES)
    )


def ngram_shard(ngram_col: str) -> Column:
    return F.shiftright(ngram_col, 8).bitwiseAND(256**SHARD_BYTES - 1)


def ngram_suffix(ngram_col: str) -> Column:
    """Return the n-gram suffix required by ``build_lower_order_levels``."""
    return F.col(ngram_col).bitwiseAND(256 ** (SHARD_BYTES + 1) - 1)


def build_lower_order_levels(suffixes: np.ndarray, order: int) -> list[NgramLevel]:
    """Build the levels shared across shards from the sorted, distinct ``ngram_suffix`` values of all n-grams."""
    return ClassModels.from_counts(
        suffixes, np.ones((1, len(suffixes)), int), min(order, SHARD_BYTES + 1)
    ).shared


def normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), string.punctuation)


def _suffix_mask(n_bytes: int | np.ndarray) -> np.ndarray:
    return ~np.uint64(0) >> np.asarray(8 * (MAX_ORDER - n_bytes), np.uint64)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], np.float64(default))


class NgramLevel(NamedTuple):
    """Discounted n-gram frequencies and the backoff weight of each history."""

    ngrams: np.ndarray
    frequencies: np.ndarray
    histories: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> NgramLevel:
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        histories, history_indices, n_successors = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(history_indices, counts)
        frequencies = (counts - DISCOUNT) / totals[history_indices]
        backoff_weights = DISCOUNT * n_successors / totals
        return cls(
            ngrams,
            frequencies.astype(np.float32),
            histories,
            backoff_weights.astype(np.float32),
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        discounted_probs = _lookup_sorted(self.ngrams, self.frequencies, ngrams, 0.0)
        return (
            discounted_probs
            + _lookup_sorted(self.histories, self.leftovers, ngrams >> 8, 1.0)
            * lower_order_probs
        )


class ClassModels(NamedTuple):
    """Models for classes 0 and 1, with their shared backoff levels stored lowest order first."""

    shared: list[NgramLevel]
    by_class: list[NgramLevel]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ClassModels:
        """Build the models. ``ngrams`` must be distinct and sorted; ``counts`` has one row per class."""
        shared = []
        current_ngrams = ngrams[counts.any(axis=0)]
        for length in range(order - 1, 0, -1):
            is_short = current_ngrams <= _suffix_mask(length)
            suffixes, continuation_counts = np.unique(
                current_ngrams[~is_short] & _suffix_mask(length), return_counts=True
            )
            shared.insert(0, NgramLevel.from_counts(suffixes, continuation_counts))
            current_ngrams = np.union1d(suffixes, current_ngrams[is_short])
        return cls(
            shared,
            [NgramLevel.from_counts(ngrams, class_counts) for class_counts in counts],
        )

    def probabilities(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return, for each class, the probability of every n-gram's last byte given its history."""
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        lower_order_probs = self._shared_probabilities(unique_ngrams, len(self.shared))
        return [
            level.interpolate(unique_ngrams, lower_order_probs)[inverse]
            for level in self.by_class
        ]

    def above(self, lower_order_levels: list[NgramLevel]) -> ClassModels:
        """Return this shard's models with the lowest levels replaced by those from ``build_lower_order_levels``."""
        return self._replace(
            shared=[*lower_order_levels, *self.shared[len(lower_order_levels) :]]
        )

    def _shared_probabilities(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        if not length:
            return np.full(len(ngrams), 1 / 256)
        suffixes, inverse = np.unique(
            ngrams & _suffix_mask(length), return_inverse=True
        )
        return self.shared[length - 1].interpolate(
            suffixes, self._shared_probabilities(suffixes, length - 1)
        )[inverse]
