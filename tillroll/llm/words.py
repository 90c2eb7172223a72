"""Word tokenization utilities, as Spark expressions and as array operations for UDFs.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 3 << 20
# For operations whose cost scales with vocabulary size: 4x the text has less than 3x the distinct words.
LARGE_CHUNK_BYTES = 12 << 20
_WORDS_IN_CACHE = 1 << 15


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``distinct[codes[starts[i]:starts[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts())

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each text, given one value per distinct word."""
        return segment_sums(vocab_values[self.codes], self.starts)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across machines."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def few_at_a_time(self) -> Iterator[Words]:
        """Yield consecutive batches of whole texts, sized so that per-word arrays fit in the CPU cache."""
        batch_starts = np.flatnonzero(
            np.diff(self.starts[:-1] // _WORDS_IN_CACHE, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(self.starts) - 1]):
            starts = self.starts[start : end + 1]
            yield Words(
                self.distinct, self.codes[starts[0] : starts[-1]], starts - starts[0]
            )


def split_words(texts: pa.Array) -> Words:
    """Tokenize and dictionary-encode texts, so that expensive operations can run once per distinct word."""
    encoded, counts = [], []
    for chunk in iter_chunks(texts):
        tokens = pc.ascii_split_whitespace(chunk.fill_null(""))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded.append(
            (
                tokens.flatten() if is_word.all() else tokens.flatten().filter(is_word)
            ).dictionary_encode()
        )
        counts.append(segment_sums(is_word, tokens.offsets.to_numpy()))
    words = pa.concat_arrays(encoded)
    return Words(
        words.dictionary, words.indices.to_numpy(), offsets(np.concatenate(counts))
    )


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[starts[i]:starts[i + 1]]``. Empty segments sum to 0."""
    sums = np.zeros(len(starts) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(starts) > 0
    sums[non_empty] = np.add.reduceat(values, starts[:-1][non_empty], dtype=sums.dtype)
    return sums


def take_segments(
    values: np.ndarray, starts: np.ndarray, selection: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected segments of ``values``, concatenated, and their new offsets."""
    old_starts = starts[selection]
    lengths = starts[1:][selection] - old_starts
    new_starts = offsets(lengths)
    indices = np.repeat(old_starts - new_starts[:-1], lengths)
    indices += np.arange(len(indices))
    return values[indices], new_starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(
    words: Words, distinct_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and length of the ``width``-word n-gram starting at each word, truncated at its text's end."""
    hashes = distinct_hashes[words.codes]
    ngram_lengths = np.minimum(
        words.starts[1:][words.owners()] - np.arange(len(hashes)), width
    )
    multipliers = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    ngram_hashes = np.zeros_like(hashes)
    for shift, multiplier in enumerate(multipliers[: len(hashes)]):
        end = len(hashes) - shift
        ngram_hashes[:end] += (
            hashes[shift:] * multiplier * (ngram_lengths[:end] > shift)
        )
    return splitmix64(ngram_hashes), ngram_lengths


def iter_chunks(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``limit`` bytes. An oversized value gets its own slice and is not split."""
    if values.nbytes <= limit or len(values) == 1:
        yield values
    else:
        yield from iter_chunks(values[: len(values) // 2], limit)
        yield from iter_chunks(values[len(values) // 2 :], limit)


def release_buffers() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise hold on to their peak memory."""
    pa.default_memory_pool().release_unused()


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create a single-column Arrow UDF whose working memory is independent of the session's batch size."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(values, limit)]
        )
        release_buffers()
        return results

    return F.arrow_udf(apply_in_chunks, return_type)


def struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
