"""MinHash signatures over the character n-grams of lines, using only built-in DataFrame functions.

An edit changes only the n-grams that overlap it, regardless of line length or script. Two lines agree on a
signature coordinate with a probability roughly equal to the Jaccard similarity J of their n-grams.

A short line has 64 coordinates of 7 bits. These form 64 LSH keys of five coordinates each, so two lines share
a key with a probability of about 1 - (1 - J^5)^64.

Longer lines in the same language share so many short n-grams that such keys would make a constant fraction of
all pairs candidates. They use long n-grams and 24 keys instead, each with one 16-bit coordinate from each half
of the line. Two lines share a key with a probability of about 1 - (1 - J^2)^24, and rarely just because they
have a word or phrase in common.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SHORT_KEYS = 64
NUM_LONG_KEYS = 24
LONG_LINE_LENGTH = 64
# Maps minimum line length to n-gram size.
GRAM_SIZES = {1: 2, 20: 3, 50: 4, LONG_LINE_LENGTH: 8, 160: 10, 1_600: 12, 16_000: 20}
# Overlapping long n-grams are mostly affected by the same edits, so sample about this many per line by hash.
_LONG_GRAMS_PER_LINE = 128
# Always keep this many n-grams at each end, so that a line with few distinct n-grams has samples in both halves.
_BOUNDARY_GRAMS = 8
# All pairwise differences are distinct, so any two keys share at most one coordinate.
_KEY_OFFSETS = (0, 1, 4, 9, 11)
_MULTIPLIERS = random.Random(0).sample(range(1, 2**63, 2), NUM_SHORT_KEYS)
# If long lines have fewer equal coordinates than this, a shared key is a chance collision.
_MIN_EQUAL_COORDINATES = 6
_HIGH_BITS_MASK = ~0x7F7F_7F7F_7F7F_7F7F
_EVEN_BYTES_MASK = 0x007F_007F_007F_007F


def compute_ngram_signatures(lines: DataFrame, max_edits: Column) -> DataFrame:
    """Compute the MinHash ``signature`` of the ``normal`` text for each ``spelling`` and applicable ``gram_size``.

    A line gets a signature for every n-gram size used by lines up to ``max_edits`` characters shorter, so two lines
    within that edit distance both have one at the shorter line's size. A signature is an array of longs holding
    bit-packed coordinates. The hash functions rely on integer overflow, so ANSI mode must be off.
    """
    length = F.length("normal")
    min_lengths = list(GRAM_SIZES)
    with_lengths = lines.select(
        "spelling",
        "normal",
        length.alias("length"),
        (length - max_edits).alias("shortest"),
    )
    gram_sizes = [
        F.when(
            (F.col("length") >= start) & (F.col("shortest") < end), GRAM_SIZES[start]
        )
        for start, end in zip(min_lengths, [*min_lengths[1:], 2**31])
    ]
    with_gram_size = with_lengths.select(
        "spelling", "normal", F.explode(F.array(*gram_sizes)).alias("gram_size")
    )
    return _compute_short_signatures(with_gram_size.filter(~has_long_grams())).union(
        _compute_long_signatures(with_gram_size.filter(has_long_grams()))
    )


def has_long_grams() -> Column:
    return F.col("gram_size") >= GRAM_SIZES[LONG_LINE_LENGTH]


def short_key(first: Column) -> Column:
    """Return the LSH key starting at coordinate ``first`` for a short n-gram row of ``compute_ngram_signatures``.

    The shortest lines are the most sensitive to edits, so their keys omit one coordinate.
    """

    def get_coordinate(offset: int) -> Column:
        index = (first + offset) % NUM_SHORT_KEYS
        packed = F.col("signature")[F.shiftright(index, 3)]
        return F.call_function("shiftright", packed, index % 8 * 8).bitwiseAND(127)

    gram_size = F.col("gram_size")
    optional, *required = map(get_coordinate, _KEY_OFFSETS)
    return F.xxhash64(
        gram_size, first, F.when(gram_size > GRAM_SIZES[1], optional), *required
    )


def long_key(number: Column) -> Column:
    """Return the LSH key at index ``number`` for a long n-gram row of ``compute_ngram_signatures``."""
    packed = F.col("signature")[F.shiftright(number, 1)]
    coordinates = F.call_function("shiftright", packed, number % 2 * 32).bitwiseAND(
        2**32 - 1
    )
    return F.shiftleft(
        (F.col("gram_size") * NUM_LONG_KEYS + number).cast("long"), 32
    ).bitwiseOR(coordinates)


def compress_signature(signature: Column) -> Column:
    """Truncate each coordinate of a long n-gram signature to seven bits, packed one per byte."""
    return F.array(
        *(
            signature[i]
            .bitwiseAND(_EVEN_BYTES_MASK)
            .bitwiseOR(signature[i + 1].bitwiseAND(_EVEN_BYTES_MASK << 8))
            for i in range(0, NUM_LONG_KEYS // 2, 2)
        )
    )


def signatures_match(left: Column, right: Column) -> Column:
    """Check whether two ``compress_signature`` results agree on more coordinates than expected by chance.

    Coordinates have seven bits, so subtracting a non-zero XOR from 128 clears the high bit of that byte.
    """
    # Add the most significant byte's 128 last, by flipping the sign bit, to avoid overflow.
    residuals = (
        F.lit(_HIGH_BITS_MASK + 2**63) - left[i].bitwiseXOR(right[i])
        for i in range(NUM_LONG_KEYS // 4)
    )
    return (
        sum(
            F.bit_count(residual.bitwiseXOR(-(2**63)).bitwiseAND(_HIGH_BITS_MASK))
            for residual in residuals
        )
        >= _MIN_EQUAL_COORDINATES
    )


def _compute_short_signatures(lines: DataFrame) -> DataFrame:
    gram_size = F.col("gram_size")
    padding = F.repeat(F.lit("\n"), gram_size - 1)
    # A fixed width of four bytes per character allows slicing an n-gram without scanning from the start of the line.
    encoded = F.encode(F.concat(padding, "normal", padding), "UTF-32")
    positions = F.sequence(F.lit(1), F.length("wide") - 4 * gram_size + 1, F.lit(4))
    minhash_exprs = [
        f"shiftright(min(hash * {multiplier}), 24) & 127" for multiplier in _MULTIPLIERS
    ]
    return (
        lines.select("spelling", "gram_size", encoded.alias("wide"))
        .withColumn("at", F.explode(positions))
        .select(
            "spelling",
            "gram_size",
            F.xxhash64(F.substring("wide", F.col("at"), 4 * gram_size)).alias("hash"),
        )
        .groupBy("spelling", "gram_size")
        .agg(_pack_coordinates(minhash_exprs, bits=8).alias("signature"))
    )


def _compute_long_signatures(lines: DataFrame) -> DataFrame:
    gram_size = F.col("gram_size")
    position = F.col("at")
    last_position = F.col("last")
    is_sampled = (
        F.shiftrightunsigned("hash", 32) * last_position < _LONG_GRAMS_PER_LINE << 32
    )
    minhash_exprs = [
        f"shiftright(min(hash * {multiplier}), 24) & 65535"
        for multiplier in _MULTIPLIERS[:NUM_LONG_KEYS]
    ]
    merged_halves = [
        F.expr(f"bit_or(shiftleft(lowest[{i}], 16 * half))")
        for i in range(NUM_LONG_KEYS // 2)
    ]
    return (
        lines.select(
            "spelling", "gram_size", F.encode("normal", "UTF-16LE").alias("wide")
        )
        .withColumn("last", F.shiftright(F.length("wide"), 1) - gram_size)
        .withColumn("at", F.explode(F.sequence(F.lit(0), last_position)))
        .withColumn(
            "hash", F.xxhash64(F.substring("wide", 2 * position + 1, 2 * gram_size))
        )
        .filter(
            is_sampled | (F.least(position, last_position - position) < _BOUNDARY_GRAMS)
        )
        .groupBy(
            "spelling",
            "gram_size",
            (2 * position > last_position).cast("int").alias("half"),
        )
        .agg(_pack_coordinates(minhash_exprs, bits=32).alias("lowest"))
        .groupBy("spelling", "gram_size")
        .agg(F.array(*merged_halves).alias("signature"))
    )


def _pack_coordinates(coordinates: list[str], bits: int) -> Column:
    """Pack the SQL expressions in ``coordinates`` into an array of longs, using ``bits`` bits for each."""
    per_long = 64 // bits
    shifted = [
        f"shiftleft({coordinate}, {bits * (i % per_long)})"
        for i, coordinate in enumerate(coordinates)
    ]
    return F.array(
        *(
            F.expr(" | ".join(shifted[i : i + per_long]))
            for i in range(0, len(shifted), per_long)
        )
    )
