"""A blocked Bloom filter, built and probed using only DataFrame functions.

Each key sets four bits in one 64-bit word. There are no false negatives, and the false positive rate is
about 1 in 200. The size is capped so that every task can hold a copy. Beyond 8 million keys the false
positive rate rises, which sends more rows to the downstream exact check but does not affect the results.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 21
KEYS_PER_WORD = 4


class BloomFilter:
    def __init__(self, keys: DataFrame, max_words: int = MAX_WORDS):
        """Build the filter from a single-column DataFrame. Materialize ``keys`` first, as it is read twice."""
        self._size = min(max(math.ceil(keys.count() / KEYS_PER_WORD), 1), max_words)
        word_index, mask = self._place(keys[0])
        zeros_df = keys.sparkSession.range(self._size, numPartitions=1).withColumn(
            "bits", F.lit(0).cast("long")
        )
        words_df = (
            zeros_df.union(keys.select(word_index, mask))
            .groupBy("id")
            .agg(F.bit_or("bits").alias("bits"))
        )
        self._words = words_df.agg(
            F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
        ).scalar()

    def might_hold(self, key: Column | str) -> Column:
        word_index, mask = self._place(key)
        return F.bitwise_not(self._words[word_index.cast("int")]).bitwiseAND(mask) == 0

    def _place(self, key: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        positions = (
            F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12, 18)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return F.shiftrightunsigned(key_hash, 24) % self._size, reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )
