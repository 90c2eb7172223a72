from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import words_of
from tillroll.llm.bloom import BloomFilter
from tillroll.llm.words import iter_chunks, split_words, window_hashes

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\v\f\r\x1c ", max_size=20), min_size=1, max_size=6
)


@given(TEXTS)
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:])
    decoded = words.distinct.take(words.codes).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.starts, words.starts[1:])
    ] == list(map(words_of, texts))
    assert list(words.totals(np.ones(len(words.distinct), int))) == [
        len(words_of(text)) for text in texts
    ]


@given(TEXTS)
def test_window_hashes_match_iff_windows_are_equal(texts):
    tokenized = split_words(pa.array(texts, pa.string()))
    hashes, _ = window_hashes(tokenized, tokenized.distinct_hashes(), 3)
    windows = [
        tuple(words[i : i + 3])
        for words in map(words_of, texts)
        for i in range(len(words))
    ]
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_chunks_respect_size_limit_and_preserve_all_texts():
    texts = ["x" * size for size in (10, 500, 10, 10, 60, 60, 0)]
    chunks = list(iter_chunks(pa.array(texts), limit=100))
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    present_df = spark.range(5_000)
    absent_df = spark.range(5_000, 55_000)
    default_filter = BloomFilter(present_df)
    saturated_filter = BloomFilter(present_df, max_words=8)
    assert (
        present_df.filter(
            default_filter.might_hold("id") & saturated_filter.might_hold("id")
        ).count()
        == 5_000
    )
    assert absent_df.filter(default_filter.might_hold("id")).count() < 500
    assert absent_df.filter(
        BloomFilter(present_df.filter(F.lit(False))).might_hold("id")
    ).isEmpty()
