from __future__ import annotations

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    find_connected_components,
    collect_ids_and_texts,
    null_last,
    generate_text,
    words_of,
)
from tests.support.compare import assert_same_rows
from tillroll.llm import near_dedup
from tillroll.llm.jobs import near_copies
from tillroll.llm.linking import find_linked_components
from tillroll.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)

BASE = generate_text(1, 200)
LONG = generate_text(2, 50_000)
EDGE = generate_text(3, 104).split(" ")
# Only adjacent texts in the chain are near-duplicates; the rest are connected transitively.
CHAIN = [replace_words(BASE, *range(5, 5 + 18 * step, 6)) for step in range(8)]
# The prefix shares 80 of 100 shingles, exactly the Jaccard threshold; the suffix shares 79 and falls below it.
THRESHOLD_TEXTS = [" ".join(words) for words in (EDGE, EDGE[:84], EDGE[-83:])]
SHORT_TEXTS = [
    "ONE",
    "one two three",
    "É",
    "é",
    "la la la la la la",
    "la la la la la",
    "la la la la",
]
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, "", *reversed(CHAIN), *THRESHOLD_TEXTS, *SHORT_TEXTS]
    ),
    *enumerate(
        [
            LONG,
            replace_words(LONG, 49_000),
            LONG[: len(LONG) // 2] + generate_text(4, 25_000),
        ],
        100,
    ),
    *[(200, "a repeated row")] * 2,
    (200, "the same id with another text"),
    (None, BASE.upper().replace("É", "é")),
    (None, "no id"),
]


@cache
def shingles(text):
    words = words_of((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def linked(one, other):
    left, right = shingles(one[1]), shingles(other[1])
    return bool(left) and 5 * len(left & right) >= 4 * len(left | right)


@pytest.fixture(scope="module")
def first_ids():
    return {
        row: min((doc_id for doc_id, _ in group), key=null_last)
        for row, group in find_connected_components(ROWS, linked).items()
    }


def test_groups_match_brute_force_comparison(spark, first_ids):
    assert (
        len({min_id for (_, text), min_id in first_ids.items() if text in CHAIN}) == 1
    )
    assert (
        len(
            {
                min_id
                for (_, text), min_id in first_ids.items()
                if text in THRESHOLD_TEXTS
            }
        )
        == 2
    )
    expected = [
        (row[0], len(shingles(row[1])), first_ids[row], row[0] == first_ids[row])
        for row in ROWS
    ]
    assert_same_rows(find_near_duplicate_groups(documents(spark, ROWS)), expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, first_ids):
    expected = [row for row, min_id in first_ids.items() if row[0] == min_id]
    assert_same_rows(
        collect_ids_and_texts(drop_near_duplicates(documents(spark, ROWS))), expected
    )


def test_large_bucket_scales_linearly_and_finds_non_leader_links(spark):
    pair_counts = []

    def confirm(pairs):
        pair_counts.append(pairs.count())
        return pairs.filter(
            "least(a, b) >= 3 OR a + b = 1 OR (least(a, b) = 2 AND greatest(a, b) = 700)"
        )

    postings_df = spark.range(2_000).selectExpr(
        "0 AS bucket", "id AS node", "id AS weight", "0 AS sketch"
    )
    groups_df = find_linked_components(
        postings_df, lambda one, other: one == other, confirm
    )
    assert_same_rows(
        groups_df.groupBy("group").agg(F.min("node"), F.count("*")).drop("group"),
        [(0, 2), (2, 1_998)],
    )
    assert sum(pair_counts) < 4 * 2_000


def test_variants_and_shared_passages_group_correctly_with_bounded_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, **kwargs)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rng = random.Random(0)
    text = generate_text(5, 150)
    variants = [
        replace_words(
            text, *rng.sample(range(150), rng.randint(0, 6)), mark=rng.choice("abc")
        )
        for _ in range(400)
    ]
    rows = list(
        enumerate(
            variants + [f"{BASE} {generate_text(1_000 + n, 30)}" for n in range(300)]
        )
    )
    expected = [
        (row[0], min(group)[0])
        for row, group in find_connected_components(rows, linked).items()
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)).select(
            "doc_id", "component_id"
        ),
        expected,
    )
    assert sum(pair_counts) < 20 * len(rows)


def test_empty_table(spark):
    assert collect_ids_and_texts(drop_near_duplicates(documents(spark, []))) == []


def test_config_rejects_too_few_coordinates_for_miss_rate():
    assert SimilarityConfig(jaccard=1.0).collisions_needed() == 128
    with pytest.raises(ValueError):
        SimilarityConfig(coordinates=4)
