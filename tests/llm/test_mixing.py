from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_ids_and_texts, words_of
from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import get_executed_plan_nodes
from tillroll.llm.jobs import source_mix
from tillroll.llm.mixing import (
    MixConfig,
    mix_documents,
    compute_mix_rates,
    get_source_names,
)

SIZES = random.Random(0).choices(range(1, 300), k=600)
ROWS = [
    *(
        (n, "word " * size, None, ["a", "B", "é", None, "unlisted"][n % 5])
        for n, size in enumerate(SIZES)
    ),
    *((1_000 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (2_000, "word " * 50_000, None, "B"),
    (2_001, None, None, "silent"),
    *[(2_002, "a repeated row", None, "é")] * 2,
    (None, "no id", None, "é"),
]
MIX = MixConfig(
    {"a": 9, "B": 1, "é": 2, None: 1, "silent": 5}, volume=0.9, max_copies=3
)


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


@pytest.fixture(scope="module")
def rates(spark):
    return compute_mix_rates(documents(spark, ROWS), MIX).collect()


def test_shortfall_from_capped_sources_is_redistributed_iteratively():
    mix = MixConfig({"small": 3, "medium": 2, "large": 1}, volume=1.5, max_copies=2)
    assert mix.targets({"small": 10, "medium": 30, "large": 60}) == {
        "small": 20,
        "medium": 60,
        "large": 70,
    }
    assert MixConfig({"only": 1}, volume=5).targets({"only": 10, "other": 10}) == {
        "only": 20,
        "other": 0,
    }


def test_rates_use_exponential_tilting_to_meet_targets(rates):
    assert_same_rows(
        [(row.doc_id, row.size) for row in rates],
        [(row[0], len(words_of(row[1]))) for row in ROWS],
    )
    for rows in group_by_source(rates).values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        tilts = [
            math.log(row.rate / MIX.volume) / row.size
            for row in rows
            if 1e-100 < row.rate < MIX.max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copy_counts_round_rates_and_meet_target_within_one_document(rates):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= MIX.max_copies
        for row in rates
    )
    for rows in group_by_source(rates).values():
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) < 150


def test_mixing_is_independent_of_partitioning_and_avoids_shuffle(spark, rates):
    copies_by_id = {row.doc_id: row.copies for row in rates}
    mixed = mix_documents(documents(spark, ROWS[::-1]), MIX)
    assert_same_rows(
        collect_ids_and_texts(mixed),
        [row[:2] for row in ROWS for _ in range(copies_by_id[row[0]])],
    )
    assert not [
        node for node in get_executed_plan_nodes(mixed) if node.startswith("Exchange")
    ]


def test_sampling_meets_target_with_constant_custom_size(spark):
    docs = documents(spark, [(n, None, None, "a") for n in range(2_000)])
    total_copies = (
        compute_mix_rates(docs, MixConfig({"a": 1}, volume=1.25), size=F.lit(7))
        .agg(F.sum("copies"))
        .first()[0]
    )
    assert abs(total_copies - 2_500) <= 4


def test_sources_are_sorted_by_code_point_with_nulls_last(spark):
    assert get_source_names(documents(spark, ROWS)) == [
        "B",
        "a",
        "silent",
        "unlisted",
        "é",
        None,
    ]


def test_empty_table(spark):
    assert rows_of(compute_mix_rates(documents(spark, []), MIX)) == []


def test_job_upsamples_corpus_to_150_percent(spark, corpus):
    rows = source_mix(spark, corpus).collect()
    source_groups = group_by_source(rows).values()
    assert sum(group[0].target for group in source_groups) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(
        sum(row.taken for row in group) == pytest.approx(group[0].target, rel=0.02)
        for group in source_groups
    )
    assert all(row.taken <= 2 * row.size for row in rows)
