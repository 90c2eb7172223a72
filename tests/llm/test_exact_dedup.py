from __future__ import annotations

import hashlib
import re

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ids_and_texts,
    null_last,
    generate_text,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import LARGE_DATA_CONF, shuffled_rows
from tillroll.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tillroll.llm.jobs import exact_copies
from tillroll.session import create_isolated_session

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a b",
            "a \r\n b",
            "a\tb",
            "a b ",
            "A b",
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT.replace(" ", "\n"),
        ]
    ),
    *[(50, "repeated row")] * 2,
    (50, "same id, other text"),
    (None, "a b"),
    (None, "no id"),
]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def get_duplicate_ids(text):
    return sorted(
        (doc_id for doc_id, other_text in ROWS if normal(other_text) == normal(text)),
        key=null_last,
    )


@pytest.mark.parametrize("cells_per_row", [1, 256])
def test_duplicate_groups_are_unaffected_by_false_positives(spark, cells_per_row):
    expected = [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(normal(text).encode()).hexdigest(),
        )
        for doc_id, text in ROWS
        for ids in [get_duplicate_ids(text)]
    ]
    assert_same_rows(
        find_exact_duplicate_groups(documents(spark, ROWS), cells_per_row), expected
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    expected = {
        (doc_id, text) for doc_id, text in ROWS if doc_id == get_duplicate_ids(text)[0]
    }
    assert_same_rows(
        collect_ids_and_texts(drop_exact_duplicates(documents(spark, ROWS))), expected
    )


def test_unique_rows_skip_shuffle_and_hot_key_is_shuffled_once_per_task(spark):
    rows = [(n, "flood" if n % 3 == 0 else f"unique {n}") for n in range(6_000)]
    deduplicated = drop_exact_duplicates(
        documents(create_isolated_session(spark, LARGE_DATA_CONF), rows)
    )
    assert len(deduplicated.collect()) == 4_001
    assert 0 < shuffled_rows(deduplicated, by="key") < 100


def test_empty_table(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).isEmpty()
    assert collect_ids_and_texts(drop_exact_duplicates(documents(spark, []))) == []
