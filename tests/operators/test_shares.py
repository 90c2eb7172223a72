from __future__ import annotations

from tests.support.compare import assert_same_rows
from tillroll.operators.shares import group_minor_keys, share_labels, share_of_total


def counts(spark, counts_by_name):
    return spark.createDataFrame(list(counts_by_name.items()), "name string, n long")


def labels(spark, counts_by_name):
    return [
        row.label
        for row in share_labels(counts(spark, counts_by_name), "name", "n")
        .orderBy("position")
        .collect()
    ]


def test_key_at_three_percent_threshold_is_not_grouped_into_other(spark):
    expected = [
        "a\n94 (94.0%)",
        "b\n3 (3.0%)",
        "Other\n3 (3.0%)\n---\nc: 2 (2.0%)\nd: 1 (1.0%)",
    ]
    assert labels(spark, {"a": 94, "b": 3, "c": 2, "d": 1}) == expected


def test_other_group_is_omitted_without_minor_keys(spark):
    assert labels(spark, {"a": 15, None: 1}) == ["a\n15 (93.8%)", "None\n1 (6.2%)"]


def test_tied_minor_keys_sort_by_name_with_nulls_last(spark):
    assert labels(spark, {"a": 97, None: 1, "z": 1, "": 1})[1].endswith(
        "---\n: 1 (1.0%)\nz: 1 (1.0%)\nNone: 1 (1.0%)"
    )


def test_minor_key_group_sorts_last_and_excludes_key_named_other(spark):
    grouped_df = group_minor_keys(
        counts(spark, {"a": 90, "Other": 4, "b": 2, "c": 2, "d": 2}), "name", "n"
    )
    assert_same_rows(
        grouped_df,
        [
            (1, "a", 90, 90.0, False, 1),
            (2, "Other", 4, 4.0, False, 1),
            (3, "Other", 6, 6.0, True, 3),
        ],
    )


def test_share_is_null_when_total_is_zero(spark):
    assert_same_rows(share_of_total(counts(spark, {"a": 0}), "n"), [("a", 0, None)])
