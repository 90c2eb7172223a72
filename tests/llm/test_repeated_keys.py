from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.support.compare import assert_same_rows
from tillroll.llm.repeated_keys import repartition_by_bucket, find_duplicate_keys


@pytest.mark.parametrize("n_lots", [1, 7])
def test_duplicate_keys_match_brute_force_count(spark, n_lots):
    rng = random.Random(0)
    keys = [
        *rng.choices(range(-5_000, 5_000), k=3_000),
        *[2**40] * 5_000,
        -(2**63),
        2**63 - 1,
        2**63 - 1,
        None,
        None,
    ]
    rows = [*enumerate(keys, -100), *[(0, 2**41)] * 2_000]
    bucketed_df = repartition_by_bucket(
        spark.createDataFrame(rows, "number long, key long"), "number", n_lots
    )
    counts = Counter(key for _, key in rows if key is not None)
    assert_same_rows(
        find_duplicate_keys(bucketed_df, "key", n_lots),
        [(key,) for key, count in counts.items() if count > 1],
    )
