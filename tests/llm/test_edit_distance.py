from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.test_line_dedup import edit_distance
from tests.llm.texts import generate_text
from tests.support.compare import assert_same_rows
from tillroll.llm.edit_distance import filter_by_edit_distance


def test_keeps_only_pairs_within_max_edit_distance(spark):
    """Use synthetic texts paired with randomly edited copies."""
    rng = random.Random(0)
    pairs = [("", ""), ("", "a b"), ("a b", "a b"), ("a b", "a b c"), (" a  b", "a b ")]
    for seed in range(300):
        vocabulary = rng.choice(
            [
                generate_text(seed, 200).split(" "),
                ["a", "b", "ab"],
                ["漢字", "字", "😀", "é", "è", ""],
            ]
        )
        words = rng.choices(
            vocabulary, k=rng.choice([1, 5, 40, 150]) if seed % 50 else 1_200
        )
        text = " ".join(words)
        for _ in range(rng.randint(1, 5)):
            pos = rng.choice(
                [0, len(words), rng.randint(0, len(words)), rng.randint(0, len(words))]
            )
            words[pos : pos + rng.choice([0, 1, 10])] = rng.choices(
                vocabulary, k=rng.choice([0, 1, 10])
            )
        pairs.append((text, " ".join(words)))
    distances = [int(edit_distance(*pair)) for pair in pairs]
    rows = [
        (pair_id, *texts, max_distance)
        for pair_id, (pair, distance) in enumerate(zip(pairs, distances))
        for texts in (pair, pair[::-1])
        for max_distance in {
            distance // 2,
            max(distance - 1, 0),
            distance,
            2 * distance,
        }
    ]
    candidates = spark.createDataFrame(
        rows, "number long, one string, other string, allowed int"
    )
    matches = filter_by_edit_distance(
        candidates, F.col("one"), F.col("other"), F.col("allowed")
    )
    assert_same_rows(matches, [row for row in rows if distances[row[0]] <= row[-1]])
