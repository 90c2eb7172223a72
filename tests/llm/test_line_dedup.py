from __future__ import annotations

import random
from functools import cache

import numpy as np
import regex
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    find_connected_components,
    null_last,
    generate_text,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import shuffled_rows
from tillroll.llm.line_dedup import (
    LineSimilarity,
    _confirm,
    _compute_fingerprints,
    drop_similar_lines,
)
from tillroll.workspace import observed_steps

LINES = [generate_text(seed, 20 + 15 * seed) for seed in range(8)]
VARIANTS = [
    replace_words(line, pos, mark="x") for line in LINES for pos in range(0, 20, 4)
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "\n".join(LINES)),
    (21, "\n".join(["---", "", *VARIANTS[::2], "---", "", "Its own line"])),
    (22, "\n".join(VARIANTS[1::2])),
    (23, "Click here!\nCLICK,  here\r\nsomething new\nclick here"),
    (24, " ".join(reversed(LINES[5].split(" ")))),
    (25, "click here"),
    *[(26, "a repeated row\nclick here")] * 2,
    (None, "no id\nits own line."),
]


def normal(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", line.lower()))


@cache
def simhash(line):
    words = {word.encode() for word in line.split(" ")}
    bit_weights = [
        [
            len(word) * (xxhash.xxh64_intdigest(word, 42) >> bit & 1 or -1)
            for bit in range(64)
        ]
        for word in words
    ]
    return np.sum(bit_weights, axis=0) > 0


def edit_distance(one, other):
    other_chars = np.array(list(other))
    offsets = np.arange(len(other) + 1)
    row = offsets
    for char in one:
        costs = np.concatenate(
            [row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (other_chars != char))]
        )
        row = np.minimum.accumulate(costs - offsets) + offsets
    return row[-1]


def is_similar(one, other):
    return 5 * edit_distance(one, other) <= max(len(one), len(other))


def linked(one, other):
    return 5 * abs(len(one) - len(other)) <= max(len(one), len(other)) and is_similar(
        one, other
    )


def test_line_dedup_matches_all_pairs_reference(spark):
    clusters = find_connected_components(
        {normal(line) for _, text in ROWS for line in (text or "").split("\n")} - {""},
        linked,
    )
    assert sum(
        LINES[i // 5] in clusters[variant] for i, variant in enumerate(VARIANTS)
    ) == len(VARIANTS)
    seen, expected = set(), {}
    for doc_id, text in sorted(set(ROWS), key=lambda row: null_last(row[0])):
        lines, dropped = [] if text is None else text.split("\n"), []
        for line_no, cluster in enumerate(map(clusters.get, map(normal, lines))):
            dropped += [line_no] if cluster and cluster in seen else []
            seen.add(cluster)
        remaining_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in dropped
        )
        expected[doc_id, text] = (doc_id, text and remaining_text, len(lines), dropped)
    assert_same_rows(
        drop_similar_lines(documents(spark, ROWS)), [expected[row] for row in ROWS]
    )


def test_drops_lines_within_edit_distance_regardless_of_simhash_distance(spark):
    """Use synthetic lines paired with edited copies."""
    rng, pairs = random.Random(0), []
    for seed in range(100, 130):
        short_line = generate_text(seed, 3)
        typical_line = generate_text(-seed - 100, rng.choice([10, 25, 80]))
        cjk_line = "".join(chr(0x4E00 + rng.randrange(2_000)) for _ in range(seed - 90))
        n_words = typical_line.count(" ") + 1
        pairs += [
            (short_line, f"{short_line[:1]}x{short_line[2:]}"),
            (
                typical_line,
                replace_words(
                    typical_line, *rng.sample(range(n_words), n_words // 7), mark="x"
                ),
            ),
            (cjk_line, cjk_line[:4] + cjk_line[6:]),
        ]
    pairs = [pair for pair in pairs if is_similar(*pair)]
    assert (
        len(pairs) > 80
        and sum(
            np.sum(simhash(line) != simhash(variant)) > 10 for line, variant in pairs
        )
        > 40
    )
    deduplicated = drop_similar_lines(
        documents(spark, enumerate(map("\n".join, pairs)))
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(doc_id, line) for doc_id, (line, _) in enumerate(pairs)],
    )


def test_unrelated_lines_with_shared_vocabulary_are_rarely_candidates(spark):
    """Use synthetic lines with Zipf-distributed word frequencies to mimic natural language."""
    rng = random.Random(0)
    vocabulary = sorted(
        set(generate_text(0, 9_000).split(" ")), key=lambda w: (len(w), w)
    )
    candidate_counts = []
    cum_weights = np.cumsum(1 / np.arange(1, len(vocabulary) + 1)).tolist()
    lines = [
        " ".join(rng.choices(vocabulary, cum_weights=cum_weights, k=36))
        for _ in range(10_000)
    ]

    def count_candidate_lines(df):
        if "sketch" in df.columns and not candidate_counts:
            candidate_counts.append(df.select("node").distinct().count())
            assert candidate_counts[0] < len(lines) / 5

    with observed_steps(count_candidate_lines):
        deduplicated = drop_similar_lines(
            documents(
                spark, enumerate([*lines, replace_words(lines[0], 5, 20, mark="x")])
            )
        )
    assert candidate_counts
    assert_same_rows(deduplicated.select("doc_id", "text"), enumerate([*lines, ""]))


def test_simhash_is_unaffected_by_duplicate_rows(spark):
    line = generate_text(8, 60)
    lines = spark.createDataFrame(
        [(1, 1, 0, line)] * 1_000, "doc_id long, version long, line_no int, line string"
    )
    (row,) = _compute_fingerprints(lines).collect()
    assert [bool(row.simhash >> bit & 1) for bit in range(64)] == simhash(line).tolist()


def test_deduplicates_long_lines_and_texts_without_truncation(spark):
    long_line = generate_text(9, 20_000)
    multiline_text = "\n".join(["the same again"] * 30_000 + ["but the end is new"])
    rows = [
        (1, long_line),
        (2, f"inserted {replace_words(long_line, 19_990)}"),
        (3, multiline_text),
    ]
    deduplicated = drop_similar_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        deduplicated,
        [(1, long_line), (2, ""), (3, "the same again\nbut the end is new")],
    )


def test_fast_paths_match_reference_edit_distance(spark):
    rng, lines = random.Random(0), []
    for seed in range(120):
        words = generate_text(seed, rng.choice([2, 6, 30, 300])).split(" ")
        lines.append(" ".join(words))
        for _ in range(rng.randint(1, len(words) // 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice(
                [[], ["new"], [words[pos], "more"], [f"{words[pos]}s"]]
            )
        lines.append(" ".join(words))
    pairs = spark.range(0, len(lines), 2).selectExpr("id AS a", "id + 1 AS b")
    confirmed = _confirm(
        pairs,
        spark.createDataFrame(enumerate(lines), "node long, normal string"),
        LineSimilarity(),
    )
    expected = [
        (a,) for a in range(0, len(lines), 2) if is_similar(lines[a], lines[a + 1])
    ]
    assert 20 < len(expected) < 100
    assert_same_rows(confirmed.select("a"), expected)


def test_shifted_duplicates_and_shared_passages_skip_full_edit_distance(
    spark, monkeypatch
):
    """The input lines are synthetic."""
    line = generate_text(1, 120)
    passage = generate_text(2, 70)
    lines = [
        line,
        f"inserted {replace_words(line, 40, 119)}",
        f"first {generate_text(3, 400)} {generate_text(4, 400)} last",
        f"{generate_text(3, 400)} {passage} {generate_text(4, 400)}",
        f"{generate_text(5, 40)} {passage} {generate_text(6, 10)}",
        f"{generate_text(7, 35)} {passage} {generate_text(8, 20)}",
    ]
    assert [is_similar(*lines[a : a + 2]) for a in (0, 2, 4)] == [True, True, False]
    monkeypatch.setattr(
        F,
        "call_function",
        lambda name, *_: F.raise_error(F.lit(f"{name} was needed")).cast("int"),
    )
    pairs = spark.range(0, len(lines), 2).selectExpr("id AS a", "id + 1 AS b")
    confirmed = _confirm(
        pairs,
        spark.createDataFrame(enumerate(lines), "node long, normal string"),
        LineSimilarity(),
    )
    assert_same_rows(confirmed.select("a"), [(0,), (2,)])


def test_text_is_not_fetched_for_false_positive_candidates(spark):
    """Use synthetic lines with a common prefix and suffixes that share no characters."""
    lines = [
        "the same few words "
        + "".join(chr(0x4E00 + 8 * line_no + offset) for offset in range(8))
        for line_no in range(20)
    ]
    fetched_lines = set()

    def record_fetched_lines(df):
        if df.columns == ["node", "normal"]:
            fetched_lines.update(row.normal for row in df.collect())

    with observed_steps(record_fetched_lines):
        deduplicated = drop_similar_lines(
            documents(spark, enumerate([*lines, f"{lines[0]}x"]))
        )
    assert fetched_lines == {lines[0], f"{lines[0]}x"}
    assert_same_rows(deduplicated.select("doc_id", "text"), enumerate([*lines, ""]))


def test_unique_keys_are_not_shuffled_as_individual_rows(spark, monkeypatch):
    """Use synthetic lines whose keys span several tasks, since a single task would not need a shuffle."""
    monkeypatch.setattr("tillroll.llm.line_dedup._POSTINGS_PER_TASK", 10_000)
    lines = [generate_text(seed, 40) for seed in range(1_000)]
    shuffled_row_counts = []

    def count_shuffled_rows(df):
        if set(df.columns) <= {"bucket", "bucket_size"}:
            df.collect()
            shuffled_row_counts.append(shuffled_rows(df, by=""))

    with observed_steps(count_shuffled_rows):
        deduplicated = drop_similar_lines(
            documents(
                spark, enumerate([*lines, replace_words(lines[0], 5, 20, mark="x")])
            )
        )
    assert 0 < max(shuffled_row_counts) < 2 * len(lines)
    assert_same_rows(deduplicated.select("doc_id", "text"), enumerate([*lines, ""]))


def test_empty_table(spark):
    assert drop_similar_lines(documents(spark, [])).isEmpty()
