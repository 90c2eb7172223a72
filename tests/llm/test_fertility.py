from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import sentencepiece

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support.compare import query_duckdb, assert_same_rows
from tillroll.llm.fertility import COUNT_COLUMNS, METRIC_COLUMNS, check_fertility
from tillroll.llm.jobs import FERTILITY_VOCABULARIES, fertility_verdicts
from tillroll.llm.vocabularies import resolve_vocabulary_path

PASSAGE = generate_text(1, 15)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("la " * count for count in (7, 8, 9)),
    *(generate_text(2, count) for count in (19, 20, 100_000)),
    *(f"{PASSAGE} {generate_text(3, gap_length)} {PASSAGE}" for gap_length in (69, 70)),
    PASSAGE,
    "a\n\n\na\na \n \n \nb\r\nb\r\na",
]


def counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def compute_expected_metrics(text, tokenizer):
    tokens = [token for word in words_of(text) for token in tokenizer.encode(word)]
    if not tokens:
        return 0.0, 0.0, 0.0
    windows = np.array_split(tokens, math.ceil(len(tokens) / 64))
    entropy = sum(
        -n * math.log(n / len(window))
        for window in windows
        for n in Counter(window).values()
    )
    max_entropy = sum(len(window) * math.log(len(window)) for window in windows)
    n_chars = len("".join(words_of(text)))
    n_bytes = sum(map(tokenizer.is_byte, tokens))
    return n_chars / len(tokens), n_bytes / len(tokens), entropy / (max_entropy or 1)


def test_counts_and_metrics_match_python_reference(spark):
    path = resolve_vocabulary_path(FERTILITY_VOCABULARIES[0])
    rows = [*enumerate(TEXTS), (None, PASSAGE), (None, PASSAGE)]
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    result = check_fertility(documents(spark, rows), [path]).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", *METRIC_COLUMNS
    )
    assert_same_rows(
        result,
        [
            (doc_id, *counts(text), *compute_expected_metrics(text, tokenizer))
            for doc_id, text in rows
        ],
    )


def test_uses_per_language_thresholds_with_script_fallback(spark):
    def generate_rare_cjk_text(seed):
        rng = random.Random(seed)
        return " ".join(
            "".join(chr(rng.randrange(0x3400, 0x4D00)) for _ in range(4))
            for _ in range(200)
        )

    typical_rows = [(n, generate_text(n, 200), "xx") for n in range(40)] + [
        (40 + n, generate_rare_cjk_text(n), "yy") for n in range(30)
    ]
    # Synthetic low-quality texts: all caps, a navigation menu, mojibake and one extremely long word.
    low_quality_rows = [
        (100, generate_text(100, 200).upper(), "xx"),
        (101, generate_text(101, 200).replace(" ", " | "), None),
        (102, generate_text(102, 200).replace("é", "\x81\x8d"), "seldom seen"),
        (103, generate_text(103, 200) + "z" * 200_000, "xx"),
    ]
    docs = documents(
        spark,
        [
            *typical_rows,
            *low_quality_rows,
            (104, generate_text(104, 200), None),
            (105, generate_rare_cjk_text(105), None),
        ],
    )
    vocabulary_paths = [
        resolve_vocabulary_path(name) for name in FERTILITY_VOCABULARIES
    ]
    results = {
        row.doc_id: row for row in check_fertility(docs, vocabulary_paths).collect()
    }
    assert sorted(doc_id for doc_id, row in results.items() if not row.kept) == [
        100,
        101,
        102,
        103,
    ]
    for doc_id, metric in {
        100: "chars_per_token",
        101: "token_entropy",
        102: "byte_share",
    }.items():
        assert metric in results[doc_id].out_of_band
    assert (results[104].script, results[105].script) == ("Latin", "Han")
    assert results[105].byte_share > results[102].byte_share


def test_empty_table(spark):
    assert (
        check_fertility(
            documents(spark, []), [resolve_vocabulary_path(FERTILITY_VOCABULARIES[0])]
        ).collect()
        == []
    )


def test_job_keeps_high_quality_and_rejects_low_quality_texts(spark, corpus):
    quality_labels = dict(query_duckdb(corpus, "SELECT doc_id, quality FROM labels"))
    eligible_rows = [
        row
        for row in fertility_verdicts(spark, corpus).collect()
        if not row.base_failed
    ]
    low_quality_pass_rate, high_quality_pass_rate = (
        np.mean(
            [
                row.kept
                for row in eligible_rows
                if quality_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert high_quality_pass_rate > 0.99 and low_quality_pass_rate < 0.15
