from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import query_duckdb, assert_same_rows
from tillroll.llm.jobs import license_labels
from tillroll.llm.license_texts import PHRASES
from tillroll.llm.licenses import scan_licenses


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(text):
    words = split_words(text)
    patterns = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (start, label)
        for start in range(len(words))
        for pattern, label in patterns
        if words[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("containment", ["0.5", "0.7", "1"])
def test_block_filtering_matches_brute_force_containment(spark, containment):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(30)]

    def generate_random_text(max_words):
        return " ".join(
            rng.choices(vocabulary, range(30, 0, -1), k=rng.randint(2, max_words))
        )

    templates = [(f"label {n % 8}", generate_random_text(14)) for n in range(12)]
    blocks = [[generate_random_text(40) for _ in range(4)] for _ in range(60)]
    best_scores = {}
    for label, template in templates:
        template_words = set(template.split())
        for doc_id, texts in enumerate(blocks):
            for block_index, text in enumerate(texts):
                if (
                    score := Fraction(
                        len(template_words & set(text.split())), len(template_words)
                    )
                ) >= Fraction(containment):
                    best_scores[doc_id, block_index, label] = max(
                        float(score), best_scores.get((doc_id, block_index, label), 0)
                    )
    result = scan_licenses(
        documents(spark, enumerate(map(".\n".join, blocks))),
        templates,
        float(containment),
    )
    assert best_scores
    assert_same_rows(
        result.selectExpr("doc_id", "inline(notices)"),
        [(*key, score) for key, score in best_scores.items()],
    )


def test_finds_phrases_at_any_position_in_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by cc cc by",
        "all.\n\nRights\nRESERVED",
        "écc by, cc byé, cc",
    ]
    texts.append(generate_text(0, 100_000) + " cc by")
    rows = [
        *enumerate(texts),
        (None, "cc by"),
        (None, "cc by"),
        (4, "General Public License"),
    ]
    result = scan_licenses(documents(spark, rows)).select(
        "doc_id", "n_words", "phrases"
    )
    assert_same_rows(
        result,
        [
            (doc_id, len(split_words(text)), find_phrase_positions(text))
            for doc_id, text in rows
        ],
    )


def test_matches_wrapped_edited_notice_but_not_words_across_blocks(spark):
    wrapped_notice = """Intro.
 * Redistribution and use in source and binary form, with or without
 * modification, are permitted provided that the following conditions are met:

Released under the MIT License."""
    docs = documents(
        spark,
        [
            (1, wrapped_notice),
            (2, "Under the bridge.\nShe left MIT.\nHer license expired."),
        ],
    )
    notices = scan_licenses(docs).selectExpr("doc_id", "inline(notices)")
    assert_same_rows(notices, [(1, 1, "bsd", 18 / 19), (1, 2, "mit", 1.0)])


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_reports_phrase_matches_and_notice_labels(spark, corpus):
    texts = dict(query_duckdb(corpus, "SELECT doc_id, text FROM documents"))
    rows = license_labels(spark, corpus).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, labels = texts[row.doc_id], set(row.labels.split(",")) - {""}
        starts = [start for start, _ in find_phrase_positions(text)]
        phrase_labels = {label for _, label in find_phrase_positions(text)}
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(split_words(text)),
            len(starts),
            *start_bounds,
            ",".join(sorted(phrase_labels)),
        )
        assert labels >= phrase_labels and (row.score > 0) == bool(labels)
        assert ("mit" in labels) == ("the MIT License" in text)
        assert ("apache-2.0" in labels) == ("Apache License, Version 2.0" in text)
