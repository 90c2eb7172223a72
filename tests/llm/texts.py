"""Synthetic test documents and pure-Python reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "an be co di el fu ga hi in ko lu me no pa ri st tu vé".split()

# Null, empty, whitespace, Unicode and control-character edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n\v\f",
    "one",
    " One  two\tthree\n",
    "no break and\u0085other\x1cspaces",
    "ΟΔΟΣ İstanbul Straße K é é",
    "漢字かな交じり文 😀👩‍👩‍👧 ꟎࢘x \U00031350",
    "nul\x00byte ﻿ � it's I'LL 1,234.5 #*$%&|<>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = tuple(
    "row key group score size rate copies label node words lines col a.b".split()
)

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words, where short words recur far more often than long ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *indices: int, mark: str = "changed") -> str:
    words = text.split(" ")
    return " ".join(
        f"{mark}{index}" if index in indices else word
        for index, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding a column for each conflicting name."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def collect_ids_and_texts(docs_df: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` pairs, asserting that the extra columns added by ``documents`` are unchanged."""
    assert docs_df.columns == [*_SCHEMA.names, *CONFLICTING_COLUMN_NAMES]
    rows = docs_df.collect()
    assert all(row[len(_SCHEMA) :] == CONFLICTING_COLUMN_NAMES for row in rows)
    return [row[:2] for row in rows]


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def null_last(value: object) -> tuple:
    return value is None, value
