from __future__ import annotations

import hashlib
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import query_duckdb, assert_same_rows
from tillroll.llm.bpe import BpeVocabulary, decode_documents, encode_documents
from tillroll.llm.jobs import ENCODING_VOCABULARY, token_digests
from tillroll.llm.vocabularies import resolve_vocabulary_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    "a<|endoftext|><|startoftext|>b <|ENDOFTEXT|> <|endoftext",
    *("a" * length for length in (2, 3, 63, 64, 65, 200_001)),
    generate_text(0, 5_000).replace(" ", ""),
    generate_text(1, 100_000),
]


@pytest.fixture(scope="module", params=[ENCODING_VOCABULARY, BYTE_VOCABULARY])
def assert_agrees(request):
    path = resolve_vocabulary_path(request.param)
    vocabulary = BpeVocabulary(path)
    reference = Tokenizer.from_file(str(path))

    def assert_matches_reference(texts):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        encoded = vocabulary.encode(pa.array(texts, pa.string()))
        assert [
            text
            for text, actual, ids in zip(texts, encoded.to_pylist(), expected)
            if actual != ids
        ] == []
        assert vocabulary.decode(encoded).to_pylist() == [
            reference.decode(ids, skip_special_tokens=False) for ids in expected
        ]

    return assert_matches_reference


def test_edge_case_and_long_texts_match_reference_tokenizer(assert_agrees):
    assert_agrees(TEXTS)
    assert_agrees([None])


def test_unicode_characters_match_reference_tokenizer(assert_agrees):
    characters = map(chr, [*range(0xD800), *range(0xF900, 0x20000)])
    assert_agrees([f"A{character}̣!{character}'s" for character in characters])


@given(texts=st.lists(st.text() | st.text("aeht's1. \n"), min_size=1, max_size=5))
def test_arbitrary_texts_match_reference_tokenizer(assert_agrees, texts):
    assert_agrees(texts)


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = BpeVocabulary(resolve_vocabulary_path(BYTE_VOCABULARY))
    rows = [*enumerate(TEXTS), (None, "x"), (None, "x")]
    decoded = decode_documents(
        encode_documents(documents(spark, rows), vocabulary), vocabulary
    )
    assert_same_rows(
        decoded.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert vocabulary.decode(
        pa.array([None, [None, -1, 64, 10**6]], pa.list_(pa.int32()))
    ).to_pylist() == ["", "a"]
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_components(tmp_path, part):
    unsupported_types = {
        "normalizer": "StripAccents",
        "pre_tokenizer": "Whitespace",
        "decoder": "Fuse",
    }
    config = json.loads(resolve_vocabulary_path(ENCODING_VOCABULARY).read_text()) | {
        part: {"type": unsupported_types[part]}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match=unsupported_types[part]):
        BpeVocabulary(tmp_path / "other.json")


def test_job_digests_match_reference_tokenizer(spark, corpus):
    reference = Tokenizer.from_file(str(resolve_vocabulary_path(ENCODING_VOCABULARY)))
    expected = []
    for doc_id, text in query_duckdb(corpus, "SELECT doc_id, text FROM documents"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(token_digests(spark, corpus), expected)
