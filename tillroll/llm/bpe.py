"""BPE encoding and decoding for byte-level vocabularies in the ``tokenizer.json`` format.

``pretokenizer`` splits texts into pre-tokens, and ``merges`` applies the merge rules once per distinct pre-token
in each chunk of texts. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.merges import NO_PART, Merges
from tillroll.llm.pretokenizer import Pretokenizer
from tillroll.llm.words import (
    LARGE_CHUNK_BYTES,
    chunked_udf,
    iter_chunks,
    offsets,
    segment_sums,
    split_words,
    take_segments,
)

# In pre-tokenized text, a special token is represented by this byte followed by its id. UTF-8 never uses this byte.
_SPECIAL_TOKEN_MARKER = 0xFF
# A private-use character, which no normalizer changes. A run longer than any in the text delimits words.
_WORD_MARKER = "\ue000"
_WORD_BATCH_SIZE = 256


def encode_documents(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each input row, without adding tokens or truncating.

    Null text is treated as empty and produces no ids. A special token string in the text is encoded as that token.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows. Materialize the result
    before passing the ids to multiple Python UDFs, or Spark repeats the encoding for each one.
    """
    encode_udf = chunked_udf(vocabulary.encode, "array<int>", LARGE_CHUNK_BYTES)
    return docs.select("doc_id", encode_udf("text").alias("token_ids"))


def decode_documents(encoded_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``text``, including special tokens. Other columns are preserved.

    Null and unknown ids are skipped. If the tokenizer file has no decoder, tokens are joined with spaces.
    """
    return encoded_df.withColumn(
        "text", chunked_udf(vocabulary.decode, "string")("token_ids")
    )


class BpeVocabulary:
    def __init__(self, path: str | Path):
        """Load a tokenizer file. Raises ValueError for unsupported options that would silently produce wrong ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        ids = config["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = Merges(
            *np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32)
            .reshape(-1, 3)
            .T
        )
        self._inner_bytes, self._final_bytes = (
            np.array(
                [ids[character + suffix] for character in _build_char_to_byte_map()],
                np.int32,
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._pretokenizer = Pretokenizer(config)
        self._decodes_bytes = config["decoder"] is not None
        self._spellings = _spellings(
            {**ids, **self._specials}, self._specials, self._decodes_bytes
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._pretokenizer.drops_white_space():
            return pa.concat_arrays(
                [self._encode_whole(chunk) for chunk in iter_chunks(texts)]
            )
        words = split_words(texts)
        tokens, starts = self._tokens_of(*self._pieces_of_words(words.distinct))
        batches = (
            (batch, *take_segments(tokens, starts, batch.codes))
            for batch in words.few_at_a_time()
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(bounds[batch.starts], ids)
                for batch, ids, bounds in batches
            ]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        starts = offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        starts = offsets(
            segment_sums(tokens.is_valid().to_numpy(zero_copy_only=False), starts)
        )
        separator = b"" if self._decodes_bytes else b" "
        joined = pc.binary_join(
            pa.ListArray.from_arrays(starts, tokens.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        pretokens = pa.array(
            [self._pieces(text or "") for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )
        tokens, starts = self._tokens_of(pretokens.values, pretokens.offsets.to_numpy())
        return pa.ListArray.from_arrays(starts, tokens)

    def _pieces_of_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens and each word's start offset. Words are pre-tokenized in delimiter-joined batches."""
        pretokens, is_delimiter = [], []
        for batch_start in range(0, len(words) + 1, _WORD_BATCH_SIZE):
            batch = (
                words[batch_start : batch_start + _WORD_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            delimiter = _WORD_MARKER * ("".join(batch).count(_WORD_MARKER) + 1)
            pretokens.append(
                pa.array(self._pieces(f" {delimiter} ".join([*batch, ""])), pa.binary())
            )
            is_delimiter.append(pc.equal(pretokens[-1], delimiter.encode()))
        is_pretoken = pc.invert(pa.concat_arrays(is_delimiter))
        word_ends = np.flatnonzero(~is_pretoken.to_numpy(zero_copy_only=False))
        return pa.concat_arrays(pretokens).filter(is_pretoken), np.append(
            0, word_ends - np.arange(len(word_ends))
        )

    def _tokens_of(
        self, pretokens: pa.Array, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all pre-tokens and the token offset at which each group starts."""
        encoded = pretokens.dictionary_encode()
        tokens, starts = self._merges.apply(*self._symbols_of(encoded.dictionary))
        tokens, starts = take_segments(tokens, starts, encoded.indices.to_numpy())
        return tokens, starts[group_offsets]

    def _pieces(self, text: str) -> list[str | bytes]:
        first, *rest = self._special_pattern.split(text)
        pretokens = self._pretokenizer.pieces(first)
        for part in rest:
            special_id = self._specials.get(part)
            pretokens += (
                self._pretokenizer.pieces(part)
                if special_id is None
                else [b"%c%d" % (_SPECIAL_TOKEN_MARKER, special_id)]
            )
        return pretokens

    def _symbols_of(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts = offsets(pc.binary_length(pretokens).to_numpy())
        byte_values = np.frombuffer(
            b"".join(pretokens.to_numpy(zero_copy_only=False)), np.uint8
        )
        symbols = self._inner_bytes[byte_values]
        symbols[starts[1:] - 1] = self._final_bytes[byte_values[starts[1:] - 1]]
        for index in np.flatnonzero(byte_values[starts[:-1]] == _SPECIAL_TOKEN_MARKER):
            symbols[starts[index] : starts[index + 1]] = NO_PART
            symbols[starts[index]] = int(pretokens[index].as_py()[1:])
        return symbols, starts


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each printable character of a byte-level vocabulary to the byte it represents."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return {
        chr(0x100 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }


def _spellings(
    ids: dict[str, int], special_tokens: dict[str, int], as_bytes: bool
) -> pa.Array:
    char_to_byte = _build_char_to_byte_map()
    id_to_bytes = [None] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        id_to_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if as_bytes and token not in special_tokens
            else token.encode()
        )
    return pa.array(id_to_bytes, pa.binary())


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    unsupported = [name for name in options if model.get(name)]
    for token in config["added_tokens"]:
        unsupported += [
            f"{name} tokens"
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(f"Not supported in a tokenizer file: {', '.join(unsupported)}")
