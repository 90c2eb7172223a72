"""Load public tokenizer files and tokenize individual words."""

from __future__ import annotations

import base64
import os
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

from tillroll.llm.pretokenizer import BYTE_LEVEL_PATTERN
from tillroll.llm.words import offsets


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory`` (default: TOKENIZER_DIR). Only the submitting machine reads it."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class SentencePieceTokenizer:
    """Tokenizer backed by a SentencePiece model. ``is_byte`` flags byte-fallback tokens."""

    def __init__(self, path: str | Path):
        self._model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        self.is_byte = np.array(
            [self._model.is_byte(token) for token in range(len(self._model))]
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per word."""
        encoded = self._model.encode(words, num_threads=1)
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )


class TiktokenTokenizer:
    """Tokenizer backed by a ``.tiktoken`` file. ``is_byte`` flags tokens that contain a partial UTF-8 character."""

    def __init__(self, path: str | Path):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._model = tiktoken.Encoding(
            str(path),
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._n_bytes, self.is_byte = np.zeros(self._model.n_vocab, np.int64), np.zeros(
            self._model.n_vocab, bool
        )
        for token, rank in ranks.items():
            self._n_bytes[rank], self.is_byte[rank] = (
                len(token),
                token.decode(errors="ignore").encode() != token,
            )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the space-prefixed words and the number of tokens that start in each word."""
        tokens = np.array(self._model.encode_ordinary(" ".join(["", *words])), np.int32)
        word_starts = offsets([len(word.encode()) + 1 for word in words])
        return tokens, np.diff(
            np.searchsorted(offsets(self._n_bytes[tokens]), word_starts)
        )


WordTokenizer = SentencePieceTokenizer | TiktokenTokenizer


def load_word_tokenizer(path: str | Path) -> WordTokenizer:
    return (
        TiktokenTokenizer(path)
        if Path(path).suffix == ".tiktoken"
        else SentencePieceTokenizer(path)
    )
