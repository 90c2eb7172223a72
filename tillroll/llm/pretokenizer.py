"""Text normalization and pre-tokenization for BPE, as configured in a ``tokenizer.json``."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import groupby

import regex
from tokenizers import Tokenizer

# Default split pattern for byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}


class Pretokenizer:
    """Normalizes and splits text. Python and the tokenizers library use different Unicode versions but agree on
    Unicode 3.2 characters, so text with newer characters falls back to the library's much slower implementation.
    """

    def __init__(self, config: dict):
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(config["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(
            _get_split_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        self._recent_character = re.compile(f"[^{_get_stable_unicode_ranges()}]")
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "added_tokens": [], "model": _EMPTY_MODEL})
        )
        self._library_normalizer = tokenizer.normalizer
        self._library_cutter = tokenizer.pre_tokenizer

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or not self._recent_character.search(text):
            for normalize in self._normalizers:
                text = normalize(text)
            return self._pattern.findall(text)
        text = (
            self._library_normalizer.normalize_str(text)
            if self._library_normalizer
            else text
        )
        return [
            text[start:end]
            for _, (start, end) in self._library_cutter.pre_tokenize_str(text)
        ]

    def drops_white_space(self) -> bool:
        return self.pieces("a b\tc\nd\ve\ff\rg  h") == list("abcdefgh")


def _get_stable_unicode_ranges() -> str:
    runs = groupby(
        range(0x10000),
        lambda codepoint: unicodedata.ucd_3_2_0.category(chr(codepoint)) != "Cn",
    )
    assigned_ranges = [
        list(codepoints) for is_assigned, codepoints in runs if is_assigned
    ]
    return "".join(
        rf"\u{codepoints[0]:04x}-\u{codepoints[-1]:04x}"
        for codepoints in assigned_ranges
    )


def _get_steps(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", "\\\\"))
        case {"type": "Lowercase"}:
            # Lowercase per character: a capital sigma must not become a final sigma at the end of a word.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"Not supported in a tokenizer file: the normaliser {step}")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"Not supported in a tokenizer file: the pre-tokeniser {steps}")
