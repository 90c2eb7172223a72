r"""A lossless chat template, implemented as Spark expressions.

A turn is ``<|role|>``, a line feed, the text, ``</s>`` and a line feed. A control string inside a role or text
is escaped with a backslash after its first character, as in ``<\/s>``. If backslashes are already there, one
more is added, so removing one always restores the original. Text without control strings is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# This template's markers, plus those that common tokenizers and templates treat as special.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    pattern = "|".join(
        rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return F.regexp_replace(text, pattern, r"$0\\")


def unescape(text: Column) -> Column:
    pattern = "|".join(
        rf"(?<={re.escape(marker[0])}\\)(?=\\*+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return F.regexp_replace(text, rf"\\(?:{pattern})", "")


def format_turn_header(role: Column) -> Column:
    return F.concat(F.lit(ROLE_START), escape(role), F.lit(ROLE_END))


def parse_turns(conversation: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        body = F.substr(turn, F.lit(len(ROLE_START) + 1))
        role, text = (F.substring_index(body, ROLE_END, side) for side in (1, -1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(conversation, TURN_END), ""), parse_turn)


def extract_spans(conversation: Column | str, spans: Column | str) -> Column:
    """Extract the unescaped text of each span, given its zero-based ``start`` and ``length`` in code points."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substr(conversation, span["start"] + 1, span["length"])
        ),
    )
