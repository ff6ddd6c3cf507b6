"""Column expressions for rendering and parsing the chat template.

A window is ``<s>`` followed by ``<|role|>\\ntext</s>\\n`` for each turn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"
ROLE_OPEN, ROLE_CLOSE = "<|", "|>\n"
TURN_END = "</s>\n"

# This template's markers, plus those that other common templates treat as turn delimiters.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "[INST]", "[/INST]")

# Match the first character of a control string, even one already escaped any number of times.
_CONTROL_FIRST_CHARS = "".join(control[0] for control in CONTROL_STRINGS)
_CONTROL_SUFFIX_PATTERN = "|".join(
    rf"(?<=\Q{s[0]}\E)(?=\\*\Q{s[1:]}\E)" for s in CONTROL_STRINGS
)
_CONTROL_START_PATTERN = rf"[\Q{_CONTROL_FIRST_CHARS}\E](?:{_CONTROL_SUFFIX_PATTERN})"


def escape(text: Column) -> Column:
    r"""Escape control strings only: ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def header(role: Column) -> Column:
    """Build a turn's role header. The role is percent-encoded so it cannot contain a marker."""
    return F.concat(F.lit(ROLE_OPEN), F.url_encode(role), F.lit(ROLE_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        close_pos = F.instr(turn, ROLE_CLOSE)
        role = F.substr(turn, F.lit(len(ROLE_OPEN) + 1), close_pos - len(ROLE_OPEN) - 1)
        text = F.substr(turn, close_pos + len(ROLE_CLOSE))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    turns = F.split(F.substr(formatted, F.lit(len(BOS_TOKEN) + 1)), rf"\Q{TURN_END}\E")
    return F.transform(F.array_remove(turns, ""), parse_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each of the ``spans`` in a formatted window."""
    return F.transform(
        spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
