"""String expressions for instruction records and answers.

Lengths, slices and offsets count Unicode code points, as Spark's
``length``, ``substring`` and ``instr`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NER_TASK = "named_entity_recognition"

# The characters Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    "[\\x{0009}-\\x{000D}\\x{001C}-\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Placeholder response for a target without entity markup, and its length cap.
PLACEHOLDER_PREFIX = "未找到实体标注。原始文本："
PLACEHOLDER_SUFFIX = "..."
PLACEHOLDER_KEEP = 100

# Instructions longer than this are cut to their first line; the stored
# instruction is capped at STORED_INSTRUCTION_CAP code points.
LONG_INSTRUCTION = 500
STORED_INSTRUCTION_CAP = 300

# Text written for a missing value interpolated into a template.
NULL_TEXT = "None"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ner(task: str | Column = "task_name_in_eng", task_name: str = NER_TASK) -> Column:
    """Exact task match: case and spaces count, null never matches."""
    return F.coalesce(col_(task) == F.lit(task_name), F.lit(False))


def has_markup(output: str | Column = "output") -> Column:
    """True when the text holds both ``{{`` and ``}}`` anywhere; false on null."""
    c = col_(output)
    return F.coalesce(c.contains("{{") & c.contains("}}"), F.lit(False))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (the str.strip() set)."""
    return F.regexp_replace(
        col_(c), F.lit(f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"), F.lit("")
    )


def or_null_text(c: str | Column, null_text: str = NULL_TEXT) -> Column:
    return F.coalesce(col_(c), F.lit(null_text))


def shortened_instruction(instruction: str | Column = "instruction", over: int = LONG_INSTRUCTION) -> Column:
    """``core``: the first line of an instruction longer than ``over`` code points.

    Only U+000A splits lines; null stays null.
    """
    c = col_(instruction)
    return F.when(F.length(c) > over, F.substring_index(c, "\n", 1)).otherwise(c)


def stored_instruction(core: str | Column, cap: int = STORED_INSTRUCTION_CAP) -> Column:
    """First ``cap`` code points of ``core``; '' when null."""
    return F.coalesce(F.substring(col_(core), 1, cap), F.lit(""))


def training_response(output: str | Column = "output", input_: str | Column = "input",
                      keep: int = PLACEHOLDER_KEEP) -> Column:
    """The marked output, else a placeholder quoting the start of the input."""
    placeholder = F.concat(
        F.lit(PLACEHOLDER_PREFIX),
        F.coalesce(F.substring(col_(input_), 1, keep), F.lit(NULL_TEXT)),
        F.lit(PLACEHOLDER_SUFFIX),
    )
    return F.when(has_markup(output), col_(output)).otherwise(placeholder)


def count_occurrences(c: str | Column, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle``, counted from the left."""
    s = col_(c)
    removed = F.length(s) - F.length(F.replace(s, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("int")


def quote_regex(token: str) -> str:
    """Java-regex literal for ``token``."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in token)
