"""Inline entity markup: ``{{type:text}}`` spans.

Two readings of the markup exist:

* the *loose label* reading: ``{{`` then one or more characters other than an
  ASCII colon, then ``:``. It needs no closing braces, so it counts labels the
  way a quick profile would, braces and line feeds included;
* the *strict mention* reading: ``{{type:text}}`` with no brace inside either
  part and no colon inside the type. Both parts are stripped and mentions with
  an empty part are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from entiloom.functions.text import col_, count_occurrences, strip_ws

LOOSE_LABEL_PATTERN = r"\{\{([^:]+):"
STRICT_MENTION_PATTERN = r"\{\{([^:{}]+):([^{}]*)\}\}"


def loose_labels(text: str | Column) -> Column:
    """array<string> of loose type labels, in order, repeats kept."""
    return F.regexp_extract_all(col_(text), F.lit(LOOSE_LABEL_PATTERN), 1)


def raw_mentions(text: str | Column) -> Column:
    """array<struct<type, text>> of strict matches before stripping."""
    t = col_(text)
    types = F.regexp_extract_all(t, F.lit(STRICT_MENTION_PATTERN), 1)
    texts = F.regexp_extract_all(t, F.lit(STRICT_MENTION_PATTERN), 2)
    return F.transform(
        F.arrays_zip(types.alias("type"), texts.alias("text")),
        lambda m: F.struct(m["type"].alias("type"), m["text"].alias("text")),
    )


def _strip_mentions(raw: Column) -> Column:
    return F.transform(
        raw, lambda m: F.struct(strip_ws(m["type"]).alias("type"), strip_ws(m["text"]).alias("text"))
    )


def clean_mentions(text: str | Column) -> Column:
    """array<struct<pos, type, text>>: stripped strict mentions with both parts
    non-empty, ``pos`` numbering the kept ones from 0. Null text gives ``[]``."""
    stripped = _strip_mentions(raw_mentions(text))
    kept = F.filter(stripped, lambda m: (F.length(m["type"]) > 0) & (F.length(m["text"]) > 0))
    numbered = F.transform(
        kept, lambda m, i: F.struct(i.alias("pos"), m["type"].alias("type"), m["text"].alias("text"))
    )
    return F.coalesce(numbered, F.array().cast("array<struct<pos:int,type:string,text:string>>"))


def markup_health(text: str | Column) -> Column:
    """struct<loose, parsed, dropped> describing how cleanly markup parses.

    ``loose`` counts ``{{`` occurrences, ``parsed`` strict matches and
    ``dropped`` strict matches with an empty part after stripping.
    """
    t = col_(text)
    stripped = _strip_mentions(raw_mentions(t))
    dropped = F.size(F.filter(stripped, lambda m: (F.length(m["type"]) == 0) | (F.length(m["text"]) == 0)))
    return F.struct(
        count_occurrences(t, "{{").alias("loose"),
        F.size(stripped).alias("parsed"),
        dropped.alias("dropped"),
    )
