"""Decoded model transcripts: control-token removal and answer extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entiloom.functions.text import col_, quote_regex, strip_ws

ANSWER_DELIMITER = "assistant"


def marker_token_list(markers: DataFrame, special: bool | None = None) -> list[str]:
    """Tokens of a tokenizer's added-token table, longest first, for one literal pattern."""
    rows = markers if special is None else markers.where(F.col("special") == F.lit(special))
    return sorted((r[0] for r in rows.select("token").distinct().collect()), key=lambda t: (-len(t), t))


def alternation(tokens: list[str]) -> str:
    return "|".join(quote_regex(t) for t in tokens)


def strip_tokens(c: str | Column, tokens: list[str]) -> Column:
    """Delete every occurrence of the given tokens; null stays null."""
    if not tokens:
        return col_(c)
    return F.regexp_replace(col_(c), F.lit(alternation(tokens)), F.lit(""))


def extract_answer(c: str | Column, delimiter: str = ANSWER_DELIMITER) -> Column:
    """Text after the last ``delimiter`` (or all of it), white space stripped."""
    return strip_ws(F.substring_index(col_(c), delimiter, -1))


def strip_special_tokens(df: DataFrame, markers: DataFrame, column: str = "transcript",
                         name: str = "stripped") -> DataFrame:
    return df.withColumn(name, strip_tokens(column, marker_token_list(markers, special=True)))


def extract_answers(df: DataFrame, markers: DataFrame, column: str = "transcript",
                    name: str = "answer") -> DataFrame:
    specials = marker_token_list(markers, special=True)
    return df.withColumn(name, extract_answer(strip_tokens(column, specials)))
