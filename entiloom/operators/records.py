"""Instruction records built from NER rows of a multi-task corpus.

A record keeps the row's keys and has four fields: the stored instruction
(first line of an over-long instruction, capped), the input, the training
response (the marked output, or a placeholder quoting the input) and a
three-section ``text``. A row whose input is null and whose output carries no
markup cannot be built; it is routed to ``rejected_rows`` instead of being
silently skipped, so kept plus rejected rows always equal the NER rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entiloom.functions import chat, text

REJECT_REASON = "null input with unmarked output"

SPLIT_NAMES = {"train": "train", "valid": "validation"}


def filter_task(df: DataFrame, task: str = text.NER_TASK, column: str = "task_name_in_eng") -> DataFrame:
    """Rows whose task name equals ``task`` exactly; all columns kept."""
    return df.where(F.col(column) == F.lit(task))


def split_name(source_split: str | Column = "source_split") -> Column:
    """Dataset split of a shard split: 'train' -> 'train', 'valid' -> 'validation'."""
    c = text.col_(source_split)
    expr = None
    for src, dst in SPLIT_NAMES.items():
        expr = (F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst)))
    return expr.otherwise(c)


def flag_markup(df: DataFrame, output: str = "output", name: str = "marked") -> DataFrame:
    return df.withColumn(name, text.has_markup(output))


def shorten_instruction(df: DataFrame, over: int = text.LONG_INSTRUCTION,
                        cap: int = text.STORED_INSTRUCTION_CAP) -> DataFrame:
    core = text.shortened_instruction("instruction", over)
    return df.withColumn("core", core).withColumn("stored_instruction", text.stored_instruction("core", cap))


def fallback_response(df: DataFrame, keep: int = text.PLACEHOLDER_KEEP) -> DataFrame:
    """``response`` and ``is_placeholder`` for rows with non-null input."""
    return (
        df.where(F.col("input").isNotNull())
        .withColumn("is_placeholder", ~text.has_markup("output"))
        .withColumn("response", text.training_response("output", "input", keep))
    )


def buildable(output: str = "output", input_: str = "input") -> Column:
    return text.has_markup(output) | F.col(input_).isNotNull()


def format_instructions(df: DataFrame, keys: tuple[str, ...] = ("record_id", "shard_file"),
                        null_text: str = text.NULL_TEXT) -> DataFrame:
    """Four-field instruction records (plus ``split`` and keys) of buildable rows."""
    core = text.shortened_instruction("instruction")
    response = text.training_response("output", "input")
    return df.where(buildable()).select(
        split_name("source_split").alias("split"),
        *keys,
        text.stored_instruction(core).alias("instruction"),
        F.col("input"),
        response.alias("output"),
        chat.instruction_text(core, "input", response, null_text).alias("text"),
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows ``format_instructions`` cannot build, each with its reason."""
    return df.where(~buildable()).select(
        "record_id", "shard_file", "source_split", F.lit(REJECT_REASON).alias("reason")
    )


def annotation_prompts(df: DataFrame) -> DataFrame:
    return df.select("record_id", "shard_file", chat.annotation_prompt("input").alias("prompt"))


def head_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``min(n, count)`` rows in ``order`` (a prefix, not a sample)."""
    return df.orderBy(*order).limit(n)


def split_counts(records: DataFrame, small: int = 10000) -> DataFrame:
    """One row: records per split, validation/train ratio, small-train flag."""
    agg = records.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "validation").alias("validation_rows"),
    )
    return agg.select(
        "train_rows",
        "validation_rows",
        F.try_divide(F.col("validation_rows").cast("double"), F.col("train_rows")).alias("ratio"),
        (F.col("train_rows") < small).alias("train_small"),
    )
