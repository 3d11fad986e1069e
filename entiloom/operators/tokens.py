"""Token preparation for a trainer: tokenise, pack, batch, pad, budget.

The default tokenizer is a regular expression: at each position the longest
added marker token, else a maximal run of ASCII letters and digits, else one
code point; space, tab, CR and LF only separate. It runs JVM-side through
``regexp_extract_all``.

Packing appends one end token per example, concatenates examples in key
order and cuts blocks of ``length`` tokens. Each example's global token
offset comes from a range-partitioned prefix sum (see ``ordering``); each
example is then cut into the pieces that fall into each block, and a block
is assembled from at most ``length`` tokens, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from entiloom.functions.chat import END_OF_TEXT, IM_END
from entiloom.functions.text import col_
from entiloom.operators.answers import alternation
from entiloom.operators.ordering import (
    COPIES,
    collapse_copies,
    spread_chunks,
    with_columns_of,
    with_positions,
    with_positions_and_offsets,
)

BLOCK_LENGTH = 2048
BLOCK_CHUNK = 1024
ASCII_RUN = "[A-Za-z0-9]+"
ONE_CHARACTER = "[^ \\t\\r\\n]"


def token_pattern(markers: list[str]) -> str:
    parts = ([alternation(markers)] if markers else []) + [ASCII_RUN, ONE_CHARACTER]
    return "|".join(parts)


def tokenize(c: str | Column, markers: list[str]) -> Column:
    """array<string> tokens of a text column; null text gives null."""
    return F.regexp_extract_all(col_(c), F.lit(token_pattern(markers)), 0)


# A loader returns a function from one text to its token strings; it is
# called once per task so a tokenizer file loads once per executor task.
TokenizerLoader = Callable[[], Callable[[str], list[str]]]


def tokenize_with(c: str | Column, load_tokenizer: TokenizerLoader) -> Column:
    """array<string> tokens from a caller-supplied tokenizer, Arrow-batched.

    Use when the regular-expression tokenizer is not the one the trainer
    uses (for example a subword vocabulary); null text gives null.
    """
    @F.pandas_udf(ArrayType(StringType()))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = load_tokenizer()
        for texts in batches:
            yield texts.map(lambda t: None if t is None else list(encode(t)))

    return run(col_(c))


def pack_blocks(examples: DataFrame, order: Sequence[str], tokens: str = "tokens",
                length: int = BLOCK_LENGTH, eos: str | None = IM_END, drop_last: bool = True,
                token_fn: Callable[[Column], Column] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Fixed-length token blocks: block_id, tokens, n_tokens.

    ``eos`` is appended to every example; ``None`` appends nothing (for
    examples split into pieces that carry their own end token). Copies of an
    example (rows equal on ``order``) are packed as one run of repeated
    tokens, so a very large group of copies is cut into blocks in chunks
    spread over tasks. With ``token_fn`` the ``tokens`` column holds text.

    Offsets come from keys and token counts alone. Texts join them afterwards
    and are tokenised where blocks are cut. ``counts`` may hold the ``order``
    columns and ``n_tokens`` of every example if they are known already.
    """
    def tokens_of(c: str) -> Column:
        return F.coalesce(token_fn(F.col(c)) if token_fn else F.col(c), F.array().cast("array<string>"))

    raw = examples.select(*order, F.col(tokens).alias("_raw"))
    sizes = counts.select(*order, "n_tokens") if counts is not None else raw.select(*order, F.size(tokens_of("_raw")).alias("n_tokens"))
    runs = collapse_copies(sizes.select(*order, (F.coalesce("n_tokens", F.lit(0)) + int(eos is not None)).cast("long").alias("_n")), order)
    runs = runs.withColumn("_span", F.col(COPIES) * F.col("_n")).where(F.col("_span") > 0)
    placed = with_positions_and_offsets(runs, order, weight="_span", position="_pos", offset="_off")
    L = F.lit(length).cast("long")
    first_block = F.floor(F.col("_off") / L)
    placed = placed.withColumn("_first", first_block).withColumn(
        "_blocks", F.floor((F.col("_off") + F.col("_span") - 1) / L) - first_block + 1)
    chunked = spread_chunks(with_columns_of(placed, raw, order), "_blocks", BLOCK_CHUNK, order)
    ended = F.concat(tokens_of("_raw"), F.array(F.lit(eos))) if eos is not None else tokens_of("_raw")
    chunked = chunked.withColumn("_t", ended).drop("_raw")
    start = F.col("_first") + F.col("_chunk") * BLOCK_CHUNK
    stop = F.col("_first") + F.least((F.col("_chunk") + 1) * BLOCK_CHUNK, F.col("_blocks")) - 1
    pieces = chunked.withColumn("block_id", F.explode(F.sequence(start, stop)))
    r0 = F.greatest(F.col("block_id") * L - F.col("_off"), F.lit(0).cast("long"))
    r1 = F.least((F.col("block_id") + 1) * L - F.col("_off"), F.col("_span"))
    phase = r0 % F.col("_n")
    reps = F.ceil((phase + r1 - r0) / F.col("_n")).cast("int")
    cut = F.slice(F.flatten(F.array_repeat(F.col("_t"), reps)), (phase + 1).cast("int"), (r1 - r0).cast("int"))
    part = F.struct((F.col("_off") + r0).alias("at"), cut.alias("toks"))
    blocks = pieces.select("block_id", part.alias("p")).groupBy("block_id").agg(
        F.array_sort(F.collect_list("p")).alias("parts"))
    out = blocks.select(F.col("block_id").cast("long"),
                        F.flatten(F.transform("parts", lambda p: p["toks"])).alias("tokens"))
    out = out.withColumn("n_tokens", F.size("tokens"))
    return out.where(F.col("n_tokens") == length) if drop_last else out


def length_batches(examples: DataFrame, keys: Sequence[str] = ("record_id", "shard_file"),
                   batch_size: int = 2, pool: int = 50, seed: int = 42) -> DataFrame:
    """Seeded random pools of ``pool * batch_size`` examples, each sorted by
    length (longest first) and cut into batches of ``batch_size``."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), F.col(k).cast("string")]
    hashed = examples.withColumn("_h", F.md5(F.concat(*parts)))
    ranked = with_positions(hashed, ["_h", *keys], name="_rank")
    pooled = ranked.withColumn("pool_id", F.floor(F.col("_rank") / (pool * batch_size)).cast("long"))
    # A pool holds at most pool * batch_size rows.
    slot = F.row_number().over(Window.partitionBy("pool_id").orderBy(F.desc("n_tokens"), "_h", *keys)) - 1
    return pooled.withColumn("_slot", slot).withColumn(
        "batch_id", (F.col("pool_id") * pool + F.floor(F.col("_slot") / batch_size)).cast("long")
    ).drop("_h", "_rank", "_slot")


def pad_batches(batched: DataFrame, max_length: int = BLOCK_LENGTH, pad: str | None = END_OF_TEXT,
                eos: str = IM_END, tokens: str = "tokens", token_fn: Callable[[Column], Column] | None = None) -> DataFrame:
    """Cut each example to ``max_length`` and right-pad to its batch's longest.

    ``batched`` has ``pool_id``, ``batch_id`` and ``n_tokens``, as from
    ``length_batches``. With ``token_fn`` the ``tokens`` column holds text, so
    no token array is shuffled.
    """
    pad_token = pad if pad is not None else eos
    # A batch holds at most batch_size rows, all of one pool.
    longest = F.least(F.max("n_tokens").over(Window.partitionBy("pool_id", "batch_id")), F.lit(max_length))
    made = batched.withColumn("_longest", F.coalesce(longest, F.lit(0)))
    toks = token_fn(F.col(tokens)) if token_fn else F.col(tokens)
    cut = made.withColumn("_cut", F.slice(F.coalesce(toks, F.array().cast("array<string>")), 1, max_length))
    gap = F.col("_longest") - F.size("_cut")
    return cut.select(
        "*",
        F.concat("_cut", F.array_repeat(F.lit(pad_token), gap)).alias("_padded"),
        F.concat(F.array_repeat(F.lit(1), F.size("_cut")), F.array_repeat(F.lit(0), gap)).alias("mask"),
    ).drop(tokens, "_cut", "_longest").withColumnRenamed("_padded", tokens)


def step_budget(examples: DataFrame, length: int = BLOCK_LENGTH, batch: int = 2, accumulation: int = 8,
                epochs: int = 5, warmup: str = "0.03") -> DataFrame:
    """Tokens, blocks, effective batch, total and warm-up optimiser steps."""
    effective = batch * accumulation
    agg = examples.agg(F.count(F.lit(1)).alias("examples"),
                       F.coalesce(F.sum(F.col("n_tokens") + 1), F.lit(0)).cast("long").alias("tokens"))
    blocks = F.floor(F.col("tokens") / length).cast("long")
    total = (F.ceil(F.col("blocks") / F.lit(effective)) * epochs).cast("long")
    return agg.select("examples", "tokens", blocks.alias("blocks")).select(
        "examples", "tokens", "blocks", F.lit(effective).cast("int").alias("effective_batch"),
        total.alias("total_steps"),
    ).withColumn("warmup_steps", F.ceil(F.col("total_steps") * F.lit(Decimal(warmup))).cast("long"))


def length_quantiles(examples: DataFrame, by: str = "split", limit: int = BLOCK_LENGTH,
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact count and max, approximate p50/p90/p99, share over ``limit``."""
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy)
    agg = examples.groupBy(by).agg(
        F.count(F.lit(1)).alias("examples"), q.alias("_q"), F.max("n_tokens").alias("max_tokens"),
        F.count_if(F.col("n_tokens") > limit).alias("_over"),
    )
    return agg.select(
        by, "examples", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"), F.col("max_tokens").cast("int"),
        (F.col("_over") / F.col("examples")).alias("share_over"),
    )
