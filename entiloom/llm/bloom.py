"""Blocked Bloom filter as a table, to spare most rows an exact join.

A key sets eight bits within one block of 256, so a lookup reads one row of
the filter. The number of blocks is fixed: the filter is small enough to
broadcast however many keys it holds. With more keys than it is made for, it
lets more rows through to the exact join that follows, and never loses one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At 12 bits a key this is made for 2.8 million keys; broadcast, it takes about 10 MB.
BLOCKS = 1 << 17
PARTS = 4


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> list[Column]:
    """Two bits in each of a block's four 64-bit parts."""
    spread = F.xxhash64(key, F.lit("bits"))

    def bit(k: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(63).cast("int"))

    return [bit(2 * k).bitwiseOR(bit(2 * k + 1)) for k in range(PARTS)]


def bloom_filter(keys: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """The filter of all values of ``key``: one row for each block with a bit set."""
    bits = {f"_set{k}": b for k, b in enumerate(_bits(F.col(key)))}
    return keys.select(_block(F.col(key), blocks).alias("_block"), *[b.alias(c) for c, b in bits.items()]).groupBy("_block").agg(
        *[F.bit_or(c).alias(c) for c in bits])


def with_possible(rows: DataFrame, key: str, keys: DataFrame, flag: str, blocks: int = BLOCKS) -> DataFrame:
    """Add ``flag``: false only if the row's ``key`` is certainly not among those of ``keys``."""
    hits = [F.col(f"_set{k}").bitwiseAND(b) == b for k, b in enumerate(_bits(F.col(key)))]
    found = rows.withColumn("_block", _block(F.col(key), blocks)).join(F.broadcast(bloom_filter(keys, key, blocks)), "_block", "left")
    return found.withColumn(flag, F.coalesce(reduce(lambda a, b: a & b, hits), F.lit(False))).select(*rows.columns, flag)
