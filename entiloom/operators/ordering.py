"""Global order without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task.
Instead the rows are range-partitioned on the order key (Spark's range
partitioner samples the keys and finds each row's partition by binary
search), sorted inside each partition, and tagged with their partition id
and their ordinal inside it. The tagged rows are materialised once with a
reliable checkpoint, so the per-partition totals and the rows come from one
copy and a task recomputed after an executor loss reads the same data. A
table of one row per partition holding prefix sums is then broadcast back;
it has at most one row per range partition (the session's shuffle partition
count, or ``partitions``), a bound fixed by configuration, not by the data.

Rows that tie on the whole order key must be interchangeable (identical
copies). Copies are first collapsed into one row with a copy count (a
group-by that combines map-side, so even a group of copies holding a large
share of all rows costs one partial row per map task), the distinct keys are
numbered with the counts as weights, and the copies are regenerated with
consecutive positions. Large copy groups are regenerated in chunks of
``COPY_CHUNK`` spread over tasks, so no task emits more than that many rows
from one group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from entiloom.sources.workspace import cut_lineage

_PART = "_range_part"
_LOCAL = "_range_local"
_LOCAL_WEIGHT = "_range_weight_before"
_KEY = "_order_key"
COPY_CHUNK = 4096
COPIES = "_copies"


def _running_before_udf():
    """Exclusive running sum of one integer column over a partition, in row
    order. Built as a closure so it is shipped to the workers by value."""

    def running_before(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        carried = 0
        for weights in batches:
            w = weights.fillna(0).astype("int64")
            inclusive = w.cumsum() + carried
            yield inclusive - w
            if len(w):
                carried = int(inclusive.iloc[-1])

    return F.pandas_udf(running_before, LongType()).asNondeterministic()


def _tag(df: DataFrame, order: Sequence[str], partitions: int | None, weight: str | None) -> DataFrame:
    # Without an explicit count, adaptive execution may coalesce neighbouring
    # range partitions; coalesced partitions are contiguous key ranges, and the
    # checkpoint below fixes whatever layout was chosen.
    if partitions:
        ranged = df.repartitionByRange(partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    part = F.spark_partition_id()
    tagged = ranged.withColumn(_PART, part).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
    if weight is not None:
        tagged = tagged.withColumn(_LOCAL_WEIGHT, _running_before_udf()(F.col(weight)))
    return cut_lineage(tagged)


def _offsets(tagged: DataFrame, weight: str | None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if weight is not None:
        aggs.append(F.sum(F.coalesce(F.col(weight).cast("long"), F.lit(0))).alias("_weight"))
    sizes = tagged.groupBy(_PART).agg(*aggs)
    # At most `partitions` rows: a single-task window here is bounded.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    out = sizes.withColumn("_rows_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    if weight is not None:
        out = out.withColumn("_weight_before", F.coalesce(F.sum("_weight").over(before), F.lit(0)))
    return out


def collapse_copies(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per distinct order key with ``_copies``, the number of copies."""
    others = [c for c in df.columns if c not in order]
    return df.groupBy(*order).agg(F.count(F.lit(1)).alias(COPIES), *[F.first(c).alias(c) for c in others])


def with_columns_of(numbered: DataFrame, df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give the distinct keys of ``numbered`` the other columns of ``df`` back.

    The keys meet as structs, whose null fields equal each other.
    """
    others = [c for c in df.columns if c not in order]
    if not others:
        return numbered
    rows = df.select(F.struct(*order).alias(_KEY), *others).groupBy(_KEY).agg(*[F.first(c).alias(c) for c in others])
    return numbered.withColumn(_KEY, F.struct(*order)).join(rows, _KEY).drop(_KEY)


def chunk_ids(total: Column, chunk: int) -> Column:
    """array of chunk numbers 0..ceil(total / chunk) - 1 (empty when total is 0)."""
    return F.sequence(F.lit(0).cast("long"), F.floor((total.cast("long") - 1) / chunk).cast("long"))


def spread_chunks(df: DataFrame, total: str, chunk: int, keys: Sequence[str]) -> DataFrame:
    """Add ``_chunk`` (one row per chunk of ``total`` items). Rows needing more
    than one chunk are redistributed so their chunks land on many tasks."""
    small = df.where(F.col(total) <= chunk).withColumn("_chunk", F.lit(0).cast("long"))
    big = df.where(F.col(total) > chunk).withColumn("_chunk", F.explode(chunk_ids(F.col(total), chunk)))
    big = big.repartition(*[F.col(k) for k in keys], F.col("_chunk"))
    return small.unionByName(big)


def _unique_positions(df: DataFrame, order: Sequence[str], name: str, partitions: int | None,
                      weight: str | None = None) -> DataFrame:
    """Number rows with unique keys; with ``weight`` the number is the sum of
    ``weight`` over the rows before (an exclusive prefix sum)."""
    tagged = _tag(df, order, partitions, weight)
    joined = tagged.join(F.broadcast(_offsets(tagged, weight)), _PART)
    if weight is None:
        value = F.col("_rows_before") + F.col(_LOCAL)
    else:
        value = F.col("_weight_before") + F.col(_LOCAL_WEIGHT)
    return joined.withColumn(name, value.cast("long")).drop(
        _PART, _LOCAL, _LOCAL_WEIGHT, "_rows", "_rows_before", "_weight", "_weight_before")


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position",
                   partitions: int | None = None, unique: bool = False) -> DataFrame:
    """Add ``name``: 0..n-1 in ``order``, consecutive, without gaps.

    Only the keys are sorted and checkpointed; other columns join them
    afterwards. ``unique=True`` states that the order key has no copies, which
    skips both steps.
    """
    if unique:
        return _unique_positions(df, order, name, partitions)
    keys = collapse_copies(df.select(*order), order)
    runs = with_columns_of(_unique_positions(keys, order, "_base", partitions, weight=COPIES), df, order)
    chunked = spread_chunks(runs, COPIES, COPY_CHUNK, order)
    start = F.col("_chunk") * COPY_CHUNK
    stop = F.least(start + COPY_CHUNK, F.col(COPIES)) - 1
    return chunked.withColumn("_i", F.explode(F.sequence(start, stop))).withColumn(
        name, F.col("_base") + F.col("_i")).drop("_base", "_i", "_chunk", COPIES)


def with_positions_and_offsets(df: DataFrame, order: Sequence[str], weight: str,
                               position: str = "position", offset: str = "offset",
                               partitions: int | None = None) -> DataFrame:
    """Add ``position`` as above and ``offset``, the sum of ``weight`` over all
    rows before this one in ``order`` (an exclusive prefix sum).

    Copies are numbered in either order; callers expecting very large groups
    of copies collapse them first (as packing does) so no task holds a group.
    """
    tagged = _tag(df, order, partitions, weight)
    return (
        tagged.join(F.broadcast(_offsets(tagged, weight)), _PART)
        .withColumn(position, (F.col("_rows_before") + F.col(_LOCAL)).cast("long"))
        .withColumn(offset, (F.col("_weight_before") + F.col(_LOCAL_WEIGHT)).cast("long"))
        .drop(_PART, _LOCAL, _LOCAL_WEIGHT, "_rows", "_rows_before", "_weight", "_weight_before")
    )
