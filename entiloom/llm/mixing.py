"""Mixing sources to target weights by entropy balancing.

Each source gets a target in words. Among all ways to take documents at rates
between 0 and ``MAX_COPIES`` that meet the targets, the one nearest to taking
every document once (least relative entropy) has rates that are exponential in
a document's size, ``exp(tilt * size / mean size)``, with one tilt per source.
The tilts solve a convex dual problem. Newton's method finds them for all
sources at once; each iteration is one group-by over the counts of documents
by source and size. The rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiloom.llm import words as W
from entiloom.llm.storage import ROW, stored, with_row_keys
from entiloom.operators.ordering import with_positions
from entiloom.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
ITERATIONS = 40
TOLERANCE = 1e-4
#: Documents whose rates are rounded together.
ROUNDED_TOGETHER = 50_000


def document_sizes(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """doc_id, source, ``key`` and ``size``, the words of the text (0 for null)."""
    kept = list(dict.fromkeys(["doc_id", "source", key]))
    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept) + ", size long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.SPACED):
                columns = {c: part.column(part.schema.get_field_index(c)) for c in kept}
                yield pa.RecordBatch.from_pydict(columns | {"size": pa.array(x.counts.astype(np.int64))})

    return docs.select("text", *kept).mapInArrow(count, schema)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, cap: float = MAX_COPIES) -> DataFrame:
    """Per source: ``source_size``, ``documents`` and ``target``, which shares out all words.

    The weights repeat over the sources in code point order, null last. A
    target stops at ``cap`` times its source's size; what it can't take is
    shared among the others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    ranked = with_positions(totals.withColumn("_null", F.col("source").isNull()), ["_null", "source"], "_rank", unique=True)
    ranked = stored(ranked.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))).drop("_null", "_rank"), "sources")
    most, unit = cap * F.col("source_size"), -1.0
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.lit(unit) * F.col("_weight") > most
        taken, open_weight = ranked.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("_weight")))).first()
        share = (total - (taken or 0)) / open_weight if open_weight else unit
        if share <= unit:
            return ranked.withColumn("target", F.least(F.lit(float(max(unit, 0))) * F.col("_weight"), most.cast("double"))).drop("_weight")
        unit = share


def tilts(sizes: DataFrame, targets: DataFrame, cap: float = MAX_COPIES) -> DataFrame:
    """Add each source's ``tilt`` to ``targets``; the rates then meet its target."""
    histogram = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    # Without a bound on a side, Newton's step may be as long as the distance walked so far, plus one.
    state = targets.withColumns({"tilt": F.lit(0.0), "_low": F.lit(None).cast("double"), "_high": F.lit(None).cast("double"),
                                 "_off": F.lit(None).cast("double")})
    for _ in range(ITERATIONS):
        rate = F.exp(F.col("tilt") * F.col("size") * F.col("documents") / F.col("source_size"))
        words = F.col("n") * F.col("size")
        slope = F.when(rate < cap, words * rate * F.col("size") * F.col("documents") / F.col("source_size"))
        sums = state.join(histogram.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).groupBy(
            "source").agg(F.sum(words * F.least(rate, F.lit(float(cap)))).alias("_words"), F.sum(slope).alias("_slope"))
        sums = sums.withColumnRenamed("source", "_source")
        over = F.col("_words") - F.col("target")
        newton = F.col("tilt") - over / F.col("_slope")
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("_low")), F.when(over >= 0, F.col("tilt")).otherwise(F.col("_high"))
        far = 1 + 2 * F.abs("tilt")
        floor, ceiling = F.coalesce(low, F.col("tilt") - far), F.coalesce(high, F.col("tilt") + far)
        off = F.abs(over) / F.greatest(F.col("target"), F.lit(1.0))
        step = F.when(off <= TOLERANCE, F.col("tilt")).when((newton > floor) & (newton < ceiling), newton).otherwise(
            F.when(low.isNull(), floor).when(high.isNull(), ceiling).otherwise((floor + ceiling) / 2))
        state = stored(state.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            *targets.columns, F.coalesce(step, F.lit(0.0)).alias("tilt"), low.alias("_low"), high.alias("_high"),
            F.coalesce(off, F.lit(0.0)).alias("_off")), "tilts")
        if (state.agg(F.max("_off")).first()[0] or 0) <= TOLERANCE:
            break
    return state.select(*targets.columns, "tilt")


def round_rates(rated: DataFrame, key: str = "doc_id") -> DataFrame:
    """Round each ``rate`` up or down to whole ``copies``, keeping each source's words.

    Longest documents first, what rounding has added or left out so far is
    carried on to the next, smaller document. Large sources are rounded in
    random parts, each of which keeps its own words.
    """
    parts = F.ceil(F.col("documents") / ROUNDED_TOGETHER)
    # Rows without an id are dealt by their key.
    dealt = F.xxhash64("doc_id", *([] if key == "doc_id" else [F.when(F.col("doc_id").isNull(), F.col(key))]))
    keyed = rated.withColumn("_part", F.xxhash64("source", F.pmod(dealt, parts)))
    columns = keyed.columns

    def carry_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, owed = None, 0.0
        for batch in batches:
            copies = []
            for p, size, rate in zip(*(batch.column(columns.index(c)).to_pylist() for c in ("_part", "size", "rate"))):
                if p != part:
                    part, owed = p, 0.0
                owed += rate * size
                n = int(rate)
                if rate > n and owed - n * size >= size / 2:
                    n += 1
                owed -= n * size
                copies.append(n)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copies, pa.int64())], [*columns, "copies"])

    ordered = keyed.repartition("_part").sortWithinPartitions("_part", F.desc("size"), *dict.fromkeys(["doc_id", key]))
    return ordered.mapInArrow(carry_on, keyed.schema.add("copies", "long")).drop("_part")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, cap: float = MAX_COPIES,
        key: str = "doc_id") -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``documents``,
    ``target``, ``tilt``, ``rate`` and ``copies`` (0 to ``cap``), and ``key``,
    a column that tells rows apart where ``doc_id`` doesn't. Documents
    without a source form a source of their own; those without words are taken
    once and count nothing. The result depends on the rows only, not on their order.
    """
    sizes = stored(document_sizes(docs, key), "document-sizes")
    state = tilts(sizes, source_targets(sizes, weights, cap), cap).withColumnRenamed("source", "_source")
    tilted = F.exp(F.col("tilt") * F.col("size") * F.col("documents") / F.col("source_size"))
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("target") >= cap * F.col("source_size"), float(cap)).otherwise(
        F.least(tilted, F.lit(float(cap))))
    rated = sizes.join(state, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("rate", rate)
    return round_rates(rated, key)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate")


def take_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    keyed = with_row_keys(docs)
    copies = mix(keyed, key=ROW).where("copies > 0").select(ROW, F.col("copies").cast("int").alias("_copies"))
    return keyed.join(copies, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
