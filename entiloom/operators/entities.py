"""Entity labels and mentions parsed from inline markup.

``entity_type_mentions`` uses the loose label reading (what a quick profile
counts); ``parse_entities`` uses the strict mention reading and yields one row
per mention. Offsets are code points, 0-based, end exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entiloom.functions import markup

KEYS = ("record_id", "shard_file")


def entity_type_mentions(df: DataFrame, column: str = "output",
                         keys: Sequence[str] = ("split", *KEYS)) -> DataFrame:
    """One row per loose type label of ``column``: keys, pos, type."""
    return df.select(*keys, F.posexplode(markup.loose_labels(column)).alias("pos", "type"))


def type_totals(df: DataFrame, column: str = "output", by: Sequence[str] = ("split",)) -> DataFrame:
    """Per (by, type): label matches and rows holding at least one."""
    labels = markup.loose_labels(column)
    per_row = F.transform(
        F.array_distinct(labels),
        lambda t: F.struct(t.alias("type"), F.size(F.filter(labels, lambda x: x == t)).alias("n")),
    )
    return (
        df.select(*by, F.explode(per_row).alias("m"))
        .groupBy(*by, F.col("m.type").alias("type"))
        .agg(F.sum("m.n").cast("long").alias("mentions"), F.count(F.lit(1)).alias("records"))
    )


def top_entity_types(records: DataFrame, k: int = 20, first: int | None = 1000,
                     order: Sequence[str] = KEYS, column: str = "output") -> DataFrame:
    """The ``k`` most frequent loose labels among the first ``first`` records.

    Ties go to the label seen first in (record order, pos). ``first=None``
    counts every record; the first-seen order then comes from the record key.
    """
    if first is not None:
        head = records.orderBy(*order).limit(first)
        # At most `first` rows: the bounded single-task window is intended.
        ranked = head.withColumn("_rec", F.row_number().over(Window.orderBy(*order)))
        seen = F.struct(F.col("_rec"), F.col("pos"))
    else:
        ranked = records
        seen = F.struct(*[F.col(c) for c in order], F.col("pos"))
    labels = ranked.select("*", F.posexplode(markup.loose_labels(column)).alias("pos", "type"))
    counted = labels.groupBy("type").agg(F.count(F.lit(1)).alias("count"), F.min(seen).alias("_first"))
    top = counted.orderBy(F.desc("count"), F.asc("_first")).limit(k)
    # At most k rows.
    return top.select(
        "type", "count", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("_first"))).alias("rank")
    )


def parse_entities(df: DataFrame, column: str = "output", keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per clean strict mention: keys, pos, type, text."""
    return df.select(*keys, F.explode(markup.clean_mentions(column)).alias("m")).select(
        *keys, "m.pos", "m.type", "m.text"
    )


def locate_entities(mentions: DataFrame, source: str = "input") -> DataFrame:
    """First occurrence of each mention's text in ``source``; unfound ones drop."""
    start = F.instr(F.col(source), F.col("text")) - 1
    return (
        mentions.withColumn("start", start)
        .where(F.col("start") >= 0)
        .withColumn("end", F.col("start") + F.length("text"))
        .withColumn("rel_start", F.try_divide(F.col("start").cast("double"), F.length(F.col(source))))
    )


def label_entities(df: DataFrame, types: DataFrame, column: str = "output",
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """Each row's ordered ``type: text`` labels and display colours.

    Colours come from a map built from the type table, so no shuffle is needed
    per row; rows without mentions get empty arrays.
    """
    colour_map = types.agg(F.map_from_entries(F.collect_list(F.struct("type", "color"))).alias("m"))
    lookup = colour_map.scalar()
    mentions = markup.clean_mentions(column)
    with_map = df.select(*keys, mentions.alias("_m"), lookup.alias("_colours"))
    return with_map.select(
        *keys,
        F.size("_m").alias("n_mentions"),
        F.transform("_m", lambda m: F.concat(m["type"], F.lit(": "), m["text"])).alias("labels"),
        F.transform("_m", lambda m: F.try_element_at(F.col("_colours"), m["type"])).alias("colors"),
    )


def markup_errors(df: DataFrame, column: str = "output", keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows whose markup does not parse cleanly: loose, parsed and dropped counts."""
    health = markup.markup_health(column)
    return (
        df.where(F.col(column).isNotNull())
        .select(*keys, health.alias("h"))
        .where((F.col("h.loose") != F.col("h.parsed")) | (F.col("h.dropped") > 0))
        .select(*keys, "h.loose", "h.parsed", "h.dropped")
    )


def entity_vocabulary(mentions: DataFrame) -> DataFrame:
    """Per (type, text): mentions and distinct records."""
    return mentions.groupBy("type", "text").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("record_id").alias("records")
    )


def untyped_mentions(mentions: DataFrame, types: DataFrame) -> DataFrame:
    """Mention types absent from the type table, with mention and record counts."""
    known = types.select("type").distinct()
    return (
        mentions.join(known, "type", "left_anti")
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("record_id").alias("records"))
    )
