"""Annotated outputs as pieces: labels for token classifiers, and places that contradict the corpus."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entiloom.functions import markup
from entiloom.functions.text import WHITESPACE_CLASS, strip_ws
from entiloom.operators.backfill import MATCHES, find_known

KEYS = ["record_id", "shard_file"]


def segments(output: str) -> Column:
    """array<struct<start, text, type>>: the mentions of an annotated text and the stretches between them, in order.

    ``start`` is the code point where the piece begins in the annotated text. A
    stretch has no type; markup that is no mention stays part of it.
    """
    mention = re.compile(markup.STRICT_MENTION_PATTERN)

    @F.arrow_udf("array<struct<start: int, text: string, type: string>>")
    def cut(outputs: pa.Array) -> pa.Array:
        rows = []
        for output in outputs.to_pylist():
            pieces, done = [], 0
            for m in mention.finditer(output or ""):
                kind, text = m[1].strip(), m[2].strip()
                if kind and text:
                    pieces += [(done, output[done: m.start()], None)] if m.start() > done else []
                    pieces.append((m.start(), text, kind))
                    done = m.end()
            if output and done < len(output):
                pieces.append((done, output[done:], None))
            rows.append([dict(zip(("start", "text", "type"), p)) for p in pieces])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string()), ("type", pa.string())])))

    return cut(output)


def annotated(ner: DataFrame) -> DataFrame:
    """Rows whose output holds a mention, without copies, with ``segments``."""
    return ner.dropDuplicates(KEYS).withColumn("segments", segments("output")).where(F.exists("segments", lambda s: s["type"].isNotNull()))


def sequence_labels(ner: DataFrame) -> DataFrame:
    """``chars`` and ``tags`` of each annotated row with an input: one label for each of its characters.

    A mention has ``B-`` and its type on the first character and ``I-`` on the
    others; the rest has ``O``. Both are null if the annotated text isn't the
    input with mentions marked, apart from white space around it.
    """
    def one(tag: str, s: Column, n: Column) -> Column:
        return F.array_repeat(F.concat(F.lit(tag), s["type"]), n)

    tags = F.flatten(F.transform("segments", lambda s: F.when(s["type"].isNull(), F.array_repeat(F.lit("O"), F.length(s["text"]))).otherwise(
        F.concat(one("B-", s, F.lit(1)), one("I-", s, F.length(s["text"]) - 1)))))
    rows = annotated(ner.where(F.col("input").isNotNull())).withColumn(
        "_plain", F.array_join(F.transform("segments", lambda s: s["text"]), "")).withColumn("_tags", tags)

    def before(c: str) -> Column:
        return F.length(c) - F.length(F.regexp_replace(c, f"^{WHITESPACE_CLASS}+", ""))

    size = F.length(strip_ws("input"))
    around = F.lit("O")
    placed = F.concat(F.array_repeat(around, before("input")), F.slice("_tags", before("_plain") + 1, size),
                      F.array_repeat(around, F.length("input") - before("input") - size))
    same = strip_ws("_plain") == strip_ws("input")
    return rows.select(*KEYS, "source_split", F.when(same, F.regexp_extract_all("input", F.lit("(?s)."), F.lit(0))).alias("chars"),
                       F.when(same, placed).alias("tags"))


def _read() -> Column:
    """Matches that a reader takes who goes from left to right and always takes the longest."""

    @F.arrow_udf(MATCHES)
    def take(matches: pa.Array) -> pa.Array:
        rows = []
        for found in matches.to_pylist():
            taken, done = [], 0
            for m in sorted(found, key=lambda m: (m["start"], -m["length"])):
                if m["start"] >= done:
                    taken.append(m)
                    done = m["start"] + m["length"]
            rows.append(taken)
        return pa.array(rows, matches.type)

    return take("matches")


def contradictions(ner: DataFrame, known: DataFrame) -> DataFrame:
    """Places in annotated rows where a known entity is unmarked or has another type than usual.

    ``known`` has distinct ``text`` and its usual ``type``. ``start`` is the
    place in the output where the mention or the unmarked text begins.
    """
    pieces = annotated(ner).select(*KEYS, F.explode("segments").alias("s")).select(*KEYS, F.col("s.start").alias("piece"), "s.text", "s.type")
    usual = known.select("text", F.col("type").alias("usual_type"))
    other = pieces.where("type IS NOT NULL").join(usual, "text").where("type <> usual_type").select(
        *KEYS, F.col("piece").alias("start"), F.lit("other type").alias("reason"), "text", "type", "usual_type")
    plain = pieces.where("type IS NULL").drop("type")
    own = [*KEYS, "piece"]
    found = find_known(plain, known, own, "text").select(*own, F.explode(_read()).alias("m"))
    unmarked = found.join(plain, own).select(
        *KEYS, (F.col("piece") + F.col("m.start")).alias("start"), F.lit("unmarked").alias("reason"),
        F.substring("text", F.col("m.start") + 1, F.col("m.length")).alias("text"), F.lit(None).cast("string").alias("type"),
        F.col("m.type").alias("usual_type"))
    return other.unionByName(unmarked)
