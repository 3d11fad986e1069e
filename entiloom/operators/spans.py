"""Scores by shared characters, so that nearly right boundaries earn part of the credit.

A mention covers, for its type, every character of the source text that lies
in any occurrence of its text. The intervals of both sides meet in a sweep:
their ends are put in order for each answer and type, and running counts tell
which side is open between one end and the next. No pair of mentions is formed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SWEEP = ("run_name", "record_id", "type", "own")


def occurrences(text: str, phrases: Column) -> Column:
    """array<array<int>>: where each of the phrases begins in ``text``, overlapping places included."""

    @F.arrow_udf("array<array<int>>")
    def places(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        def starts(text: str, phrase: str) -> list[int]:
            found, at = [], text.find(phrase)
            while at >= 0:
                found.append(at)
                at = text.find(phrase, at + 1)
            return found

        rows = zip(texts.to_pylist(), wanted.to_pylist())
        return pa.array([[starts(t, p) for p in ps] for t, ps in rows], pa.list_(pa.list_(pa.int32())))

    return places(text, phrases)


def _ends(span: Column, start: Column, own: Column) -> Column:
    """Both ends of an interval, with what they open or close on either side."""
    def end(at: Column, change: int) -> Column:
        return F.struct(
            span["type"].alias("type"), own.alias("own"), at.alias("at"),
            F.when(span["gold"], change).otherwise(0).alias("gold"), F.when(span["gold"], 0).otherwise(change).alias("pred"))

    return F.array(end(start, 1), end(start + F.length(span["text"]), -1))


def overlap_scores(scored: DataFrame) -> DataFrame:
    """Per run: characters covered by gold and by predicted mentions, those covered by both, and the scores from them.

    ``scored`` comes from ``scored_answers``. Repeating a mention changes
    nothing. A mention that doesn't occur in the source text covers characters
    of its own, which only the same mention on the other side shares.
    """
    def distinct(side: str, gold: bool) -> Column:
        return F.array_distinct(F.transform(side, lambda m: F.struct(
            m["type"].alias("type"), m["text"].alias("text"), F.lit(gold).alias("gold"))))

    spans = scored.select("run_name", "record_id", "input", F.concat(distinct("gold", True), distinct("pred", False)).alias("spans"))
    placed = spans.withColumn("places", occurrences("input", F.col("spans.text"))).select(
        "run_name", "record_id", F.arrays_zip("spans", "places").alias("placed"))
    nowhere = F.lit(None).cast("string")
    ends = F.flatten(F.flatten(F.transform("placed", lambda p: F.when(
        F.size(p["places"]) > 0, F.transform(p["places"], lambda at: _ends(p["spans"], at, nowhere))).otherwise(
        F.array(_ends(p["spans"], F.lit(0), p["spans"]["text"]))))))
    # An answer without any mention keeps a row, so that no run is missing.
    events = placed.select("run_name", "record_id", F.explode_outer(ends).alias("e")).select("run_name", "record_id", "e.*")
    so_far = Window.partitionBy(*SWEEP).orderBy("at")
    swept = events.select(
        "run_name", (F.lead("at").over(so_far) - F.col("at")).alias("length"),
        (F.sum("gold").over(so_far) > 0).alias("gold"), (F.sum("pred").over(so_far) > 0).alias("pred"))

    def covered(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("length"))), F.lit(0)).cast("long")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))

    gold, pred, shared = F.col("gold_chars"), F.col("pred_chars"), F.col("shared_chars")
    return swept.groupBy("run_name").agg(
        covered(F.col("gold")).alias("gold_chars"), covered(F.col("pred")).alias("pred_chars"),
        covered(F.col("gold") & F.col("pred")).alias("shared_chars"),
    ).withColumns({"precision": share(shared, pred), "recall": share(shared, gold), "f1": share(2 * shared, gold + pred)})
