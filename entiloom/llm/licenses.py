"""License scan by diagonal voting.

Every run of two words of every document is joined with the places where
license templates have the same two words. A match votes for its diagonal, the
document position minus the template position: the words of a copied passage
all vote for the same one. Neighbouring diagonals are merged, since a word
more or less shifts the rest of a passage, and the spans with enough votes are
verified word by word in the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entiloom.llm import words as W
from entiloom.llm.bloom import with_possible
from entiloom.llm.storage import ROW, row_in_file, stored
from entiloom.sources.tables import read_table

#: Names that count wherever their words stand in a row.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that are recognised also with changed words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
    " license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
RUN = 2
#: Runs of short words only are in any text and don't vote.
TELLING_LETTERS = 4
LEAST_VOTES = 0.4
LEAST_MATCHED = 0.7
SHIFT = 4


def run_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` and ``run``: position and hash of every run of RUN words."""

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.ALNUM, lower=True, chunk_bytes=1 << 19):
                runs, first = x.runs(RUN)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                at = (np.arange(len(runs)) - first[text]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array(at), pa.array(runs.view(np.int64))],
                                                 ["doc_id", "at", "run"])

    return docs.select("doc_id", "text").mapInArrow(roll, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, run long")


def template_runs(spark: SparkSession, templates: list[list[str]], exact: int) -> DataFrame:
    """``run``, ``template`` and ``template_at``. The first ``exact`` templates vote with all their runs."""
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(t) for t in templates]})
    rows = []
    for _, x in W.text_chunks(batch, "text", W.ALNUM):
        runs, first = x.runs(RUN)
        rows = [(int(runs[first[t] + at].view(np.int64)), t, at) for t, words in enumerate(templates)
                for at in range(len(words) - RUN + 1)
                if t < exact or max(map(len, words[at: at + RUN])) > TELLING_LETTERS]
    return spark.createDataFrame(rows, "run long, template int, template_at int")


def license_spans(docs: DataFrame, names: Mapping[str, str] = NAMES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``doc_id``, ``label``, ``named``, ``start``, ``words`` and ``matched`` of each license passage.

    ``named`` marks the places of ``names``, whose words all stand there in a
    row; the other spans hold most words of a notice, in order, and
    ``matched`` is the share they hold. Names and notices have two words or
    more, in lower case. Null and empty texts hold no passage. ``doc_id`` must tell
    rows apart; those without one are left out.
    """
    labels = [*names.values(), *notices.values()]
    templates = [t.split() for t in (*names, *notices)]
    exact = len(names)
    known = template_runs(docs.sparkSession, templates, exact)
    needed = known.groupBy("template").agg(F.count(F.lit(1)).alias("runs"))
    # The templates are a few hundred rows, whatever the documents are.
    votes = run_rows(docs).join(F.broadcast(known), "run").groupBy(
        "doc_id", "template", (F.col("at") - F.col("template_at")).alias("diagonal")).agg(F.count(F.lit(1)).alias("votes"))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = (F.col("template") < exact) | (F.col("diagonal") - F.lag("diagonal", 1, -SHIFT - 1).over(along) > SHIFT)
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(along)).groupBy(
        "doc_id", "template", "band").agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
    enough = F.when(F.col("template") < exact, F.col("runs")).otherwise(F.greatest(F.lit(2), LEAST_VOTES * F.col("runs")))
    spans = stored(merged.join(F.broadcast(needed), "template").where(F.col("votes") >= enough).groupBy("doc_id").agg(
        F.collect_list(F.struct("template", "low", "high")).alias("spans")), "license-spans")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.ALNUM, lower=True):
                rows = []
                for k, spans in enumerate(part.column(1).to_pylist()):
                    first, count = x.first[k], x.counts[k]
                    for s in spans:
                        template = templates[s["template"]]
                        low, high = max(0, s["low"]), min(count, s["high"] + len(template))
                        here = [x.data[x.start[w]: x.end[w]].tobytes().decode() for w in range(first + low, first + high)]
                        same = [m for m in SequenceMatcher(None, template, here, False).get_matching_blocks() if m.size]
                        matched = sum(m.size for m in same) / len(template)
                        if here == template or s["template"] >= exact and matched >= LEAST_MATCHED:
                            start, end = low + same[0].b, low + same[-1].b + same[-1].size
                            rows.append((k, labels[s["template"]], s["template"] < exact, start, end - start, matched))
                if rows:
                    at, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(at)), *map(pa.array, columns)],
                        ["doc_id", "label", "named", "start", "words", "matched"])

    possible = with_possible(docs.select("doc_id", "text"), "doc_id", spans, "_possible").where("_possible")
    return possible.join(spans, "doc_id").select("doc_id", "spans", "text").mapInArrow(
        verify, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label string, named boolean, start long, words long, matched double")


def word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.ALNUM):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(x.counts.astype(np.int64))], ["doc_id", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and where it names them."""
    docs = read_table(spark, data_dir, "documents").select("text", F.struct("doc_id", row_in_file().alias(ROW)).alias("doc_id"))

    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    # Rows are told apart by their key, as ids may be missing or repeated.
    found = license_spans(docs.select("text", F.col("doc_id")[ROW].alias("doc_id"))).groupBy(F.col("doc_id").alias(ROW)).agg(
        F.count_if("named").alias("n_base"), F.min(F.when(F.col("named"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("named"), F.col("start"))).alias("last_word"),
        joined(F.when(F.col("named"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max("matched").alias("score"))
    counts = word_counts(docs).select("doc_id.*", "n_words")
    return counts.join(found, ROW, "left").drop(ROW).fillna(0, ["n_base"]).fillna("", ["base_labels", "labels"]).fillna(0.0, ["score"])
