"""Corpus assembly: appending a newly delivered shard and numbering rows.

``merge_shard`` follows the incremental-merge rules: only the new shard
is filtered to the task, existing rows pass untouched, columns align by
name (missing ones are null) and nothing is de-duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entiloom.functions.text import NER_TASK
from entiloom.operators import profile, records
from entiloom.operators.ordering import with_positions
from entiloom.sources import tables

_GROUP = "_merge_group"


def file_arrivals(rows: DataFrame) -> DataFrame:
    """Per shard file: its arrival, the earliest ``arrived_at`` of its rows."""
    return rows.groupBy("shard_file").agg(F.min("arrived_at").alias("_arrival"))


def last_delivered_file(rows: DataFrame) -> DataFrame:
    """One row with the shard file that arrived last; the greatest name on ties."""
    return file_arrivals(rows).select(F.max_by("shard_file", F.struct("_arrival", "shard_file")).alias("shard_file"))


def corpus_positions(rows: DataFrame, task: str = NER_TASK, columns: list[str] | None = None) -> DataFrame:
    """Task rows numbered 0..n-1: older shard files first, then file, record.

    ``columns`` limits the carried columns (the numbering materialises its
    input once, so carrying only what is needed keeps that write small).
    """
    ner = records.filter_task(rows, task)
    if columns is not None:
        ner = ner.select(*dict.fromkeys(["record_id", "shard_file", *columns]))
    ner = ner.join(file_arrivals(rows), "shard_file")
    return with_positions(ner, ["_arrival", "shard_file", "record_id"]).drop("_arrival")


def check_union_types(left: StructType, right: StructType) -> None:
    """Fail early when a column has different types on the two sides."""
    types = {f.name: f.dataType for f in left.fields}
    clashes = [f.name for f in right.fields if f.name in types and types[f.name] != f.dataType]
    if clashes:
        raise TypeError(f"columns with different types in corpus and shard: {clashes}")


def append_shard(existing: DataFrame, shard: DataFrame, task: str = NER_TASK,
                 task_column: str = "task_name_in_eng") -> DataFrame:
    """Existing rows followed by the shard's task rows, with ``position``.

    If the shard lacks the task column the existing corpus is returned as is.
    """
    if task_column not in shard.columns:
        return with_positions(existing.withColumn(_GROUP, F.lit(0)), [_GROUP, "record_id", "shard_file"]).drop(_GROUP)
    kept = records.filter_task(shard, task, task_column)
    check_union_types(existing.schema, kept.schema)
    merged = existing.withColumn(_GROUP, F.lit(0)).unionByName(kept.withColumn(_GROUP, F.lit(1)),
                                                                 allowMissingColumns=True)
    return with_positions(merged, [_GROUP, "record_id", "shard_file"]).drop(_GROUP)


@dataclass
class MergeResult:
    """Merged corpus (``None`` when nothing was written) and its source counts."""

    written: bool
    corpus: DataFrame
    sources: DataFrame


def merge_shard(spark: SparkSession, corpus_path: str, shard_path: str, out_path: str,
                corpus_schema: StructType, task: str = NER_TASK) -> MergeResult:
    """Read the existing corpus (empty if missing) and one shard file, append
    the shard's task rows and write the merged corpus to ``out_path``, with
    its rows per source (largest first, nulls left out) beside it in
    ``<out_path>_sources``. Nothing is written if the shard is missing or
    lacks the task column; the corpus is then returned as it is."""
    if out_path.rstrip("/") in {corpus_path.rstrip("/"), shard_path.rstrip("/")}:
        raise ValueError("the merged corpus must be written to a path other than its inputs")
    existing = tables.scan_optional(spark, corpus_path, corpus_schema)
    shard = tables.scan_optional(spark, shard_path, StructType())
    if "task_name_in_eng" not in shard.columns:
        return MergeResult(False, append_shard(existing, shard, task), profile.source_distribution(existing))
    merged = append_shard(existing, shard, task)
    columns = ["position", *[c for c in merged.columns if c != "position"]]
    tables.write_corpus(merged.select(*columns), out_path)
    saved = spark.read.parquet(out_path)
    report = f"{out_path.rstrip('/')}_sources"
    tables.write_corpus(profile.source_distribution(saved), report)
    return MergeResult(True, saved, spark.read.parquet(report))
