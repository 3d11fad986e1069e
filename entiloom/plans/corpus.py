"""Corpus jobs: consecutive row positions and validation extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiloom.operators import corpus, profile, records
from entiloom.plans.records import task_rows
from entiloom.sources import tables
from entiloom.sources.workspace import fresh_folder


def corpus_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """NER rows numbered from 0, older shard files first."""
    positions = corpus.corpus_positions(task_rows(spark, data_dir), columns=["record_id", "shard_file"])
    return positions.select("position", "record_id", "shard_file")


@dataclass
class ValidationExtract:
    """Paths written by ``extract_validation`` and the extracted rows."""

    table_path: str
    jsonl_path: str
    csv_path: str
    report_path: str
    rows: DataFrame
    report: DataFrame


def validation_report(valid_rows: DataFrame) -> DataFrame:
    """Long report (section, item, count, total, percent) of validation shards.

    ``files``: per validation shard file, its NER rows out of all its rows;
    ``rows``: NER total; ``domain``, ``fields`` and ``markup`` as in the
    corpus quality report, over the NER rows.
    """
    ner_flag = records.text.is_ner()
    files = valid_rows.groupBy("shard_file").agg(
        F.count_if(ner_flag).alias("count"), F.count(F.lit(1)).alias("total")
    ).select(F.lit("files").alias("section"), F.col("shard_file").alias("item"), "count", "total")
    ner = valid_rows.where(ner_flag)
    quality = profile.quality_report(ner, F.lit("validation")).drop("split")
    return files.unionByName(quality.select("section", "item", "count", "total")).withColumn(
        "percent", profile.percent("count", "total"))


def extract_validation(spark: SparkSession, rows: DataFrame, out_dir: str) -> ValidationExtract:
    """Write the NER rows of the validation shards as parquet, JSON lines, a
    simple CSV and a quality report; return what was written, read back."""
    valid = rows.where(F.col("source_split") == "valid")
    ner = records.filter_task(valid)
    paths = [f"{out_dir}/{name}" for name in ("table", "jsonl", "csv", "report")]
    tables.write_corpus(ner, paths[0])
    saved = spark.read.parquet(paths[0])
    tables.export_jsonl(saved, paths[1])
    tables.export_csv(saved, paths[2], ["instruction", "input", "output"])
    tables.write_corpus(validation_report(valid), paths[3])
    return ValidationExtract(*paths, saved, spark.read.parquet(paths[3]))


def validation_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """NER rows of the validation shards, also exported for inspection."""
    out = out_dir or fresh_folder(spark, "validation-extract")
    return extract_validation(spark, task_rows(spark, data_dir), out).rows


# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their names; tests compare the jobs above with them.
CORPUS_POSITIONS_SQL = """
WITH a AS (SELECT shard_file, min(arrived_at) AS arrival FROM task_rows GROUP BY shard_file)
SELECT (row_number() OVER (ORDER BY a.arrival, t.shard_file, t.record_id) - 1)::BIGINT AS position,
       t.record_id, t.shard_file
FROM task_rows t JOIN a ON t.shard_file = a.shard_file
WHERE t.task_name_in_eng = 'named_entity_recognition'
"""
