"""Streaming jobs over arriving shard files of a multi-task corpus.

* ``ingest``: append each delivered file's NER rows once to a parquet corpus;
  the file source's checkpoint records which files were processed, so a
  restart neither repeats nor skips a file.
* ``audit``: one audit row per processed file (rows delivered, rows kept).
* ``source_counts``: running NER row counts per source, kept as keyed state
  in the checkpoint.
* ``day_counts``: NER rows per day of writing and source, late ones apart and
  also kept in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from entiloom.functions.text import NER_TASK, is_ner
from entiloom.operators.ordering import with_positions_and_offsets
from entiloom.operators.records import filter_task
from entiloom.streaming.common import FILES_AT_ONCE, file_stream, latest_version, read_batches, run_available, write_batch

AUDIT_SCHEMA = StructType([
    StructField("shard_file", StringType()), StructField("arrival", TimestampType()),
    StructField("shard_rows", LongType()), StructField("kept_rows", LongType()),
])
DAY_COUNT_SCHEMA = StructType([StructField("day", DateType()), StructField("other", StringType()),
                               StructField("on_time_rows", LongType()), StructField("late_rows", LongType())])
MICROS_A_DAY = 86_400_000_000
SOURCE_COUNT_SCHEMA = StructType([StructField("other", StringType()), StructField("rows", LongType())])


def ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, schema: StructType,
           task: str = NER_TASK, max_files_per_trigger: int = FILES_AT_ONCE) -> None:
    """Append the task rows of every not-yet-processed file to ``sink``."""
    rows = filter_task(file_stream(spark, source, schema, max_files_per_trigger), task)
    run_available(rows.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def audit(spark: SparkSession, source: str, audit_path: str, checkpoint: str, schema: StructType,
          task: str = NER_TASK, max_files_per_trigger: int = FILES_AT_ONCE) -> None:
    """Append one row per processed shard file to the audit table."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("shard_file").agg(
            F.min("arrived_at").alias("arrival"),
            F.count(F.lit(1)).alias("shard_rows"),
            F.count_if(is_ner("task_name_in_eng", task)).alias("kept_rows"),
        )
        write_batch(files, batch_id, audit_path)

    stream = file_stream(spark, source, schema, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The audit table with the corpus size after each file, in arrival order.

    A file's rows may have come in several parts.
    """
    files = read_batches(spark, audit_path, AUDIT_SCHEMA).groupBy("shard_file").agg(
        F.min("arrival").alias("arrival"), F.sum("shard_rows").alias("shard_rows"), F.sum("kept_rows").alias("kept_rows"))
    placed = with_positions_and_offsets(files, ["arrival", "shard_file"], "kept_rows", "_position", "_before")
    return placed.withColumn("corpus_rows_after", F.col("_before") + F.col("kept_rows")).drop("_position", "_before")


def source_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str, schema: StructType,
                  task: str = NER_TASK, max_files_per_trigger: int = FILES_AT_ONCE) -> None:
    """Keep NER row counts per non-null source as streaming state; each
    micro-batch appends the counts it changed."""
    rows = filter_task(file_stream(spark, source, schema, max_files_per_trigger), task)
    counts = rows.where(F.col("other").isNotNull()).groupBy("other").agg(F.count(F.lit(1)).alias("rows"))
    sink = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, out_path))
    run_available(sink, checkpoint)


def read_source_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_version(read_batches(spark, out_path, SOURCE_COUNT_SCHEMA), ["other"])


def day_counts(spark: SparkSession, source: str, counts_path: str, late_path: str, checkpoint: str, schema: StructType,
               late_days: int = 7, task: str = NER_TASK, max_files_per_trigger: int = FILES_AT_ONCE) -> None:
    """Count task rows per UTC day of ``created_at`` and source as their files arrive.

    A row is late if it arrives more than ``late_days`` after it was created;
    late rows are also written to ``late_path`` with all their columns. Each
    micro-batch writes its own counts and they are summed up when read, so no
    state has to be kept open for late rows and none is lost.
    """
    age = F.unix_micros("arrived_at") - F.unix_micros("created_at")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_late", F.coalesce(age > late_days * MICROS_A_DAY, F.lit(False))).persist()
        try:
            write_batch(rows.where("_late").drop("_late"), batch_id, late_path)
            day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / MICROS_A_DAY).cast("int"))
            write_batch(rows.groupBy(day.alias("day"), "other").agg(
                F.count_if(~F.col("_late")).alias("on_time_rows"), F.count_if("_late").alias("late_rows")), batch_id, counts_path)
        finally:
            rows.unpersist()

    stream = filter_task(file_stream(spark, source, schema, max_files_per_trigger), task)
    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)


def read_day_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return read_batches(spark, counts_path, DAY_COUNT_SCHEMA).groupBy("day", "other").agg(
        F.sum("on_time_rows").alias("on_time_rows"), F.sum("late_rows").alias("late_rows"))
