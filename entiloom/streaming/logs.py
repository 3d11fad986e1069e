"""Following training runs live from a stream of trainer log entries.

A streaming aggregation keyed by (run_id, step) keeps the latest training
and evaluation entry of each step as state, so a step re-logged after a
resume replaces its earlier values. Changed steps are appended per
micro-batch; the run summary is computed over the latest version of every
step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from entiloom.operators import runs
from entiloom.streaming.common import FILES_AT_ONCE, file_stream, latest_version, read_batches, run_available, write_batch

STEP_SCHEMA = StructType([StructField("run_id", LongType()), StructField("step", LongType())]
                         + [StructField(c, DoubleType()) for c in
                            ("epoch", "train_loss", "eval_loss", "learning_rate", "grad_norm")])


def resolve_steps(entries: DataFrame) -> DataFrame:
    """Latest training and evaluation values per (run_id, step)."""
    is_train = F.col("learning_rate").isNotNull()
    is_eval = F.col("eval_loss").isNotNull()
    agg = entries.where(is_train | is_eval).groupBy("run_id", "step").agg(
        F.max_by(F.col("epoch"), F.col("logged_at")).alias("epoch"),
        F.max_by(F.struct("train_loss", "learning_rate", "grad_norm"),
                 F.when(is_train, F.col("logged_at"))).alias("t"),
        F.max_by(F.col("eval_loss"), F.when(is_eval, F.col("logged_at"))).alias("eval_loss"),
    )
    return agg.select("run_id", "step", "epoch", F.col("t.train_loss").alias("train_loss"), "eval_loss",
                      F.col("t.learning_rate").alias("learning_rate"), F.col("t.grad_norm").alias("grad_norm"))


def monitor(spark: SparkSession, source: str, out_path: str, checkpoint: str, schema: StructType,
            max_files_per_trigger: int = FILES_AT_ONCE) -> None:
    """Keep resolved steps as streaming state; append the steps each batch changed."""
    steps = resolve_steps(file_stream(spark, source, schema, max_files_per_trigger))
    sink = steps.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, out_path))
    run_available(sink, checkpoint)


def read_monitor(spark: SparkSession, out_path: str) -> DataFrame:
    """Per run: latest step and loss, best loss, latest validation loss."""
    resolved = latest_version(read_batches(spark, out_path, STEP_SCHEMA), ["run_id", "step"])
    return runs.loss_monitor(resolved)
