"""Answers that were generated before the gold row of their record was delivered.

Answers and deliveries are two streams that are joined by record. An answer
waits in the join's state for deliveries to come; deliveries stay there, as they
tell later answers apart that had their gold row. Either stream may run ahead
of the other. Every answer and every delivery that it met are written at once,
and of an answer's deliveries the earliest counts. An answer is forgotten when
both streams have passed the time at which its gold row could still come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from entiloom.functions import markup
from entiloom.operators import answers as answer_ops
from entiloom.operators.records import filter_task
from entiloom.streaming.common import FILES_AT_ONCE, file_stream, read_batches, run_available, write_batch

WAIT_DAYS = 30
#: How far rows of a stream may be out of order.
LATENESS = "1 hour"
ANSWER = ["answer_id", "record_id", "run_name", "generated_at"]
GOLD = StructType([StructField("arrived_at", TimestampType()), StructField("shard_file", StringType()),
                   StructField("true_entities", LongType()), StructField("exact_matches", LongType())])
OUTCOME = StructType([*[StructField(c, t()) for c, t in zip(ANSWER, (LongType, LongType, StringType, TimestampType))],
                      StructField("gold", GOLD)])


def _mentions(text: str | Column) -> Column:
    """Mentions as ``type:text:number``, where the number tells equal ones apart; no type holds a colon."""
    keys = F.array_sort(F.transform(markup.clean_mentions(text), lambda m: F.concat_ws(":", m["type"], m["text"])))

    def numbered(ks: Column) -> Column:
        return F.transform(ks, lambda k, i: F.concat_ws(":", k, F.when(
            F.get(ks, i - 1) == k, i + 1 - F.array_position(ks, k)).otherwise(0).cast("string")))

    # A lambda's argument is computed once, however often it is used.
    return F.transform(F.array(keys), numbered)[0]


def score_early_answers(spark: SparkSession, answers: str, deliveries: str, markers: DataFrame, out_path: str, checkpoint: str,
                        answer_schema: StructType, row_schema: StructType, wait_days: int = WAIT_DAYS, lateness: str = LATENESS,
                        max_files_per_trigger: int = FILES_AT_ONCE) -> None:
    """Match the answers below one folder with the task rows below another as both arrive.

    Each micro-batch appends its new answers and the gold rows that answers,
    new or waiting, have met. Gold rows delivered after an answer are scored.
    """
    specials = answer_ops.marker_token_list(markers, special=True)
    answer_text = answer_ops.extract_answer(answer_ops.strip_tokens("transcript", specials))
    asked = file_stream(spark, answers, answer_schema, max_files_per_trigger).withWatermark("generated_at", lateness)
    delivered = filter_task(file_stream(spark, deliveries, row_schema, max_files_per_trigger).withWatermark("arrived_at", lateness)).select(
        F.col("record_id").alias("_record"), "arrived_at", "shard_file", _mentions("output").alias("_true"))
    # The first limit tells Spark when to forget an answer. A day may have 25 hours where clocks change, so the second one is exact.
    in_time = (F.col("arrived_at") <= F.col("generated_at") + F.expr(f"INTERVAL '{wait_days + 1}' DAY")) & (
        F.unix_micros("arrived_at") <= F.unix_micros("generated_at") + wait_days * 86_400_000_000)
    met = asked.select(*ANSWER, _mentions(answer_text).alias("_pred")).join(delivered, (F.col("record_id") == F.col("_record")) & in_time)
    early = F.col("arrived_at") > F.col("generated_at")
    gold = F.struct("arrived_at", "shard_file", F.when(early, F.size("_true").cast("long")).alias("true_entities"),
                    F.when(early, F.size(F.array_intersect("_true", "_pred")).cast("long")).alias("exact_matches"))
    outcomes = asked.select(*ANSWER, F.lit(None).cast(GOLD).alias("gold")).unionByName(met.select(*ANSWER, gold.alias("gold")))
    run_available(outcomes.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, out_path)), checkpoint)


def read_early_answers(spark: SparkSession, out_path: str) -> DataFrame:
    """Answers generated before any gold row, with the one that came in time; without one, its columns are null."""
    first = read_batches(spark, out_path, OUTCOME).groupBy(*ANSWER).agg(F.min("gold").alias("gold"))
    return first.where("gold IS NULL OR gold.arrived_at > generated_at").select(
        "answer_id", "record_id", "run_name", F.col("gold.arrived_at").alias("gold_arrived_at"), "gold.true_entities", "gold.exact_matches")
