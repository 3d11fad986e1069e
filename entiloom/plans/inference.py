"""Generation over the NER chat prompts with a caller-supplied model, and its evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entiloom.functions import chat, markup
from entiloom.operators import scoring
from entiloom.operators.inference import PROMPTS_AT_ONCE, ModelLoader, generate_responses
from entiloom.plans.records import chat_inference_prompts, ner_rows
from entiloom.sources import tables
from entiloom.sources.workspace import fresh_folder

KEYS = ("record_id", "shard_file")


def batch_generation(spark: SparkSession, data_dir: str, load_model: ModelLoader,
                     max_new_tokens: int | None = None) -> DataFrame:
    """One greedy completion per NER chat prompt: split, keys, completion."""
    prompts = chat_inference_prompts(spark, data_dir)
    return generate_responses(prompts, load_model, keys=("split", *KEYS), max_new_tokens=max_new_tokens)


def checkpoint_evaluation(spark: SparkSession, data_dir: str, load_model: ModelLoader,
                          prompts_at_once: int = PROMPTS_AT_ONCE, out_dir: str | None = None) -> DataFrame:
    """Strict scores of a model's answers on the whole validation split.

    Writes one CSV row per sample, with a header, to ``out_dir`` and returns
    the table read back. A sample without an annotated output has no gold mention.
    """
    samples = ner_rows(spark, data_dir).where((F.col("source_split") == "valid") & F.col("input").isNotNull()).dropDuplicates([*KEYS])
    prompts = samples.select(*KEYS, "input", "output", chat.ner_prompt("input").alias("prompt"))
    answered = generate_responses(prompts, load_model, keys=(*KEYS, "input", "output"), prompts_at_once=prompts_at_once)
    matched = scoring.match_mentions(answered.withColumnRenamed("completion", "answer").withColumns(
        {"gold": markup.clean_mentions("output"), "pred": markup.clean_mentions("answer")}))
    scores = scoring.sample_scores(matched, carry=("answer",), keys=KEYS)
    path = out_dir or fresh_folder(spark, "checkpoint-evaluation")
    tables.export_csv(scores, path)
    return tables.read_csv(spark, path, StructType(scores.schema.fields))
