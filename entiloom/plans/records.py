"""Jobs over NER rows: filtering, instruction records and their exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from entiloom.functions import chat, text
from entiloom.operators import entities, records, sampling
from entiloom.operators.profile import domain_labels
from entiloom.sources import tables
from entiloom.sources.workspace import fresh_folder

RECORD_COLUMNS = ["split", "record_id", "shard_file", "instruction", "input", "output", "text"]
SAMPLE_SCHEMA = StructType([StructField(c, StringType()) for c in ("instruction", "input", "output", "text")])


def task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "task_rows")


def ner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.filter_task(task_rows(spark, data_dir))


def ner_task_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """NER rows of the multi-task shards, all columns unchanged."""
    return ner_rows(spark, data_dir)


def markup_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task row with ``marked``: output holds both ``{{`` and ``}}``."""
    return task_rows(spark, data_dir).select(
        "record_id", "shard_file", text.has_markup("output").alias("marked")
    )


def instruction_shortening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task row's shortened instruction (core) and its stored cap."""
    return records.shorten_instruction(task_rows(spark, data_dir)).select(
        "record_id", "shard_file", "core", "stored_instruction"
    )


def placeholder_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training response of each NER row with input: marked output or placeholder."""
    return records.fallback_response(ner_rows(spark, data_dir)).select(
        "record_id", "shard_file", "response", "is_placeholder"
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """NER rows that cannot become instruction records, with the reason."""
    return records.rejected_rows(ner_rows(spark, data_dir))


def annotation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain annotation prompt around each NER row's input."""
    return records.annotation_prompts(ner_rows(spark, data_dir))


def instruction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruction records of both splits (not written)."""
    return records.format_instructions(ner_rows(spark, data_dir))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """System, user and assistant training text of each instruction record."""
    recs = instruction_records(spark, data_dir)
    return recs.select("split", "record_id", "shard_file",
                       chat.ner_training_text("input", "output").alias("chat_text"))


def chat_inference_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation prompt of each instruction record, open at the assistant turn."""
    recs = instruction_records(spark, data_dir)
    return recs.select("split", "record_id", "shard_file", chat.ner_prompt("input").alias("prompt"))


def domain_review_sample(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` random NER records of every domain label, for reading by hand."""
    ner = ner_rows(spark, data_dir)
    members = ner.select(F.explode(domain_labels("domain")).alias("domain"), "record_id", "shard_file")
    drawn = sampling.sample_groups(members, "domain", ["record_id", "shard_file"], n, seed)
    texts = ner.select("record_id", "shard_file", "instruction", "input", "output")
    return drawn.join(texts, ["record_id", "shard_file"]).dropDuplicates(["domain", "record_id", "shard_file"]).select(
        "domain", *texts.columns)


def split_sizes(spark: SparkSession, data_dir: str, small: int = 10000) -> DataFrame:
    """Records per split, validation/train ratio and a small-train flag."""
    return records.split_counts(instruction_records(spark, data_dir), small)


def first_train_records(recs: DataFrame, n: int) -> DataFrame:
    return records.head_rows(recs.where(F.col("split") == "train"), n, ["record_id", "shard_file"])


def jsonl_sample_export(spark: SparkSession, data_dir: str, n: int = 10,
                        out_dir: str | None = None) -> DataFrame:
    """Write the first ``n`` train records as JSON lines and read them back."""
    out = out_dir or fresh_folder(spark, "jsonl-sample")
    sample = first_train_records(instruction_records(spark, data_dir), n)
    tables.export_jsonl(sample.select("instruction", "input", "output", "text"), out, single_file=True)
    return tables.read_jsonl(spark, out, SAMPLE_SCHEMA)


@dataclass
class InstructionDataset:
    """Where ``build_instruction_dataset`` wrote its outputs, and its reports."""

    dataset_path: str
    sample_path: str
    rejected_path: str
    records: DataFrame
    split_report: DataFrame
    top_types: DataFrame


def build_instruction_dataset(spark: SparkSession, rows: DataFrame, out_dir: str,
                              sample_size: int = 10, top_k: int = 20, top_first: int = 1000
                              ) -> InstructionDataset:
    """Format NER rows, save train/validation splits and profile the train split.

    Writes the records partitioned by split, the first ``sample_size`` train
    records as JSON lines, the rejected rows with reasons and two reports
    (rows per split with the validation/train ratio; the most frequent entity
    types of the first train records); the returned records are read back
    from the saved dataset.
    """
    ner = records.filter_task(rows)
    dataset_path, sample_path, rejected_path = (f"{out_dir}/records", f"{out_dir}/sample", f"{out_dir}/rejected")
    formatted = records.format_instructions(ner)
    tables.write_splits(formatted, dataset_path)
    tables.write_corpus(records.rejected_rows(ner), rejected_path)
    # With its schema given, a dataset without any record can be read too.
    saved = spark.read.schema(formatted.schema).parquet(dataset_path).select(*RECORD_COLUMNS)
    sample = first_train_records(saved, sample_size).select("instruction", "input", "output", "text")
    tables.export_jsonl(sample, sample_path, single_file=True)
    train = saved.where(F.col("split") == "train")
    tables.write_corpus(records.split_counts(saved), f"{out_dir}/reports/split_sizes")
    tables.write_corpus(entities.top_entity_types(train, k=top_k, first=top_first), f"{out_dir}/reports/top_types")
    return InstructionDataset(
        dataset_path=dataset_path,
        sample_path=sample_path,
        rejected_path=rejected_path,
        records=saved,
        split_report=spark.read.parquet(f"{out_dir}/reports/split_sizes"),
        top_types=spark.read.parquet(f"{out_dir}/reports/top_types"),
    )


def instruction_dataset_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and save the instruction dataset; return its records."""
    out = out_dir or fresh_folder(spark, "instruction-dataset")
    return build_instruction_dataset(spark, task_rows(spark, data_dir), out).records


# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their names; tests compare the jobs above with them.
NER_ROWS_SQL = "SELECT * FROM task_rows WHERE task_name_in_eng = 'named_entity_recognition'"

MARKUP_FLAGS_SQL = """
SELECT record_id, shard_file,
       coalesce(contains(output, '{{') AND contains(output, '}}'), false) AS marked
FROM task_rows
"""

INSTRUCTION_SHORTENING_SQL = """
WITH c AS (
  SELECT record_id, shard_file,
         CASE WHEN length(instruction) > 500 THEN split_part(instruction, chr(10), 1) ELSE instruction END AS core
  FROM task_rows)
SELECT record_id, shard_file, core, coalesce(substring(core, 1, 300), '') AS stored_instruction FROM c
"""

PLACEHOLDER_RESPONSES_SQL = f"""
SELECT record_id, shard_file,
       CASE WHEN coalesce(contains(output, '{{{{') AND contains(output, '}}}}'), false) THEN output
            ELSE '未找到实体标注。原始文本：' || substring(input, 1, 100) || '...' END AS response,
       NOT coalesce(contains(output, '{{{{') AND contains(output, '}}}}'), false) AS is_placeholder
FROM ({NER_ROWS_SQL}) WHERE input IS NOT NULL
"""

REJECTED_RECORDS_SQL = f"""
SELECT record_id, shard_file, source_split, 'null input with unmarked output' AS reason
FROM ({NER_ROWS_SQL})
WHERE input IS NULL AND NOT coalesce(contains(output, '{{{{') AND contains(output, '}}}}'), false)
"""

ANNOTATION_PROMPTS_SQL = f"""
SELECT record_id, shard_file,
       '请识别并标注以下中文文本中的命名实体（包括人名、地名、时间、组织名、公司名、产品名等）。' || chr(10) || chr(10)
       || '文本：' || chr(10) || coalesce(input, 'None') || chr(10) || chr(10) || '请按照以下格式标注：' || chr(10)
       || '{{实体类型: 实体文本}}' || chr(10) || chr(10) || '请直接输出标注结果：' AS prompt
FROM ({NER_ROWS_SQL})
"""

SPLIT_SIZES_SQL = f"""
WITH r AS (
  SELECT source_split FROM ({NER_ROWS_SQL})
  WHERE input IS NOT NULL OR coalesce(contains(output, '{{{{') AND contains(output, '}}}}'), false))
SELECT count(*) FILTER (WHERE source_split = 'train')::BIGINT AS train_rows,
       count(*) FILTER (WHERE source_split = 'valid')::BIGINT AS validation_rows,
       CASE WHEN count(*) FILTER (WHERE source_split = 'train') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE source_split = 'valid')::DOUBLE
                 / count(*) FILTER (WHERE source_split = 'train') END AS ratio,
       count(*) FILTER (WHERE source_split = 'train') < 10000 AS train_small
FROM r
"""

INSTRUCTION_RECORDS_SQL = f"""
WITH n AS (
  SELECT *, coalesce(contains(output, '{{{{') AND contains(output, '}}}}'), false) AS marked,
         CASE WHEN length(instruction) > 500 THEN split_part(instruction, chr(10), 1) ELSE instruction END AS core
  FROM ({NER_ROWS_SQL})),
r AS (
  SELECT *, CASE WHEN marked THEN output ELSE '未找到实体标注。原始文本：' || substring(input, 1, 100) || '...' END AS response
  FROM n WHERE input IS NOT NULL OR marked)
SELECT CASE source_split WHEN 'train' THEN 'train' WHEN 'valid' THEN 'validation' ELSE source_split END AS split,
       record_id, shard_file, coalesce(substring(core, 1, 300), '') AS instruction, input, response AS output,
       '### 指令：' || coalesce(core, 'None') || chr(10) || chr(10) || '### 输入：' || coalesce(input, 'None')
       || chr(10) || chr(10) || '### 输出：' || response AS text
FROM r
"""

_CHAT_PROMPT_SQL = ("'<|im_start|>system' || chr(10) || '你是一个专业的中文命名实体识别助手。<|im_end|>' || chr(10) "
                    "|| '<|im_start|>user' || chr(10) || '请识别以下文本中的实体：' || chr(10) || chr(10) "
                    "|| coalesce(input, 'None') || chr(10) || chr(10) || '格式：{实体类型: 实体}<|im_end|>' || chr(10) "
                    "|| '<|im_start|>assistant' || chr(10)")

CHAT_INFERENCE_PROMPTS_SQL = f"""
SELECT split, record_id, shard_file, {_CHAT_PROMPT_SQL} AS prompt FROM ({INSTRUCTION_RECORDS_SQL})
"""

CHAT_TRAINING_TEXTS_SQL = f"""
SELECT split, record_id, shard_file, {_CHAT_PROMPT_SQL} || output || '<|im_end|>' AS chat_text
FROM ({INSTRUCTION_RECORDS_SQL})
"""
