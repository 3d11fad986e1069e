from collections import Counter

from entiloom.plans import records
from tests import brute
from tests.compare import assert_same_rows, spark_rows


def test_ner_task_filter_keeps_exact_task_rows(spark, data_dir):
    out = records.ner_task_filter(spark, data_dir)
    expected = [(r["record_id"], r["shard_file"], r["task_name_in_eng"]) for r in brute.ner_rows(data_dir)]
    assert_same_rows(spark_rows(out, ["record_id", "shard_file", "task_name_in_eng"]), expected)
    assert out.columns == spark.read.parquet(f"{data_dir}/task_rows.parquet").columns


def test_markup_flags(spark, data_dir):
    expected = [(r["record_id"], r["shard_file"], brute.marked(r["output"]))
                for r in brute.table(data_dir, "task_rows")]
    assert_same_rows(spark_rows(records.markup_flags(spark, data_dir)), expected)


def test_instruction_shortening(spark, data_dir):
    expected = []
    for r in brute.table(data_dir, "task_rows"):
        core = brute.core_of(r["instruction"])
        expected.append((r["record_id"], r["shard_file"], core, core[:300] if core is not None else ""))
    assert_same_rows(spark_rows(records.instruction_shortening(spark, data_dir)), expected)


def test_placeholder_responses(spark, data_dir):
    expected = [(r["record_id"], r["shard_file"], brute.response_of(r), not brute.marked(r["output"]))
                for r in brute.ner_rows(data_dir) if r["input"] is not None]
    assert_same_rows(spark_rows(records.placeholder_responses(spark, data_dir)), expected)


def test_rejected_plus_records_are_the_ner_rows(spark, data_dir):
    rejected = spark_rows(records.rejected_records(spark, data_dir))
    expected = [(r["record_id"], r["shard_file"], r["source_split"], "null input with unmarked output")
                for r in brute.ner_rows(data_dir) if r["input"] is None and not brute.marked(r["output"])]
    assert_same_rows(rejected, expected)
    kept = records.instruction_records(spark, data_dir).count()
    assert kept + len(rejected) == len(brute.ner_rows(data_dir))


def test_instruction_records(spark, data_dir):
    cols = ["split", "record_id", "shard_file", "instruction", "input", "output", "text"]
    expected = [tuple(r[c] for c in cols) for r in brute.instruction_records(data_dir)]
    assert_same_rows(spark_rows(records.instruction_records(spark, data_dir), cols), expected)


def test_instruction_dataset_build_round_trip(spark, data_dir, tmp_path):
    out = records.build_instruction_dataset(spark, spark.read.parquet(f"{data_dir}/task_rows.parquet"),
                                            str(tmp_path / "ds"))
    cols = ["split", "record_id", "shard_file", "instruction", "input", "output", "text"]
    expected = [tuple(r[c] for c in cols) for r in brute.instruction_records(data_dir)]
    assert_same_rows(spark_rows(out.records, cols), expected)
    assert out.records.columns == cols
    train = [r for r in brute.instruction_records(data_dir) if r["split"] == "train"]
    val = [r for r in brute.instruction_records(data_dir) if r["split"] == "validation"]
    report = out.split_report.first()
    assert (report.train_rows, report.validation_rows) == (len(train), len(val))
    train.sort(key=lambda r: (r["record_id"], r["shard_file"]))
    sample = spark.read.json(out.sample_path)
    fields = ["instruction", "input", "output", "text"]
    assert_same_rows(spark_rows(sample, fields), [tuple(r[c] for c in fields) for r in train[:10]])
    labels = Counter(t for r in train[:1000] for t in brute.LOOSE.findall(r["output"]))
    assert [(r.type, r["count"]) for r in out.top_types.orderBy("rank").collect()] == labels.most_common(20)


def test_chat_texts_and_prompt_prefix_law(spark, data_dir):
    recs = brute.instruction_records(data_dir)
    expected = [(r["split"], r["record_id"], r["shard_file"], brute.chat_prompt(r["input"]) + r["output"] + "<|im_end|>")
                for r in recs]
    texts = records.chat_training_texts(spark, data_dir)
    assert_same_rows(spark_rows(texts), expected)
    prompts = [(r["split"], r["record_id"], r["shard_file"], brute.chat_prompt(r["input"])) for r in recs]
    assert_same_rows(spark_rows(records.chat_inference_prompts(spark, data_dir)), prompts)


def test_annotation_prompts(spark, data_dir):
    head = "请识别并标注以下中文文本中的命名实体（包括人名、地名、时间、组织名、公司名、产品名等）。\n\n文本：\n"
    tail = "\n\n请按照以下格式标注：\n{实体类型: 实体文本}\n\n请直接输出标注结果："
    expected = [(r["record_id"], r["shard_file"], head + (r["input"] if r["input"] is not None else "None") + tail)
                for r in brute.ner_rows(data_dir)]
    assert_same_rows(spark_rows(records.annotation_prompts(spark, data_dir)), expected)


def test_split_sizes(spark, data_dir):
    c = Counter(r["split"] for r in brute.instruction_records(data_dir))
    row = records.split_sizes(spark, data_dir).first()
    assert (row.train_rows, row.validation_rows) == (c["train"], c["validation"])
    assert row.train_small == (c["train"] < 10000)
    assert row.ratio == (c["validation"] / c["train"] if c["train"] else None)


def test_jsonl_sample_export_is_first_ten_train_records(spark, data_dir, tmp_path):
    train = sorted((r for r in brute.instruction_records(data_dir) if r["split"] == "train"),
                   key=lambda r: (r["record_id"], r["shard_file"]))[:10]
    cols = ["instruction", "input", "output", "text"]
    out = records.jsonl_sample_export(spark, data_dir, out_dir=str(tmp_path / "jsonl"))
    assert_same_rows(spark_rows(out, cols), [tuple(r[c] for c in cols) for r in train])
    raw = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "jsonl").glob("*.json"))
    assert "\\u" not in raw
