from collections import Counter, defaultdict

from entiloom.operators import corpus as corpus_ops
from entiloom.plans import corpus
from tests import brute
from tests.compare import assert_same_rows, spark_rows

DEFAULT = "You are a helpful assistant."


def _conversations(data_dir):
    convs = defaultdict(dict)
    for r in brute.table(data_dir, "dialog_turns"):
        convs[r["conv_id"]][r["turn"]] = r
    return {c: [t[k] for k in sorted(t)] for c, t in convs.items()}


def _tools(data_dir):
    tools = defaultdict(list)
    for r in sorted(brute.table(data_dir, "dialog_tools"), key=lambda r: r["tool_pos"]):
        tools[r["conv_id"]].append(r["tool_json"])
    return tools


def _render(turns, tools, with_tools):
    lead = turns and turns[0]["role"] == "system"
    system = (turns[0]["content"] or "") if lead else DEFAULT
    body = turns[1:] if lead else turns
    if with_tools and tools:
        out = "<|im_start|>system\n" + system + "\n<tools>" + "".join("\n" + t for t in tools) + "\n</tools><|im_end|>\n"
    else:
        out = "<|im_start|>system\n" + system + "<|im_end|>\n"
    for i, t in enumerate(body):
        role, content, calls = t["role"], t["content"], t["tool_calls"] or []
        if with_tools and role == "assistant" and calls:
            out += "<|im_start|>assistant" + ("\n" + content if content else "")
            for c in calls:
                out += '\n<tool_call>\n{"name": "' + (c["name"] or "") + '", "arguments": ' + (c["arguments"] or "") + "}\n</tool_call>"
            out += "<|im_end|>\n"
        elif with_tools and role == "tool":
            if i == 0 or body[i - 1]["role"] != "tool":
                out += "<|im_start|>user"
            out += "\n<tool_response>\n" + (content or "") + "\n</tool_response>"
            if i == len(body) - 1 or body[i + 1]["role"] != "tool":
                out += "<|im_end|>\n"
        elif role in ("user", "assistant", "system"):
            out += "<|im_start|>" + role + "\n" + (content or "") + "<|im_end|>\n"
    return out


def test_corpus_positions(spark, data_dir):
    rows = brute.table(data_dir, "task_rows")
    arrival = {}
    for r in rows:
        arrival[r["shard_file"]] = min(arrival.get(r["shard_file"], r["arrived_at"]), r["arrived_at"])
    ner = sorted((r for r in rows if r["task_name_in_eng"] == brute.NER),
                 key=lambda r: (arrival[r["shard_file"]], r["shard_file"], r["record_id"]))
    expected = [(i, r["record_id"], r["shard_file"]) for i, r in enumerate(ner)]
    assert_same_rows(spark_rows(corpus.corpus_positions(spark, data_dir)), expected)


def test_positions_do_not_depend_on_partitioning(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/task_rows.parquet")
    a = spark_rows(corpus_ops.corpus_positions(rows).select("position", "record_id", "shard_file"))
    b = spark_rows(corpus_ops.corpus_positions(rows.repartition(13)).select("position", "record_id", "shard_file"))
    assert sorted(a) == sorted(b)


def test_validation_extract(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/task_rows.parquet")
    out = corpus.extract_validation(spark, rows, str(tmp_path / "valid"))
    expected = [(r["record_id"], r["shard_file"], r["input"]) for r in brute.ner_rows(data_dir)
                if r["source_split"] == "valid"]
    assert_same_rows(spark_rows(out.rows, ["record_id", "shard_file", "input"]), expected)
    from entiloom.sources.tables import read_csv
    from pyspark.sql.types import StringType, StructField, StructType
    csv = read_csv(spark, out.csv_path, StructType([StructField(c, StringType()) for c in ("instruction", "input", "output")]))
    want = [(r["instruction"], r["input"], r["output"]) for r in brute.ner_rows(data_dir) if r["source_split"] == "valid"]
    assert_same_rows(spark_rows(csv), want)
    js = spark.read.schema(out.rows.schema).json(out.jsonl_path)
    assert_same_rows(spark_rows(js, ["record_id", "shard_file", "input"]), expected)
    valid = [r for r in brute.table(data_dir, "task_rows") if r["source_split"] == "valid"]
    ner = [r for r in valid if r["task_name_in_eng"] == brute.NER]
    rows, kept = (Counter(r["shard_file"] for r in part) for part in (valid, ner))
    report = [("files", f, kept[f], n) for f, n in rows.items()] + [("rows", "all", len(ner), len(ner))]
    report += [("fields", f, sum(r[f] is not None for r in ner), len(ner)) for f in ("instruction", "input", "output")]
    report += [("markup", "braces", sum(brute.marked(r["output"]) for r in ner), len(ner))]
    report += [("domain", d, n, len(ner)) for d, n in Counter(d for r in ner for d in brute.domain_labels(r["domain"])).items()]
    assert_same_rows(spark_rows(out.report), [(*r, 100.0 * r[2] / r[3]) for r in report])
