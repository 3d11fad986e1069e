"""Small hand-built inputs for the rules' corner cases."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from entiloom.functions import markup, text
from entiloom.operators import answers, corpus, dialogs, entities, ordering, records, runs, scoring, tokens

TASK_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("shard_file", T.StringType()),
    T.StructField("source_split", T.StringType()), T.StructField("task_name_in_eng", T.StringType()),
    T.StructField("instruction", T.StringType()), T.StructField("input", T.StringType()),
    T.StructField("output", T.StringType()),
])


def one(spark, value, col=T.StringType()):
    return spark.createDataFrame([(value,)], T.StructType([T.StructField("s", col)]))


def test_markup_flag_edges(spark):
    got = [spark.createDataFrame([(v,)], "s string").select(text.has_markup("s")).first()[0]
           for v in ["}} {{", "{time: 1}", None, "{{x}", "{ {a:b} }"]]
    assert got == [True, False, False, False, False]


def test_loose_labels(spark):
    df = spark.createDataFrame([("{{{a:1}}",), ("{{x}} y{{t:1}}",), ("{{人名：李}}",), ("{{a\nb:1}}",)], "s string")
    got = [r[0] for r in df.select(markup.loose_labels("s")).collect()]
    assert got == [["{a"], ["x}} y{{t"], [], ["a\nb"]]


def test_strict_mentions(spark):
    df = spark.createDataFrame([("{{time:10:30}}",), ("{{ time : 2023年 }}",), ("{{人名：李}}",),
                                ("{{t: }}{{:x}}{{a:b}}",), ("{{{a:1}}",)], "s string")
    got = [[(m.type, m.text) for m in r[0]] for r in df.select(markup.clean_mentions("s")).collect()]
    assert got == [[("time", "10:30")], [("time", "2023年")], [], [("a", "b")], [("a", "1")]]
    health = one(spark, "{{t: }}{{:x}}{{a:b}} {{open").select(markup.markup_health("s")).first()[0]
    # "{{:x}}" has no type character, so it is not a strict match at all.
    assert (health.loose, health.parsed, health.dropped) == (4, 2, 1)


def test_shortening_edges(spark):
    multi = ("x" * 100 + "\n") * 4 + "y" * 96
    assert len(multi) == 500
    rows = [(multi,), ("\n" + "z" * 500,), ("a" * 600,), ("𠮷" * 501,), (None,), ("r\r\n" + "q" * 600,)]
    df = records.shorten_instruction(spark.createDataFrame(rows, "instruction string"))
    got = [(r.core, r.stored_instruction) for r in df.collect()]
    assert got[0] == (multi, multi[:300])
    assert got[1] == ("", "")
    assert got[2] == ("a" * 600, "a" * 300)
    assert got[3] == ("𠮷" * 501, "𠮷" * 300)
    assert got[4] == (None, "")
    assert got[5] == ("r\r", "r\r")


def test_placeholder_and_null_input_rules(spark):
    rows = [(1, "f", "train", "named_entity_recognition", "i", "abc", "plain"),
            (2, "f", "train", "named_entity_recognition", "i", None, "plain"),
            (3, "f", "valid", "named_entity_recognition", None, None, "{{a:b}}")]
    df = spark.createDataFrame(rows, TASK_SCHEMA)
    recs = {r.record_id: r for r in records.format_instructions(df).collect()}
    assert recs[1].output == "未找到实体标注。原始文本：abc..."
    assert 2 not in recs
    assert recs[3].split == "validation" and recs[3].text == "### 指令：None\n\n### 输入：None\n\n### 输出：{{a:b}}"
    assert [r.record_id for r in records.rejected_rows(df).collect()] == [2]


def test_task_filter_is_exact(spark):
    names = ["named_entity_recognition", "Named_Entity_Recognition", "named_entity_recognition ", None]
    df = spark.createDataFrame([(i, "f", "train", n, None, None, None) for i, n in enumerate(names)], TASK_SCHEMA)
    assert [r.record_id for r in records.filter_task(df).collect()] == [0]


def test_answer_extraction_and_strip(spark):
    # Transcripts below are made up for the test.
    markers = spark.createDataFrame([("<|im_end|>", 1, True), ("<tool_call>", 2, False)],
                                    "token string, token_id long, special boolean")
    df = spark.createDataFrame([("x assistant y assistant z<|im_end|>",), ("no marker 　",),
                                ("<tool_call>assistant<|im_end|>",), (None,)], "transcript string")
    got = [r.answer for r in answers.extract_answers(df, markers).collect()]
    assert got == ["z", "no marker", "", None]
    stripped = [r.stripped for r in answers.strip_special_tokens(df, markers).collect()]
    assert stripped[2] == "<tool_call>assistant"


def test_code_point_offsets(spark):
    df = spark.createDataFrame([(1, "f", 0, "t", "中", "𠮷😀中")], "record_id long, shard_file string, pos int, type string, text string, input string")
    r = entities.locate_entities(df).first()
    assert (r.start, r.end) == (2, 3)


def test_matching_repeats_and_partials(spark):
    # Made-up gold and predicted mentions.
    schema = "run_name string, record_id long, answer_id long, input string, gold array<struct<pos:int,type:string,text:string>>, pred array<struct<pos:int,type:string,text:string>>"
    rows = [("r", 1, 11, "x", [(0, "p", "张三"), (1, "p", "张三")], [(0, "p", "张三")]),
            ("r", 2, 12, "x", [], []),
            ("r", 3, 13, "x", [(0, "c", "北京公司"), (1, "c", "北京")], [(0, "c", "北京"), (1, "c", "公司")])]
    matched = scoring.match_mentions(spark.createDataFrame(rows, schema))
    s = {r.record_id: r for r in scoring.sample_scores(matched).collect()}
    assert (s[1].exact_matches, s[1].false_negatives, s[1].precision_strict) == (1, 1, 1.0)
    assert (s[2].true_entities, s[2].precision_strict, s[2].recall_strict) == (0, 0.0, 0.0)
    assert (s[3].exact_matches, s[3].partial_matches, s[3].false_positives) == (1, 1, 0)
    mp = {r.record_id: r.max_partial for r in scoring.max_partial(matched).collect()}
    assert mp[3] == 1


def test_tool_runs_open_and_close_once(spark):
    # A made-up conversation with a tool call and two tool replies.
    turns = spark.createDataFrame([
        (1, 0, "user", "q", None), (1, 1, "assistant", "", [("f", '{"a": 1}')]),
        (1, 2, "tool", "r1", None), (1, 3, "tool", "r2", None), (1, 4, "assistant", "done", None),
        (1, 4, "assistant", "done", None), (1, 5, "User", "ignored", None),
    ], "conv_id long, turn int, role string, content string, tool_calls array<struct<name:string,arguments:string>>")
    tools = spark.createDataFrame([(1, 0, '{"name": "f"}')], "conv_id long, tool_pos int, tool_json string")
    r = dialogs.render_tool_conversations(turns, tools).first()
    assert r.n_turns == 6 and r.n_tools == 1
    assert r.text == (
        '<|im_start|>system\nYou are a helpful assistant.\n<tools>\n{"name": "f"}\n</tools><|im_end|>\n'
        "<|im_start|>user\nq<|im_end|>\n"
        '<|im_start|>assistant\n<tool_call>\n{"name": "f", "arguments": {"a": 1}}\n</tool_call><|im_end|>\n'
        "<|im_start|>user\n<tool_response>\nr1\n</tool_response>\n<tool_response>\nr2\n</tool_response><|im_end|>\n"
        "<|im_start|>assistant\ndone<|im_end|>\n")
    assert dialogs.render_conversations(turns).count() == 0


def test_packing_spans_blocks_without_losing_tokens(spark):
    df = spark.createDataFrame([(i, "f", [f"t{i}_{k}" for k in range(n)]) for i, n in [(1, 7), (2, 2), (3, 5)]],
                               "record_id long, shard_file string, tokens array<string>")
    blocks = tokens.pack_blocks(df, ["record_id", "shard_file"], length=4, drop_last=False).orderBy("block_id").collect()
    flat = [t for b in blocks for t in b.tokens]
    assert flat == [f"t1_{k}" for k in range(7)] + ["<|im_end|>"] + ["t2_0", "t2_1", "<|im_end|>"] + \
        [f"t3_{k}" for k in range(5)] + ["<|im_end|>"]
    full = tokens.pack_blocks(df, ["record_id", "shard_file"], length=4).collect()
    assert len(full) == len(flat) // 4


def test_positions_with_repeated_rows(spark):
    df = spark.createDataFrame([(k % 5, "f") for k in range(40)], "record_id long, shard_file string")
    got = ordering.with_positions(df.repartition(7), ["record_id", "shard_file"], partitions=3).collect()
    assert sorted(r.position for r in got) == list(range(40))
    assert all(r.record_id == r.position // 8 for r in got)


def test_merge_keeps_duplicates_and_aligns_columns(spark, tmp_path):
    existing = spark.createDataFrame([(1, "a", "named_entity_recognition", "x")],
                                     "record_id long, shard_file string, task_name_in_eng string, other string")
    shard = spark.createDataFrame([(1, "b", "named_entity_recognition", 5), (1, "b", "named_entity_recognition", 5),
                                   (2, "b", "other_task", 6)],
                                  "record_id long, shard_file string, task_name_in_eng string, extra int")
    existing.write.parquet(str(tmp_path / "corpus"))
    shard.write.parquet(str(tmp_path / "shard"))
    res = corpus.merge_shard(spark, str(tmp_path / "corpus"), str(tmp_path / "shard"), str(tmp_path / "out"),
                             existing.schema)
    rows = sorted(res.corpus.collect(), key=lambda r: r.position)
    assert [(r.position, r.shard_file, r.other, r.extra) for r in rows] == [
        (0, "a", "x", None), (1, "b", None, 5), (2, "b", None, 5)]
    spark.createDataFrame([(3,)], "record_id long").write.parquet(str(tmp_path / "bare"))
    res2 = corpus.merge_shard(spark, str(tmp_path / "missing"), str(tmp_path / "bare"), str(tmp_path / "out2"),
                              existing.schema)
    assert not res2.written and res2.corpus.count() == 0 and not (tmp_path / "out2").exists()


def test_epoch_label_rounds_exact_binary_value(spark):
    df = spark.createDataFrame([(0.25,), (0.75,), (0.35,), (4.94,), (1.05,)], "epoch double")
    got = [r[0] for r in df.select(runs.epoch_label("epoch")).collect()]
    assert got == ["Epoch 0.2", "Epoch 0.8", "Epoch 0.3", "Epoch 4.9", "Epoch 1.1"]


def test_loss_summary_on_published_curve(spark):
    # A loss curve of one run: 21 training points every 20 steps, four evaluations.
    losses = [0.9188, 0.7215, 0.5851, 0.4879, 0.4402, 0.3941, 0.3617, 0.3384, 0.3147, 0.2953, 0.2788,
              0.2593, 0.2419, 0.2291, 0.2156, 0.2046, 0.1942, 0.1867, 0.1796, 0.1751, 0.1713]
    rows = [(1, 20 * (i + 1), round(20 * (i + 1) / 85, 2), v, None, 1e-4, 1.0, datetime(2026, 1, 1, 0, i))
            for i, v in enumerate(losses)]
    evals = [(1, s, round(s / 85, 2), None, v, None, None, datetime(2026, 1, 2, 0, k))
             for k, (s, v) in enumerate([(100, 1.0873), (200, 1.1693), (300, 1.2619), (400, 1.3314)])]
    log = spark.createDataFrame(rows + evals, "run_id long, step long, epoch double, train_loss double, eval_loss double, learning_rate double, grad_norm double, logged_at timestamp")
    r = runs.run_report(runs.resolve_log(log)).first()
    assert (r.min_loss, r.min_step, r.min_epoch) == (0.1713, 420, 4.94)
    assert abs(r.reduction_pct - 81.356) < 1e-3
    assert (r.n_evals, r.best_step, r.best_eval_loss) == (4, 200, 1.1693)
    r100 = runs.run_report(runs.resolve_log(log), save_steps=100).first()
    assert (r100.best_step, r100.best_eval_loss) == (100, 1.0873)
    zero = spark.createDataFrame([(2, 20, 0.1, 0.0, None, 1e-4, 1.0, datetime(2026, 1, 1)),
                                  (2, 40, 0.2, 0.5, None, 1e-4, 1.0, datetime(2026, 1, 1, 1))], log.schema)
    assert runs.run_report(runs.resolve_log(zero)).first().reduction_pct is None


def test_tokenizer_rules(spark):
    df = one(spark, "ab12 中\t<|im_end|>x<tool_call>𠮷\r\n")
    got = df.select(tokens.tokenize("s", ["<tool_call>", "<|im_end|>"])).first()[0]
    assert got == ["ab12", "中", "<|im_end|>", "x", "<tool_call>", "𠮷"]


def test_file_inventory_reads_paths_and_sizes(spark, tmp_path):
    from entiloom.sources.tables import file_inventory
    a = spark.createDataFrame([(1, "named_entity_recognition"), (2, "other")], "record_id long, task_name_in_eng string")
    b = spark.createDataFrame([(3,)], "record_id long")
    a.coalesce(1).write.parquet(str(tmp_path / "a"))
    b.coalesce(1).write.parquet(str(tmp_path / "b"))
    got = {r.file_path.split("/")[-2]: r for r in file_inventory(
        spark, [str(tmp_path / "a"), str(tmp_path / "b")], "named_entity_recognition").collect()}
    assert (got["a"].rows, got["a"].task_rows, got["a"].has_task) == (2, 1, True)
    assert (got["b"].rows, got["b"].task_rows, got["b"].has_task) == (1, 0, False)
    assert got["a"].file_size > 0


def test_supplied_tokenizer_runs_per_task(spark):
    df = spark.createDataFrame([("a b",), (None,)], "s string")
    got = [r[0] for r in df.select(tokens.tokenize_with("s", lambda: str.split)).collect()]
    assert got == [["a", "b"], None]


def test_loss_operators_split_the_report(spark):
    log = spark.createDataFrame(
        [(1, 20, 0.1, 2.0, None, 1e-4, 1.0, datetime(2026, 1, 1)),
         (1, 40, 0.2, 1.0, None, 1e-4, 1.0, datetime(2026, 1, 1, 1)),
         (1, 200, 1.0, float("nan"), 0.5, 1e-4, 1.0, datetime(2026, 1, 1, 2))],
        "run_id long, step long, epoch double, train_loss double, eval_loss double, learning_rate double, grad_norm double, logged_at timestamp")
    resolved = runs.resolve_log(log)
    assert runs.min_train_loss(resolved).first()[1:3] == (1.0, 40)
    s = runs.loss_summary(resolved).first()
    assert (s.first_loss, s.last_loss, s.reduction_pct) == (2.0, 1.0, 50.0)
    assert runs.best_checkpoint(resolved).first()[1:] == (200, 0.5)


def test_exports_keep_nulls_spaces_and_line_feeds(spark, tmp_path):
    from entiloom.sources import tables
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("instruction", "input", "output")])
    rows = [("  lead", "two\nlines", None), ("", "中文 \"quoted\", comma", "trail  "), (None, "\r\nx", "")]
    df = spark.createDataFrame(rows, schema)
    tables.export_csv(df, str(tmp_path / "csv"))
    back = tables.read_csv(spark, str(tmp_path / "csv"), schema).collect()
    assert sorted(map(repr, (tuple(r) for r in back))) == sorted(map(repr, rows))
    tables.export_jsonl(df, str(tmp_path / "jsonl"), single_file=True)
    raw = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "jsonl").glob("*.json"))
    assert '"output":null' in raw and "中文" in raw
    back = tables.read_jsonl(spark, str(tmp_path / "jsonl"), schema).collect()
    assert sorted(map(repr, (tuple(r) for r in back))) == sorted(map(repr, rows))


def test_missing_split_dataset_is_an_error(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException
    from entiloom.sources import tables
    with pytest.raises(AnalysisException):
        tables.read_split(spark, str(tmp_path / "absent"), "train", T.StructType()).collect()


def test_positions_and_offsets_over_many_buckets(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        k = rnd.randrange(400)
        rows.append((datetime(2026, 1, 1 + k % 28), f"f{k % 7}", k, k % 11))
    rows += rows[:300]  # identical copies
    df = spark.createDataFrame(rows, "t timestamp, f string, r long, w long").repartition(9)
    got = ordering.with_positions_and_offsets(df, ["t", "f", "r"], "w", partitions=50).collect()
    expected = sorted(rows)
    assert sorted(r.position for r in got) == list(range(len(rows)))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [(r.t, r.f, r.r, r.w) for r in by_pos] == expected
    running = 0
    for r in by_pos:
        assert r.offset == running
        running += r.w


def test_large_copy_groups_are_numbered_and_packed_in_chunks(spark):
    from entiloom.operators import ordering as order_ops
    rows = [(1, "a", ["x", "y", "z"])] * 10_000 + [(0, "a", ["p"]), (2, "a", ["q", "r"])]
    df = spark.createDataFrame(rows, "record_id long, shard_file string, tokens array<string>")
    pos = order_ops.with_positions(df, ["record_id", "shard_file"], partitions=4).collect()
    assert sorted(r.position for r in pos) == list(range(len(rows)))
    assert {r.record_id for r in pos if 1 <= r.position <= 10_000} == {1}
    blocks = tokens.pack_blocks(df, ["record_id", "shard_file"], length=1000, drop_last=False).orderBy("block_id").collect()
    flat = [t for b in blocks for t in b.tokens]
    expected = ["p", "<|im_end|>"] + ["x", "y", "z", "<|im_end|>"] * 10_000 + ["q", "r", "<|im_end|>"]
    assert flat == expected
    assert [b.block_id for b in blocks] == list(range(len(blocks)))
