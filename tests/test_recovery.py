"""Late files, interrupted writes, missing inputs and large groups lose nothing."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from entiloom.operators.corpus import merge_shard
from entiloom.operators.scoring import _matching_sizes_fn
from entiloom.operators.sketches import approx_distinct_per_group
from entiloom.plans import records, scoring
from entiloom.sources.tables import read_table
from entiloom.streaming import shards


def test_late_file_is_ingested_once(spark, data_root, tmp_path):
    rows = read_table(spark, str(data_root / "sf0.001"), "task_rows")
    landing, sink, state = (str(tmp_path / d) for d in ("in", "out", "state"))
    for k in range(2):
        rows.where(F.pmod("record_id", F.lit(2)) == k).coalesce(1).write.parquet(f"{landing}/{k}")
        if k:
            for name in os.listdir(f"{landing}/{k}"):
                os.utime(f"{landing}/{k}/{name}", (1e9, 1e9))
        for _ in range(2):
            shards.ingest(spark, landing, sink, state, rows.schema)
    assert spark.read.parquet(sink).count() == rows.where("task_name_in_eng = 'named_entity_recognition'").count()


def test_merge_keeps_columns_and_survives_a_missing_shard(spark, data_root, tmp_path):
    rows = read_table(spark, str(data_root / "sf0.001"), "task_rows").where("task_name_in_eng = 'named_entity_recognition'")
    corpus = str(tmp_path / "corpus")
    rows.withColumn("note", F.lit("mine")).write.parquet(corpus)
    missing = merge_shard(spark, corpus, str(tmp_path / "none"), str(tmp_path / "out"), rows.schema)
    assert not missing.written and missing.corpus.count() == rows.count() and not (tmp_path / "out").exists()
    rows.write.parquet(str(tmp_path / "shard"))
    merged = merge_shard(spark, corpus, str(tmp_path / "shard"), str(tmp_path / "out"), rows.schema).corpus
    assert merged.where("note = 'mine'").count() == rows.count() == merged.where("note IS NULL").count()


def test_instruction_dataset_without_records(spark, data_root, tmp_path):
    rows = read_table(spark, str(data_root / "sf0.001"), "task_rows").where("false")
    assert records.build_instruction_dataset(spark, rows, str(tmp_path / "out")).records.count() == 0


def test_small_groups_are_counted_exactly(spark):
    table = spark.range(24_000).select((F.col("id") % 2000).alias("g"), F.col("id").cast("string").alias("v"))
    assert approx_distinct_per_group(table, "g", "v").where("abs(distinct_texts - 12) > 0.6").count() == 0


@pytest.mark.parametrize("n", [3, 3000])
def test_matching_along_a_long_path(n):
    """Each new vertex moves all earlier ones on by one place."""
    import pandas as pd

    adjacency = [[k, k + 1] for k in range(n)][::-1] + [[n]]
    out = next(_matching_sizes_fn()(iter([pd.DataFrame({"_adjacency": [adjacency, [[0], [0, 1], [1]], None]})])))
    assert out["max_partial"].tolist() == [n + 1, 2, 0]


def test_answer_lengths(spark, data_dir):
    markers = [r.token for r in read_table(spark, data_dir, "marker_tokens").collect()]
    token = re.compile("|".join([*map(re.escape, sorted(markers, key=len, reverse=True)), "[A-Za-z0-9]+", "[^ \t\r\n]"]))
    text = {r.answer_id: r.answer for r in scoring.answer_extraction(spark, data_dir).collect()}
    lengths = {}
    for r in read_table(spark, data_dir, "model_answers").where("transcript IS NOT NULL").collect():
        lengths.setdefault((r.run_name, r.max_new_tokens), []).append(len(token.findall(text[r.answer_id])))
    got = {(r.run_name, r.max_new_tokens): tuple(r)[2:] for r in scoring.answer_length_by_run(spark, data_dir).collect()}
    for key, n in lengths.items():
        n.sort()
        least = [n[math.ceil(p * len(n) / 100) - 1] for p in (50, 90, 99)]
        at = sum(v >= key[1] for v in n)
        assert got[key] == (len(n), *least, n[-1], at, at / len(n))
    assert len(got) == len(lengths)
