"""The stages from raw documents to packed sequences, on rows made up for the test."""

import pytest

import corpus_pipeline
from entiloom.llm import mixing, near_duplicates, quality, toxicity
from tests.llm.test_text_operators import DOCS, prose


def test_stages(spark, tmp_path):
    texts = [prose(k, 80 + k % 40) + (" vile" if k % 5 == 0 else "") for k in range(400)]
    texts += [texts[1], texts[1] + " more", "too short", "", None]
    rows = [(k, t, "en", "a", 0, 0) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    # With one source, its target is its own size: everything kept is taken about once.
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {k for k in range(400) if k % 5}
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048


def test_mix_takes_rows_without_an_id(spark):
    rows = [(None if k == 3 else k, prose(k, 50), None, "a", 0, 0) for k in range(8)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = mixing.take_copies(spark, docs, "")
    assert taken.columns == docs.columns and taken.where("doc_id IS NULL").count() == 1 and taken.count() == 8


def test_rows_are_judged_one_by_one(spark, tmp_path):
    """Rows that share an id, or have none, don't share a verdict."""
    texts = [prose(k, 80 + k % 40) + (" vile" if k % 5 == 0 else "") for k in range(400)]
    good = [t for t in texts[300:] if "vile" not in t]
    rows = [(k if k < 300 else (None, 7)[k % 2], t, "en", "a", 0, 0) for k, t in enumerate([*texts, "too short", "too short"])]
    docs = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(300) if k != 7], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = quality.keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(texts)
    clean = toxicity.drop_toxic(spark, kept, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted(r.text for r in clean.where("doc_id IS NULL OR doc_id = 7").collect()) == sorted([*good, texts[7]])


def test_mix_takes_each_row_at_its_own_rate(spark):
    texts = [prose(k, 20 + k % 90) for k in range(300)]
    docs = spark.createDataFrame([((None, 7)[k % 2], t, "en", "abc"[k % 3], 0, 0) for k, t in enumerate(texts)], DOCS)
    taken = sum(len(r.text.split()) for r in mixing.take_copies(spark, docs, "").collect())
    assert taken == pytest.approx(sum(len(t.split()) for t in texts), rel=0.02)


def test_one_row_of_each_group_stays(spark):
    """Also of documents delivered several times under one id, or without any."""
    a, b, c, d = (prose(k, 200) for k in range(4))
    rows = [(5, a), (5, a), (5, a), (None, b), (None, b + " end"), (9, c + " end"), (8, c), (None, c), (None, d)]
    docs = spark.createDataFrame([(k, t, "en", "a", 0, 0) for k, t in rows], DOCS)
    kept = [(r.doc_id, r.text[:200]) for r in near_duplicates.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(5, a[:200]), (None, b[:200]), (8, c[:200]), (None, d[:200])], key=str)
