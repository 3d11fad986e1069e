"""The language model against plain counts and on texts it hasn't seen."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from entiloom.llm import language_model
from entiloom.llm.language_model import learn, score, score_corpus, text_scores
from entiloom.sources.tables import read_table


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def test_counts_and_base_scores(spark, data_dir):
    docs = {r.doc_id: tokens(r.text) for r in read_table(spark, data_dir, "documents").collect()}
    seen = Counter(t for i, text in docs.items() if not held_out(i) for t in text)
    total = sum(seen.values())
    rows = text_scores(spark, data_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out(r.doc_id), len(text), sum(seen[t] > 0 for t in text), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in text))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_a_model_in_many_portions_gives_the_same_scores(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents").select("doc_id", "text")
    model = learn(docs.unionByName(docs).unionByName(docs))
    assert len(model.portions(1 << 20)) > 1
    assert sorted(score(docs, model, 1 << 20).collect()) == sorted(score(docs, model).collect())


def test_a_corpus_scores_itself_without_a_scan_for_each_part_of_the_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SECTION_BYTES", 1 << 17)
    monkeypatch.setattr(language_model, "ASKED_TOGETHER_BYTES", 1 << 18)
    draw = random.Random(1)
    rows = [(k, " ".join(f"word{int(draw.paretovariate(0.5)) % 5000}" for _ in range(draw.randrange(200)))) for k in range(2000)]
    docs = spark.createDataFrame([*rows, (2000, None), (2001, "")], "doc_id long, text string").withColumn("learned", F.col("doc_id") % 3 > 0)
    model = learn(docs.where("learned"))
    assert model.bits > 2
    own = score_corpus(docs.withColumn("key", F.col("doc_id")), "learned", "key")
    assert own._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2
    assert {r.train_tokens for r in own.select("train_tokens").collect()} == {model.tokens}
    assert sorted(own.drop("train_tokens").collect()) == sorted(score(docs.select("doc_id", "learned", "text"), model).collect())


def test_pairs_count_roughly_as_often_as_they_occur(spark):
    texts = spark.createDataFrame([("a b",)] * 9 + [("a c",)] + [("d b",)] * 3, "text string")
    model = learn(texts)
    common, rare, never = (score(spark.createDataFrame([(t,)], "text string"), model).first().score for t in ("a b", "a c", "d c"))
    assert common > rare > never


def test_odd_rows(spark):
    rows = [(None, None, 1), (None, "", 2), (7, "One word  twice", 3), (7, "one WORD twice", 4), (8, "x" * 3_000_000 + " y", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, section int")
    got = {r.section: r for r in score(docs, learn(docs)).collect()}
    assert [got[k].n_tokens for k in range(1, 6)] == [1, 1, 4, 4, 3]
    assert got[1].score == got[2].score and got[3].score == got[4].score
    assert score(docs.limit(0), learn(docs)).count() == 0
    empty = score(docs, learn(docs.limit(0))).where("n_known > 0 OR isnan(score)")
    assert empty.isEmpty()
