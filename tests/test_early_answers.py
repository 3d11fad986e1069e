"""Answers that wait for their gold row, in many micro-batches and without a call for each record."""

from datetime import datetime, timedelta

import pytest

from entiloom.streaming import waiting

START = datetime(2026, 1, 1)
ANSWERS = "answer_id long, record_id long, run_name string, generated_at timestamp, transcript string"
ROWS = "record_id long, arrived_at timestamp, shard_file string, task_name_in_eng string, output string"


def at(days: float) -> datetime:
    return START + timedelta(days=days)


@pytest.fixture
def plans(monkeypatch):
    """Physical plans of the streams that the test runs."""
    seen = []

    def run(writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        seen.append(query._jsq.explainInternal(False))

    monkeypatch.setattr(waiting, "run_available", run)
    return seen


@pytest.mark.parametrize("answers_first", [True, False])
def test_answers_wait_for_their_earliest_delivery(spark, tmp_path, plans, answers_first):
    # Model answers made up for the test.
    said = "assistant {{city:Rome}} {{city:Rome}} {{name:Ann}}"
    answers = [(1, 1, "a", at(1), said), (2, 1, "a", at(3), said), (3, 2, "a", at(1), said), (4, 3, "b", at(1), None), (5, 4, "b", at(2), said)]
    ner = "named_entity_recognition"
    rows = [(1, at(2), "y", ner, "{{city:Rome}} {{name:Bob}}"), (1, at(2), "x", ner, "{{city:Rome}} {{city:Rome}} {{city:Rome}}"),
            (1, at(9), "a", ner, "{{name:Ann}}"), (2, at(31.5), "x", ner, said), (3, at(31), "x", ner, said), (4, at(1), "x", "other", said),
            (4, at(2), "x", ner, said)]
    folders = {k: str(tmp_path / k) for k in ("answers", "rows", "out", "checkpoint")}
    markers = spark.createDataFrame([("<|end|>", True)], "token string, special boolean")
    steps = [("answers", answers, ANSWERS), ("rows", rows, ROWS)]
    schemas = [spark.createDataFrame([], s).schema for _, _, s in steps]
    for name, _, schema in steps:
        spark.createDataFrame([], schema).write.parquet(f"{folders[name]}/0")
    for name, table, schema in steps if answers_first else steps[::-1]:
        spark.createDataFrame(table, schema).coalesce(1).write.parquet(f"{folders[name]}/1")
        for _ in range(2):  # a run without anything new adds nothing
            waiting.score_early_answers(spark, folders["answers"], folders["rows"], markers, folders["out"], folders["checkpoint"], *schemas)
    got = sorted(tuple(r) for r in waiting.read_early_answers(spark, folders["out"]).collect())
    assert got == [(1, 1, "a", at(2), 3, 2), (3, 2, "a", None, None, None), (4, 3, "b", at(31), 3, 0)]
    assert not any(word in plan for plan in plans for word in ("Pandas", "Python"))
