"""Physical-plan properties: pushdown, pruning and where Python runs."""

import pytest

from entiloom.plans import entities, profile, records, runs, scoring


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_task_filter_reaches_the_scan(spark, data_root):
    p = plan(records.placeholder_responses(spark, str(data_root / "sf0.01")))
    assert "EqualTo(task_name_in_eng,named_entity_recognition)" in p
    assert "ReadSchema: struct<record_id:bigint,shard_file:string,task_name_in_eng:string,input:string,output:string>" in p


def test_profiles_read_only_needed_columns(spark, data_root):
    p = plan(profile.task_distribution(spark, str(data_root / "sf0.01")))
    assert "ReadSchema: struct<source_split:string,task_name_in_eng:string>" in p


@pytest.mark.parametrize("job", [
    records.chat_training_texts, entities.gold_mentions, entities.entity_offsets, scoring.corpus_scores,
    scoring.mention_matching, profile.quality_report, runs.training_run_report,
])
def test_no_python_in_jvm_jobs(spark, data_root, job):
    p = plan(job(spark, str(data_root / "sf0.01")))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p and "MapInPandas" not in p
