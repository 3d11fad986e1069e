"""Jobs agree with their expected-result SQL run by DuckDB over the same tables."""

from pathlib import Path

import duckdb
import pytest

from entiloom.plans import corpus, entities, profile, records, runs
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (records.markup_flags, records.MARKUP_FLAGS_SQL),
    (records.instruction_shortening, records.INSTRUCTION_SHORTENING_SQL),
    (records.placeholder_responses, records.PLACEHOLDER_RESPONSES_SQL),
    (records.rejected_records, records.REJECTED_RECORDS_SQL),
    (records.annotation_prompts, records.ANNOTATION_PROMPTS_SQL),
    (records.split_sizes, records.SPLIT_SIZES_SQL),
    (profile.task_distribution, profile.TASK_DISTRIBUTION_SQL),
    (profile.source_distribution, profile.SOURCE_DISTRIBUTION_SQL),
    (profile.field_completeness, profile.FIELD_COMPLETENESS_SQL),
    (profile.markup_conformance, profile.MARKUP_CONFORMANCE_SQL),
    (profile.merge_audit, profile.MERGE_AUDIT_SQL),
    (entities.entity_type_mentions, entities.ENTITY_TYPE_MENTIONS_SQL),
    (entities.entity_type_totals, entities.ENTITY_TYPE_TOTALS_SQL),
    (entities.gold_mentions, entities.GOLD_MENTIONS_SQL),
    (entities.entity_vocabulary, entities.ENTITY_VOCABULARY_SQL),
    (entities.untyped_mentions, entities.UNTYPED_MENTIONS_SQL),
    (entities.gold_markup_errors, entities.GOLD_MARKUP_ERRORS_SQL),
    (profile.domain_distribution, profile.DOMAIN_DISTRIBUTION_SQL),
    (profile.quality_report, profile.QUALITY_REPORT_SQL),
    (profile.domain_split_overlap, profile.DOMAIN_SPLIT_OVERLAP_SQL),
    (records.instruction_records, records.INSTRUCTION_RECORDS_SQL),
    (records.chat_training_texts, records.CHAT_TRAINING_TEXTS_SQL),
    (records.chat_inference_prompts, records.CHAT_INFERENCE_PROMPTS_SQL),
    (corpus.corpus_positions, corpus.CORPUS_POSITIONS_SQL),
    (entities.entity_offsets, entities.ENTITY_OFFSETS_SQL),
    (entities.top_entity_types, entities.TOP_ENTITY_TYPES_SQL),
    (runs.resolved_loss_log, runs.RESOLVED_LOSS_LOG_SQL),
    (runs.eval_checkpoints, runs.EVAL_CHECKPOINTS_SQL),
    (runs.training_run_report, runs.TRAINING_RUN_REPORT_SQL),
    (runs.eval_loss_rises, runs.EVAL_LOSS_RISES_SQL),
    (runs.loss_monitor, runs.LOSS_MONITOR_SQL),
    (lambda spark, d: profile.source_distribution(spark, d).select("other", "rows"), profile.SOURCE_COUNTS_SQL),
]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for f in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "__name__", "job") + str(i) for i, c in enumerate(CASES)])
def test_job_matches_expected_sql(spark, data_dir, job, sql):
    df = job(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert cols == df.columns
    assert_same_rows(spark_rows(df), expected)
