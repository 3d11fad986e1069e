"""Jobs that clean model transcripts and score answers against gold rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from entiloom.operators import answers as answer_ops
from entiloom.operators import agreement, resampling, scoring, spans
from entiloom.operators.entities import parse_entities
from entiloom.operators.tokens import tokenize
from entiloom.plans.records import ner_rows
from entiloom.sources import tables
from entiloom.sources.workspace import fresh_folder

SAMPLE_SCORE_SCHEMA = StructType(
    [StructField("run_name", StringType()), StructField("record_id", LongType()),
     StructField("answer_id", LongType())]
    + [StructField(c, LongType()) for c in ("text_length", "true_entities", "pred_entities", "exact_matches",
                                            "partial_matches", "false_positives", "false_negatives")]
    + [StructField("precision_strict", DoubleType()), StructField("recall_strict", DoubleType())]
)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tables.read_table(spark, data_dir, "model_answers"), ner_rows(spark, data_dir),
            tables.read_table(spark, data_dir, "marker_tokens"))


def special_token_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcripts with control tokens removed and tag tokens kept."""
    ans = tables.read_table(spark, data_dir, "model_answers")
    markers = tables.read_table(spark, data_dir, "marker_tokens")
    return answer_ops.strip_special_tokens(ans, markers).select("answer_id", "stripped")


def answer_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer after the last assistant marker of each transcript."""
    ans = tables.read_table(spark, data_dir, "model_answers")
    markers = tables.read_table(spark, data_dir, "marker_tokens")
    return answer_ops.extract_answers(ans, markers).select("answer_id", "record_id", "run_name", "answer")


def answer_length_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and generation limit, how many tokens the answers have and how many reach the limit."""
    answers = tables.read_table(spark, data_dir, "model_answers").where(F.col("transcript").isNotNull())
    markers = tables.read_table(spark, data_dir, "marker_tokens")
    tokens = tokenize("answer", answer_ops.marker_token_list(markers))
    lengths = answer_ops.extract_answers(answers, markers).select("run_name", "max_new_tokens", F.size(tokens).alias("length"))

    def percentile(share: float):
        return F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY length) AS INT)")

    return lengths.groupBy("run_name", "max_new_tokens").agg(
        F.count(F.lit(1)).alias("answers"), percentile(0.5).alias("p50"), percentile(0.9).alias("p90"), percentile(0.99).alias("p99"),
        F.max("length").alias("max_tokens"), F.count_if(F.col("length") >= F.col("max_new_tokens")).alias("at_limit"),
    ).withColumn("at_limit_share", F.col("at_limit") / F.col("answers"))


def matched_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept answers with gold and predicted mentions classed by the matching rule."""
    return scoring.match_mentions(scoring.scored_answers(*_inputs(spark, data_dir)))


@dataclass
class ModelScores:
    """Outputs of ``score_model``: written paths and the result tables."""

    samples_csv: str
    runs_path: str
    set_aside_path: str
    samples: DataFrame
    runs: DataFrame


def score_model(spark: SparkSession, answers: DataFrame, ner: DataFrame, markers: DataFrame,
                out_dir: str) -> ModelScores:
    """Score answers, write per-sample CSV, per-run scores and set-aside answers."""
    matched = scoring.match_mentions(scoring.scored_answers(answers, ner, markers))
    samples = scoring.sample_scores(matched)
    samples_csv, runs_path, aside = f"{out_dir}/samples_csv", f"{out_dir}/runs", f"{out_dir}/set_aside"
    tables.export_csv(samples, samples_csv)
    tables.write_corpus(scoring.unscored_answers(answers, ner), aside)
    saved = tables.read_csv(spark, samples_csv, SAMPLE_SCORE_SCHEMA)
    tables.write_corpus(scoring.corpus_scores(saved), runs_path)
    return ModelScores(samples_csv, runs_path, aside, saved, spark.read.parquet(runs_path))


def model_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-sample strict scores of each run, written as CSV and read back."""
    out = out_dir or fresh_folder(spark, "model-scoring")
    return score_model(spark, *_inputs(spark, data_dir), out).samples


def sample_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample strict scores without writing files."""
    return scoring.sample_scores(matched_answers(spark, data_dir))


def mention_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold and predicted mention of each kept answer with its class."""
    return scoring.mention_classes(matched_answers(spark, data_dir))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run micro precision, recall, F1 and per-sample means."""
    return scoring.corpus_scores(sample_scores(spark, data_dir))


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict scores of each run family's checkpoints in step order."""
    return scoring.checkpoint_trend(corpus_scores(spark, data_dir))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two checkpoints on the records that both answered."""
    return scoring.compare_runs(sample_scores(spark, data_dir))


def score_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two checkpoints, a 95 % interval of their F1 difference on shared records."""
    return resampling.difference_intervals(scoring.shared_records(sample_scores(spark, data_dir)), scoring.f1)


def checkpoint_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the entities that most checkpoints agree on and how many they dispute."""
    return agreement.checkpoint_agreement(scoring.scored_answers(*_inputs(spark, data_dir)))


def span_overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per run by characters shared with gold entities."""
    return spans.overlap_scores(scoring.scored_answers(*_inputs(spark, data_dir)))


def gold_at_answer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer scored against the gold annotation as it stood when the answer was generated."""
    ans, ner, markers = _inputs(spark, data_dir)
    return scoring.scores_when_answered(ans, ner, answer_ops.marker_token_list(markers, special=True))


def unseen_entity_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall on entities that the training split contains and on new ones, per run."""
    train = ner_rows(spark, data_dir).where(F.col("source_split") == "train")
    return scoring.unseen_recall(mention_matching(spark, data_dir), parse_entities(train, keys=("record_id",)))


def per_type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict precision, recall and F1 per run and entity type."""
    return scoring.per_type_scores(mention_matching(spark, data_dir)).select(
        "run_name", "type", "gold", "pred", "exact", "partial", "precision", "recall", "f1")


def type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right text, wrong type: pair counts per run and type pair."""
    return scoring.type_confusion(matched_answers(spark, data_dir))


def unscored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that scoring leaves out, with the reason."""
    ans, ner, _ = _inputs(spark, data_dir)
    return scoring.unscored_answers(ans, ner)


def max_partial_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum partial matching size beside the one-round partial count."""
    return scoring.max_partial(matched_answers(spark, data_dir))


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict micro scores per run and gold domain label."""
    return scoring.domain_scores(matched_answers(spark, data_dir))


def mention_location_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: share of predicted mentions found in the source text."""
    return scoring.location_rate(scoring.scored_answers(*_inputs(spark, data_dir))).select(
        "run_name", "predicted", "located", "rate")


def answer_markup_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: how often answers carry markup that does not parse cleanly."""
    return scoring.answer_markup_health(scoring.scored_answers(*_inputs(spark, data_dir)))


def entity_showcase(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Predicted mentions of one run with colours and first offsets.

    ``run`` defaults to the run with the most kept answers (then by name).
    """
    scored = scoring.scored_answers(*_inputs(spark, data_dir))
    types = tables.read_table(spark, data_dir, "entity_types")
    if run is None:
        chosen = scored.groupBy("run_name").agg(F.count(F.lit(1)).alias("n")).select(
            F.max_by("run_name", F.struct("n", F.col("run_name")))).scalar()
        return scoring.showcase(scored, types, chosen)
    return scoring.showcase(scored, types, run)
