"""Trainer log analytics keyed by (run_id, step).

A trainer that is stopped and resumed from a checkpoint logs some steps
again; the latest-logged entry of a step wins. Training entries carry a
learning rate, evaluation entries an eval loss. All reductions are grouped
aggregates (``max_by`` / ``min_by`` over structs), merged map-side, so one
very long run does not pin a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from entiloom.operators.ordering import with_positions


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def resolve_log(log: DataFrame) -> DataFrame:
    """One row per (run_id, step) that has a training or evaluation entry."""
    # Entries of a step logged at the same time are copies of each other.
    is_train = F.col("learning_rate").isNotNull()
    is_eval = F.col("eval_loss").isNotNull()
    train_latest = F.max_by(F.struct("train_loss", "learning_rate", "grad_norm"),
                            F.when(is_train, F.struct("logged_at")))
    eval_latest = F.max_by(F.col("eval_loss"), F.when(is_eval, F.struct("logged_at")))
    any_latest = F.max_by(F.col("epoch"), F.when(is_train | is_eval, F.struct("logged_at")))

    def logged_again(kind: Column) -> Column:
        at = F.when(kind, F.col("logged_at"))
        return F.coalesce(F.min(at) < F.max(at), F.lit(False))

    agg = log.where(is_train | is_eval).groupBy("run_id", "step").agg(
        any_latest.alias("epoch"),
        train_latest.alias("t"),
        eval_latest.alias("eval_loss"),
        (logged_again(is_train) | logged_again(is_eval)).alias("relogged"),
    )
    return agg.select(
        "run_id", "step", "epoch",
        F.col("t.train_loss").alias("train_loss"), "eval_loss",
        F.col("t.learning_rate").alias("learning_rate"), F.col("t.grad_norm").alias("grad_norm"), "relogged",
    )


def _one_decimal_udf():
    # Python's float formatting rounds the exact binary value, ties to even;
    # Spark's round and format_string round the shortest decimal form instead.
    # Built as a closure so it is shipped to the workers by value.
    def one_decimal(epochs: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in epochs:
            yield s.map(lambda v: None if v is None or pd.isna(v) else f"{v:.1f}")

    return F.pandas_udf(one_decimal, StringType())


def epoch_label(epoch: str | Column) -> Column:
    """'Epoch x.x': the double's exact value rounded to one decimal, ties to even.

    Applied to evaluation checkpoints only (one row per evaluation), so the
    Arrow-batched helper stays off the per-entry path.
    """
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.concat(F.lit("Epoch "), _one_decimal_udf()(e))


def _numbered_evals(resolved: DataFrame) -> DataFrame:
    """Evaluated steps with a global position in (run_id, step) order and the
    previous evaluation's loss of the same run.

    Positions come from range buckets, not a window per run, so one very long
    run spreads over many tasks; the previous evaluation is an equi-join on
    position - 1.
    """
    evals = resolved.where(F.col("eval_loss").isNotNull())
    placed = with_positions(evals, ["run_id", "step"], name="_pos", unique=True)
    prev = placed.select((F.col("_pos") + 1).alias("_pos"), F.col("run_id").alias("_prev_run"),
                         F.col("eval_loss").alias("_prev_loss"))
    firsts = placed.groupBy("run_id").agg(F.min("_pos").alias("_first"))
    return (placed.join(prev, "_pos", "left").join(firsts, "run_id")
            .withColumn("_prev_loss", F.when(F.col("_prev_run") == F.col("run_id"), F.col("_prev_loss")))
            .drop("_prev_run"))


def eval_checkpoints(resolved: DataFrame) -> DataFrame:
    """Evaluated steps of each run, numbered from 0 by step."""
    numbered = _numbered_evals(resolved)
    return numbered.select(
        "run_id", (F.col("_pos") - F.col("_first")).cast("int").alias("idx"), "step", "epoch", "train_loss",
        "eval_loss", epoch_label("epoch").alias("label"),
    )


def eval_loss_rises(resolved: DataFrame) -> DataFrame:
    """Per run: evaluations, best eval loss and step, rises, rising at the end."""
    flagged = _numbered_evals(resolved).withColumn(
        "_rise", F.coalesce(F.col("eval_loss") > F.col("_prev_loss"), F.lit(False)))
    agg = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_evals"),
        F.min_by(F.struct("eval_loss", "step"), F.struct("eval_loss", "step")).alias("best"),
        F.count_if("_rise").alias("rises"),
        F.max_by(F.col("_rise"), F.col("step")).alias("_last_rise"),
    )
    return agg.select(
        "run_id", "n_evals", F.col("best.eval_loss").alias("min_eval_loss"),
        F.col("best.step").alias("min_eval_step"), "rises",
        ((F.col("n_evals") >= 2) & F.col("_last_rise")).alias("rising_at_end"),
    )


def _lowest() -> Column:
    usable = _usable("train_loss")
    return F.min_by(F.struct("train_loss", "step", "epoch"), F.when(usable, F.struct("train_loss", "step")))


def _first_and_last() -> list[Column]:
    step = F.when(_usable("train_loss"), F.col("step"))
    return [F.min_by("train_loss", step).alias("first_loss"), F.max_by("train_loss", step).alias("last_loss")]


def _reduction() -> Column:
    change = F.try_divide((F.col("first_loss") - F.col("last_loss")) * 100.0, F.col("first_loss"))
    return F.when(F.col("first_loss") != 0, change)


def _best_saved(save_steps: int) -> Column:
    saved = F.col("eval_loss").isNotNull() & (F.col("step") % save_steps == 0)
    return F.min(F.when(saved, F.struct("eval_loss", "step")))


def min_train_loss(resolved: DataFrame) -> DataFrame:
    """Per run: the lowest usable training loss, earliest step on ties."""
    return resolved.groupBy("run_id").agg(_lowest().alias("m")).where(F.col("m").isNotNull()).select(
        "run_id", "m.train_loss", "m.step", "m.epoch")


def loss_summary(resolved: DataFrame) -> DataFrame:
    """Per run: first and last usable loss by step and the reduction in percent."""
    return resolved.groupBy("run_id").agg(*_first_and_last()).where(F.col("first_loss").isNotNull()).withColumn(
        "reduction_pct", _reduction())


def best_checkpoint(resolved: DataFrame, save_steps: int = 200) -> DataFrame:
    """Per run: the saved step (a multiple of ``save_steps``) with the lowest
    validation loss, earliest on ties."""
    return resolved.groupBy("run_id").agg(_best_saved(save_steps).alias("b")).where(F.col("b").isNotNull()).select(
        "run_id", F.col("b.step").alias("best_step"), F.col("b.eval_loss").alias("best_eval_loss"))


def run_report(resolved: DataFrame, save_steps: int = 200) -> DataFrame:
    """Per run: first/last loss, reduction, minimum, evaluations, best saved step."""
    agg = resolved.groupBy("run_id").agg(
        *_first_and_last(), _lowest().alias("m"), F.count("eval_loss").alias("n_evals"), _best_saved(save_steps).alias("b"),
    ).where(F.col("first_loss").isNotNull())
    return agg.select(
        "run_id", "first_loss", "last_loss", _reduction().alias("reduction_pct"),
        F.col("m.train_loss").alias("min_loss"), F.col("m.step").alias("min_step"),
        F.col("m.epoch").alias("min_epoch"), "n_evals",
        F.col("b.step").alias("best_step"), F.col("b.eval_loss").alias("best_eval_loss"),
    )


def loss_monitor(resolved: DataFrame) -> DataFrame:
    """Per run: latest usable loss, best loss so far, latest eval loss."""
    usable = _usable("train_loss")
    agg = resolved.groupBy("run_id").agg(
        F.max_by(F.struct("step", "train_loss"), F.when(usable, F.col("step"))).alias("last"),
        F.min_by(F.struct("train_loss", "step"), F.when(usable, F.struct("train_loss", "step"))).alias("m"),
        F.max_by(F.struct("step", "eval_loss"), F.when(F.col("eval_loss").isNotNull(), F.col("step"))).alias("e"),
        F.count_if(usable).alias("_losses"),
    ).where(F.col("_losses") > 0)
    return agg.select(
        "run_id", F.col("last.step").alias("last_step"), F.col("last.train_loss").alias("last_loss"),
        F.col("m.train_loss").alias("min_loss"), F.col("m.step").alias("min_step"),
        F.col("e.step").alias("last_eval_step"), F.col("e.eval_loss").alias("last_eval_loss"),
    )
