"""Jobs over the trainer log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entiloom.operators import runs
from entiloom.sources import tables


def resolved_loss_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per run and step; re-logged steps after a resume win."""
    return runs.resolve_log(tables.read_table(spark, data_dir, "train_log"))


def eval_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation checkpoints per run with both losses and an epoch label."""
    return runs.eval_checkpoints(resolved_loss_log(spark, data_dir))


def eval_loss_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose validation loss rises across checkpoints."""
    return runs.eval_loss_rises(resolved_loss_log(spark, data_dir))


def training_run_report(spark: SparkSession, data_dir: str, save_steps: int = 200) -> DataFrame:
    """Per run: loss span, reduction, minimum and best saved checkpoint."""
    return runs.run_report(resolved_loss_log(spark, data_dir), save_steps)


def loss_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: latest loss, best loss, latest validation loss (batch form)."""
    return runs.loss_monitor(resolved_loss_log(spark, data_dir))


# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their names; tests compare the jobs above with them.
RESOLVED_LOSS_LOG_SQL = """
WITH e AS (SELECT * FROM train_log WHERE learning_rate IS NOT NULL OR eval_loss IS NOT NULL)
SELECT run_id, step,
       arg_max_null(epoch, logged_at) AS epoch,
       arg_max_null(train_loss, logged_at) FILTER (WHERE learning_rate IS NOT NULL) AS train_loss,
       arg_max_null(eval_loss, logged_at) FILTER (WHERE eval_loss IS NOT NULL) AS eval_loss,
       arg_max_null(learning_rate, logged_at) FILTER (WHERE learning_rate IS NOT NULL) AS learning_rate,
       arg_max_null(grad_norm, logged_at) FILTER (WHERE learning_rate IS NOT NULL) AS grad_norm,
       count(DISTINCT (train_loss, learning_rate, grad_norm, epoch, logged_at))
         FILTER (WHERE learning_rate IS NOT NULL) >= 2
       OR count(DISTINCT (eval_loss, epoch, logged_at)) FILTER (WHERE eval_loss IS NOT NULL) >= 2 AS relogged
FROM e GROUP BY run_id, step
"""

EVAL_CHECKPOINTS_SQL = f"""
WITH e AS (SELECT * FROM ({RESOLVED_LOSS_LOG_SQL}) WHERE eval_loss IS NOT NULL)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY step) - 1)::INTEGER AS idx, step, epoch,
       train_loss, eval_loss, 'Epoch ' || printf('%.1f', epoch) AS label
FROM e
"""

TRAINING_RUN_REPORT_SQL = f"""
WITH r AS ({RESOLVED_LOSS_LOG_SQL}),
u AS (SELECT * FROM r WHERE train_loss IS NOT NULL AND NOT isnan(train_loss)),
a AS (SELECT run_id, arg_min(train_loss, step) AS first_loss, arg_max(train_loss, step) AS last_loss,
             min(train_loss) AS min_loss, arg_min(step, (train_loss, step)) AS min_step,
             arg_min(epoch, (train_loss, step)) AS min_epoch
      FROM u GROUP BY run_id),
v AS (SELECT run_id, count(*) FILTER (WHERE eval_loss IS NOT NULL) AS n_evals,
             arg_min(step, (eval_loss, step)) FILTER (WHERE eval_loss IS NOT NULL AND step % 200 = 0) AS best_step,
             arg_min(eval_loss, (eval_loss, step)) FILTER (WHERE eval_loss IS NOT NULL AND step % 200 = 0)
               AS best_eval_loss
      FROM r GROUP BY run_id)
SELECT a.run_id, first_loss, last_loss,
       CASE WHEN first_loss = 0 THEN NULL ELSE (first_loss - last_loss) * 100.0 / first_loss END AS reduction_pct,
       min_loss, min_step, min_epoch, n_evals::BIGINT AS n_evals, best_step, best_eval_loss
FROM a JOIN v ON a.run_id = v.run_id
"""

EVAL_LOSS_RISES_SQL = f"""
WITH e AS (SELECT * FROM ({RESOLVED_LOSS_LOG_SQL}) WHERE eval_loss IS NOT NULL),
f AS (SELECT *, coalesce(eval_loss > lag(eval_loss) OVER (PARTITION BY run_id ORDER BY step), false) AS rise FROM e)
SELECT run_id, count(*)::BIGINT AS n_evals, min(eval_loss) AS min_eval_loss,
       arg_min(step, (eval_loss, step)) AS min_eval_step, count(*) FILTER (WHERE rise)::BIGINT AS rises,
       count(*) >= 2 AND arg_max(rise, step) AS rising_at_end
FROM f GROUP BY run_id
"""

LOSS_MONITOR_SQL = f"""
WITH r AS ({RESOLVED_LOSS_LOG_SQL}),
u AS (SELECT run_id, max(step) AS last_step, arg_max(train_loss, step) AS last_loss, min(train_loss) AS min_loss,
             arg_min(step, (train_loss, step)) AS min_step
      FROM r WHERE train_loss IS NOT NULL AND NOT isnan(train_loss) GROUP BY run_id),
v AS (SELECT run_id, max(step) FILTER (WHERE eval_loss IS NOT NULL) AS last_eval_step,
             arg_max(eval_loss, step) FILTER (WHERE eval_loss IS NOT NULL) AS last_eval_loss
      FROM r GROUP BY run_id)
SELECT u.run_id, last_step, last_loss, min_loss, min_step, last_eval_step, last_eval_loss
FROM u JOIN v ON u.run_id = v.run_id
"""
