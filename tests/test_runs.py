import math
from collections import defaultdict

from entiloom.plans import runs
from tests import brute
from tests.compare import assert_same_rows, spark_rows


def _usable(x):
    return x is not None and not math.isnan(x)


def test_resolved_loss_log(spark, data_dir):
    expected = [tuple(r.values()) for r in brute.resolve_log(data_dir).values()]
    assert_same_rows(spark_rows(runs.resolved_loss_log(spark, data_dir)), expected)


def test_eval_checkpoints_and_rises(spark, data_dir):
    by = defaultdict(list)
    for r in brute.resolve_log(data_dir).values():
        if r["eval_loss"] is not None:
            by[r["run_id"]].append(r)
    cps, rises = [], []
    for run, rs in by.items():
        rs.sort(key=lambda r: r["step"])
        for i, r in enumerate(rs):
            cps.append((run, i, r["step"], r["epoch"], r["train_loss"], r["eval_loss"], f"Epoch {r['epoch']:.1f}"))

        def key(v):
            return (1, 0.0) if math.isnan(v) else (0, v)

        best = min(rs, key=lambda r: (key(r["eval_loss"]), r["step"]))
        up = [key(b["eval_loss"]) > key(a["eval_loss"]) for a, b in zip(rs, rs[1:])]
        rises.append((run, len(rs), best["eval_loss"], best["step"], sum(up), len(rs) >= 2 and up[-1]))
    assert_same_rows(spark_rows(runs.eval_checkpoints(spark, data_dir)), cps)
    assert_same_rows(spark_rows(runs.eval_loss_rises(spark, data_dir)), rises)


def test_training_run_report_and_monitor(spark, data_dir):
    by = defaultdict(list)
    for r in brute.resolve_log(data_dir).values():
        by[r["run_id"]].append(r)
    report, monitor = [], []
    for run, rs in by.items():
        losses = sorted((r for r in rs if _usable(r["train_loss"])), key=lambda r: r["step"])
        if not losses:
            continue
        first, last = losses[0]["train_loss"], losses[-1]["train_loss"]
        m = min(losses, key=lambda r: (r["train_loss"], r["step"]))
        evals = [r for r in rs if r["eval_loss"] is not None]
        saved = [r for r in evals if r["step"] % 200 == 0]
        b = min(saved, key=lambda r: ((1, 0) if math.isnan(r["eval_loss"]) else (0, r["eval_loss"]), r["step"])) \
            if saved else None
        report.append((run, first, last, (first - last) / first * 100 if first != 0 else None, m["train_loss"],
                       m["step"], m["epoch"], len(evals), b["step"] if b else None, b["eval_loss"] if b else None))
        le = max(evals, key=lambda r: r["step"]) if evals else None
        monitor.append((run, losses[-1]["step"], last, m["train_loss"], m["step"],
                        le["step"] if le else None, le["eval_loss"] if le else None))
    assert_same_rows(spark_rows(runs.training_run_report(spark, data_dir)), report)
    assert_same_rows(spark_rows(runs.loss_monitor(spark, data_dir)), monitor)
