"""How far a difference between two runs could be due to the records that happened to be scored.

The records are drawn again and again. A hash of record and round says how
often the round draws the record: 0, 1, 2, ... times with the probabilities of
a Poisson distribution around one. All rounds are therefore summed up in one
pass, in every task for itself, and the result doesn't depend on how the rows
are dealt. Both runs of a pair are scored on the same draw.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 2000
#: Pairs of runs whose sums a task holds at once.
HELD_PAIRS = 256
COUNTS = ("exact", "mentions", "exact_b", "mentions_b")


def _draw_sums(rounds: int):
    """For ``mapInArrow``: per pair of runs, COUNTS summed over each round's draw."""
    # Chances of at most 0, 1, 2, ... draws, as limits for a 32-bit number.
    limits = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]) * 2.0 ** 32
    limits = limits.astype(np.uint64).astype(np.uint32)

    def draws(record: np.ndarray) -> np.ndarray:
        """How often each round (column) draws each record (row)."""
        h = record[:, None] + np.arange(1, rounds // 2 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(31)
        chance = h.view(np.uint32)  # two rounds from each hash
        out = np.zeros(chance.shape, np.float64)
        for limit in limits:
            out += chance >= limit
        return out

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], np.ndarray] = {}

        def passed_on() -> pa.RecordBatch:
            pairs, totals = list(held), np.concatenate(list(held.values()))
            held.clear()
            of = np.repeat(np.arange(len(pairs)), rounds)
            names = [pa.array([p[k] for p in pairs], pa.string()).take(pa.array(of)) for k in (0, 1)]
            return pa.RecordBatch.from_arrays(
                [*names, pa.array(np.tile(np.arange(rounds, dtype=np.int32), len(pairs))), *[pa.array(t) for t in totals.astype(np.int64).T]],
                ["run_a", "run_b", "round", *COUNTS])

        for batch in batches:
            rows = batch.to_pandas()
            for at in range(0, len(rows), 1000):
                part = rows.iloc[at: at + 1000].reset_index(drop=True)
                drawn = draws(part["record"].to_numpy().view(np.uint64))
                counts = part[list(COUNTS)].to_numpy(np.float64)
                for pair, index in part.groupby(["run_a", "run_b"]).indices.items():
                    held[pair] = held.get(pair, 0) + drawn[index].T @ counts[index]
            if len(held) >= HELD_PAIRS:
                yield passed_on()
        if held:
            yield passed_on()

    return sums


def difference_intervals(shared: DataFrame, f1, share: float = 0.95, rounds: int = ROUNDS) -> DataFrame:
    """Per pair of runs: shared records, their F1 difference and the interval that holds ``share`` of all resampled ones.

    ``shared`` comes from ``shared_records``: one row per pair and record.
    ``f1`` makes a score from the names of an exact and a mention count.
    """
    def difference() -> Column:
        return f1("exact", "mentions") - f1("exact_b", "mentions_b")

    def percentile(at: float) -> Column:
        return F.expr(f"percentile_disc({at}) WITHIN GROUP (ORDER BY difference)")

    totals = [F.sum(c).alias(c) for c in COUNTS]
    observed = shared.groupBy("run_a", "run_b").agg(F.count(F.lit(1)).alias("records"), *totals).select(
        "run_a", "run_b", "records", difference().alias("difference"))
    drawn = shared.select("run_a", "run_b", F.xxhash64("record_id").alias("record"), *COUNTS).mapInArrow(
        _draw_sums(rounds), "run_a string, run_b string, round int, " + ", ".join(f"{c} long" for c in COUNTS))
    rest = round((1 - share) / 2, 6)
    bounds = drawn.groupBy("run_a", "run_b", "round").agg(*totals).select("run_a", "run_b", difference().alias("difference")).groupBy(
        "run_a", "run_b").agg(percentile(rest).alias("low"), percentile(1 - rest).alias("high"))
    return observed.join(bounds, ["run_a", "run_b"])
