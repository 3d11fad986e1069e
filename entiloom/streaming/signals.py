"""Runs to look at, from a stream of trainer log entries in the order they were logged.

Each run has a small state: its last entry, its last evaluation, how many
evaluations in a row had a greater loss than the one before, and where either
signal occurred first. A run that stopped logging gets no entry that could
report it. Its silence therefore shows when its last entry is held against the
latest one of all runs, whenever the signals are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from entiloom.streaming.common import FILES_AT_ONCE, file_stream, latest_version, read_batches, run_available, write_batch

HOUR = 3_600_000_000
RISES = 3
#: Times in microseconds.
SHOWN = ["last_at", "last_step", "rising_at", "rising_step", "silent_at", "silent_step"]
STATE = StructType([*[StructField(c, LongType()) for c in SHOWN], StructField("evaluated", IntegerType()),
                    StructField("loss", DoubleType()), StructField("rises", IntegerType())])
RUN = StructType([StructField(c, LongType()) for c in ("run_id", *SHOWN)])


def _follow(rises: int, silence: int):
    def greater(a: float, b: float) -> bool:
        """NaN is greater than every number and equal to itself."""
        return not math.isnan(b) and (math.isnan(a) or a > b)

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_at, last_step, rising_at, rising_step, silent_at, silent_step, evaluated, loss, row = (
            state.get if state.exists else (None, None, None, None, None, None, 0, 0.0, 0))
        entries = pd.concat(frames).sort_values(["at", "step"])
        for at, step, is_eval, eval_loss in entries[["at", "step", "is_eval", "eval_loss"]].itertuples(index=False, name=None):
            if last_at is not None:
                if (at, step) <= (last_at, last_step):
                    continue  # a copy of an entry seen before
                if silent_at is None and at > last_at + silence:
                    silent_at, silent_step = last_at + silence, last_step
            last_at, last_step = int(at), int(step)
            if is_eval:
                row = row + 1 if evaluated and greater(eval_loss, loss) else 0
                evaluated, loss = 1, float(eval_loss)
                if row == rises and rising_at is None:
                    rising_at, rising_step = last_at, last_step
        shown = (last_at, last_step, rising_at, rising_step, silent_at, silent_step)
        state.update((*shown, evaluated, loss, row))
        yield pd.DataFrame([(key[0], *shown)], columns=["run_id", *SHOWN]).astype("Int64")

    return follow


def watch(spark: SparkSession, source: str, out_path: str, checkpoint: str, schema: StructType, rises: int = RISES,
          silence: int = HOUR, max_files_per_trigger: int = FILES_AT_ONCE) -> None:
    """Follow every run; each micro-batch appends the runs that it changed."""
    entries = file_stream(spark, source, schema, max_files_per_trigger).select(
        "run_id", "step", F.unix_micros("logged_at").alias("at"), F.col("eval_loss").isNotNull().alias("is_eval"), "eval_loss")
    runs = entries.groupBy("run_id").applyInPandasWithState(_follow(rises, silence), RUN, STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(runs.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, out_path)), checkpoint)


def read_signals(spark: SparkSession, out_path: str, silence: int = HOUR) -> DataFrame:
    """The first time that each run's validation loss kept rising, and that it was silent while others logged."""
    runs = latest_version(read_batches(spark, out_path, RUN), ["run_id"])
    now = runs.select(F.max("last_at")).scalar()
    quiet = F.col("silent_at").isNull() & (F.col("last_at") + silence < now)
    found = runs.withColumns({"silent_at": F.when(quiet, F.col("last_at") + silence).otherwise(F.col("silent_at")),
                              "silent_step": F.when(quiet, F.col("last_step")).otherwise(F.col("silent_step"))})
    signals = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(f"{s}_step").alias("step"), F.timestamp_micros(f"{s}_at").alias("signal_at"))
                        for s in ("rising", "silent")])
    return found.select("run_id", F.explode(signals).alias("s")).select("run_id", "s.*").where(F.col("signal_at").isNotNull())
