"""Batch generation with a caller-supplied model.

The model is loaded once per task on the executors and applied to Arrow
batches of prompts, so rows never pass through the driver and the load cost
is paid per partition, not per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

# A loader returns a function from a list of prompts and a token limit (None:
# no limit) to one greedy completion per prompt.
Generator = Callable[[list[str], int | None], list[str]]
ModelLoader = Callable[[], Generator]
PROMPTS_AT_ONCE = 64


def generate_responses(df: DataFrame, load_model: ModelLoader, prompt: str = "prompt",
                       keys: Sequence[str] = ("record_id", "shard_file"),
                       max_new_tokens: int | None = None, prompts_at_once: int = PROMPTS_AT_ONCE) -> DataFrame:
    """keys + ``completion``: one whole completion per prompt row.

    The model gets at most ``prompts_at_once`` prompts in a call.
    """
    slim = df.select(*keys, prompt)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema.fields if f.name != prompt)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = load_model()
        for pdf in batches:
            prompts = pdf[prompt].where(pdf[prompt].notna(), "").tolist()
            completions = [c for at in range(0, len(prompts), prompts_at_once)
                           for c in generate(prompts[at: at + prompts_at_once], max_new_tokens)]
            yield pdf[list(keys)].assign(completion=completions)

    return slim.mapInPandas(run, f"{key_schema}, completion string")
