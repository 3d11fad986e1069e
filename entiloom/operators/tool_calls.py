"""Tool calls in conversations held against the tools offered there."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _json_object():
    """A strict reader of JSON objects: anything else gives None."""
    def refuse(constant: str):
        raise ValueError(constant)

    def read(text: str | None) -> dict | None:
        try:
            value = json.loads(text, parse_constant=refuse) if text is not None else None
        except (ValueError, RecursionError):
            return None
        return value if isinstance(value, dict) else None

    return read


def argument_names(arguments: str) -> Column:
    """Keys of the JSON object in ``arguments``; null if it isn't one."""
    read = _json_object()

    @F.arrow_udf("array<string>")
    def names(texts: pa.Array) -> pa.Array:
        found = map(read, texts.to_pylist())
        return pa.array([None if v is None else list(v) for v in found], pa.list_(pa.string()))

    return names(arguments)


def signature(tool: str) -> Column:
    """struct<name, required> of a tool's JSON signature; the name is null if it offers nothing."""
    read = _json_object()

    @F.arrow_udf("struct<name: string, required: array<string>>")
    def parse(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            value = read(text) or {}
            value = value["function"] if isinstance(value.get("function"), dict) else value
            name, parameters = value.get("name"), value.get("parameters")
            required = parameters.get("required") if isinstance(parameters, dict) else None
            rows.append({"name": name if isinstance(name, str) else None,
                         "required": [r for r in required if isinstance(r, str)] if isinstance(required, list) else []})
        return pa.array(rows, pa.struct([("name", pa.string()), ("required", pa.list_(pa.string()))]))

    return parse(tool)


def faulty_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``call_pos``, ``name`` and ``reason`` of each call that doesn't fit an offered tool.

    Reasons, in this order: ``not offered``, ``bad arguments`` (no JSON
    object), ``missing argument``. Of tools that share a name, one that fits
    is enough. Copies of a turn count once.
    """
    offered = tools.select("conv_id", signature("tool_json").alias("s")).select("conv_id", "s.name", "s.required").where(
        "name IS NOT NULL").groupBy("conv_id", "name").agg(F.collect_set("required").alias("required"))
    calls = turns.select("conv_id", "turn", "tool_calls").dropDuplicates(["conv_id", "turn"]).select(
        "conv_id", "turn", F.posexplode("tool_calls").alias("call_pos", "call")).where("call IS NOT NULL")
    given = calls.select("conv_id", "turn", "call_pos", "call.name", argument_names("call.arguments").alias("given"))
    fits = F.exists("required", lambda r: F.size(F.array_except(r, F.col("given"))) == 0)
    reason = F.when(F.col("required").isNull(), "not offered").when(F.col("given").isNull(), "bad arguments").when(~fits, "missing argument")
    return given.join(offered, ["conv_id", "name"], "left").select("conv_id", "turn", "call_pos", "name", reason.alias("reason")).where(
        "reason IS NOT NULL")
