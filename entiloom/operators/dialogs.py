"""Chat serialisation of multi-turn conversations, with or without tools.

Each turn is rendered on its own row first (JVM-side string functions); a
conversation then gathers only its rendered pieces, sorts them by turn and
joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entiloom.functions.chat import DEFAULT_SYSTEM, IM_END, IM_START, TOOL_INTRO, TOOL_OUTRO
from entiloom.operators.ordering import with_positions

EMITTED_ROLES = ("user", "assistant", "system")


def _has_calls(tool_calls: Column) -> Column:
    return F.coalesce(F.size(tool_calls), F.lit(0)) > 0


def _plain_turn(role: Column, content: Column) -> Column:
    return F.concat(F.lit(IM_START), role, F.lit("\n"), F.coalesce(content, F.lit("")), F.lit(f"{IM_END}\n"))


def _call_turn(content: Column, tool_calls: Column) -> Column:
    calls = F.transform(tool_calls, lambda c: F.concat(
        F.lit('\n<tool_call>\n{"name": "'), F.coalesce(c["name"], F.lit("")), F.lit('", "arguments": '),
        F.coalesce(c["arguments"], F.lit("")), F.lit("}\n</tool_call>")))
    body = F.when(F.coalesce(content, F.lit("")) != "", F.concat(F.lit("\n"), content)).otherwise(F.lit(""))
    return F.concat(F.lit(f"{IM_START}assistant"), body, F.array_join(calls, ""), F.lit(f"{IM_END}\n"))


def _tool_reply(content: Column) -> Column:
    return F.concat(F.lit("\n<tool_response>\n"), F.coalesce(content, F.lit("")), F.lit("\n</tool_response>"))


def _turn_text() -> Column:
    """A turn as text. Needs ``_before`` and ``_after``, the roles of its
    neighbours (null at either end): a run of tool replies shares one user turn."""
    role, content, calls = F.col("role"), F.col("content"), F.col("tool_calls")

    def unless_tool(neighbour: str, text: str) -> Column:
        return F.when(F.coalesce(F.col(neighbour) == "tool", F.lit(False)), F.lit("")).otherwise(F.lit(text))

    reply = F.concat(unless_tool("_before", f"{IM_START}user"), _tool_reply(content), unless_tool("_after", f"{IM_END}\n"))
    return (F.when((role == "assistant") & _has_calls(calls), _call_turn(content, calls))
            .when(role == "tool", reply)
            .when(role.isin(*EMITTED_ROLES), _plain_turn(role, content))
            .otherwise(F.lit("")))


def _bodies(turns: DataFrame, default_system: str) -> DataFrame:
    """Per conversation: ``n_turns``, ``uses_tools``, the ``system`` text and the ``body`` after it.

    Copies of a turn are dropped by key and neighbours found by a window, all
    on one shuffle, so the work grows in line with the number of turns.
    """
    along = Window.partitionBy("conv_id").orderBy("turn")
    near = turns.repartition("conv_id").dropDuplicates(["conv_id", "turn"]).withColumns({
        "_place": F.row_number().over(along), "_before": F.lag("role").over(along), "_after": F.lead("role").over(along)})
    leads = (F.col("_place") == 1) & F.coalesce(F.col("role") == "system", F.lit(False))
    pieces = near.select(
        "conv_id", (F.coalesce(F.col("role") == "tool", F.lit(False)) | _has_calls(F.col("tool_calls"))).alias("_tool"),
        F.when(leads, F.coalesce("content", F.lit(""))).alias("_system"),
        F.struct("turn", F.when(leads, F.lit("")).otherwise(_turn_text()).alias("text")).alias("_piece"))
    return pieces.groupBy("conv_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_turns"), F.bool_or("_tool").alias("uses_tools"),
        F.coalesce(F.max("_system"), F.lit(default_system)).alias("system"),
        F.array_join(F.transform(F.array_sort(F.collect_list("_piece")), lambda p: p["text"]), "").alias("body"))


def _whole_text(tools: Column, add_generation_prompt: bool) -> Column:
    return F.concat(F.lit(f"{IM_START}system\n"), "system", tools, F.lit(f"{IM_END}\n"), "body",
                    F.lit(f"{IM_START}assistant\n" if add_generation_prompt else ""))


def render_conversations(turns: DataFrame, default_system: str = DEFAULT_SYSTEM,
                         add_generation_prompt: bool = False) -> DataFrame:
    """Conversations without tool turns or tool calls: conv_id, n_turns, text."""
    return _bodies(turns, default_system).where(~F.col("uses_tools")).select(
        "conv_id", "n_turns", _whole_text(F.lit(""), add_generation_prompt).alias("text"))


def render_tool_conversations(turns: DataFrame, tools: DataFrame, default_system: str = DEFAULT_SYSTEM,
                              add_generation_prompt: bool = False, tool_intro: str = TOOL_INTRO,
                              tool_outro: str = TOOL_OUTRO) -> DataFrame:
    """Every conversation with tool signatures, calls and replies: conv_id,
    n_tools, n_turns, text."""
    lines = F.transform(F.array_sort(F.collect_list(F.struct("tool_pos", "tool_json"))), lambda t: F.concat(F.lit("\n"), t["tool_json"]))
    offered = tools.groupBy("conv_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_tools"),
        F.concat(F.lit(tool_intro), F.array_join(lines, ""), F.lit(tool_outro)).alias("_tools"))
    return _bodies(turns, default_system).join(offered, "conv_id", "left").select(
        "conv_id", F.coalesce("n_tools", F.lit(0)).alias("n_tools"), "n_turns",
        _whole_text(F.coalesce("_tools", F.lit("")), add_generation_prompt).alias("text"))


def conversation_pieces(turns: DataFrame, tools: DataFrame, default_system: str = DEFAULT_SYSTEM,
                        tool_intro: str = TOOL_INTRO, tool_outro: str = TOOL_OUTRO) -> DataFrame:
    """The tool-aware rendering of every conversation, as ordered text pieces.

    Concatenating the ``text`` of a conversation's pieces in (section, sub)
    order gives exactly its ``render_tool_conversations`` text, but no
    conversation is ever gathered into one row: neighbouring turns are found
    by joining roles on global positions, so a very long conversation spreads over
    many tasks. Every piece starts at a token boundary, so token counts of
    pieces add up to the count of the whole text. Sections: 0 header opening,
    1 one per tool (sub = tool_pos), 2 header closing, 3 one per turn
    (sub = turn).
    """
    keys = ["conv_id", "turn"]
    placed = with_positions(turns.select(*keys, "role").dropDuplicates(keys), keys, unique=True)
    before = placed.select((F.col("position") + 1).alias("position"), F.col("conv_id").alias("_conv_before"), F.col("role").alias("_before"))
    after = placed.select((F.col("position") - 1).alias("position"), F.col("conv_id").alias("_conv_after"), F.col("role").alias("_after"))
    offered = tools.groupBy("conv_id").agg(F.count(F.lit(1)).alias("_n_tools"))
    same_before, same_after = (F.coalesce(F.col(c) == F.col("conv_id"), F.lit(False)) for c in ("_conv_before", "_conv_after"))
    spots = placed.join(before, "position", "left").join(after, "position", "left").join(offered, "conv_id", "left").select(
        *keys, (~same_before).alias("_first"), F.when(same_before, F.col("_before")).alias("_before"),
        F.when(same_after, F.col("_after")).alias("_after"), (F.coalesce("_n_tools", F.lit(0)) > 0).alias("_has_tools"))
    x = turns.select(*keys, "role", "content", "tool_calls").dropDuplicates(keys).join(spots, keys)
    first, has_tools = F.col("_first"), F.col("_has_tools")
    lead = first & (F.col("role") == "system")
    system = F.when(lead, F.coalesce("content", F.lit(""))).otherwise(F.lit(default_system))
    opening = F.concat(F.lit(f"{IM_START}system\n"), system,
                       F.when(has_tools, F.lit(tool_intro)).otherwise(F.lit(f"{IM_END}\n")))
    piece = "struct<section:int,sub:int,text:string>"
    pieces = F.array_compact(F.array(
        F.when(first, F.struct(F.lit(0).alias("section"), F.lit(0).alias("sub"), opening.alias("text"))),
        F.when(first & has_tools, F.struct(F.lit(2).alias("section"), F.lit(0).alias("sub"),
                                           F.lit(f"{tool_outro}{IM_END}\n").alias("text"))),
        F.when(~lead, F.struct(F.lit(3).alias("section"), F.col("turn").alias("sub"), _turn_text().alias("text"))),
    ).cast(f"array<{piece}>"))
    of_turns = x.select("conv_id", F.explode(pieces).alias("p")).select("conv_id", "p.*")
    with_turns = tools.join(turns.select("conv_id"), "conv_id", "left_semi")
    tool_pieces = with_turns.select("conv_id", F.lit(1).alias("section"), F.col("tool_pos").alias("sub"),
                                    F.concat(F.lit("\n"), F.col("tool_json")).alias("text"))
    return of_turns.unionByName(tool_pieces)
