"""Chat formatting as a prefix tree.

Conversations that begin with the same turns share them: each distinct turn
after the same history is one node, whose tokens are emitted once. Nodes lie
depth first in one stream of tokens. A node's ``position`` is where its tokens
stand in their conversation, and ``ancestors`` are the stretches of the stream
that they attend to besides the node's own earlier tokens.

A turn is written as ``<|im_start|>role``, a line feed, its text and
``<|im_end|>``. In texts and roles a backslash is put into everything that
looks like a control string, so no text can end a turn or start another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from entiloom.llm.storage import stored
from entiloom.llm.tokenizing import tokenizer_file
from entiloom.operators.ordering import with_positions, with_positions_and_offsets

START, END, LINE_FEED = "<|im_start|>", "<|im_end|>\n", "<|lf|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def header(role: str) -> str:
    """Opens a turn. A line feed in the role is written as a control string, which an escaped role can't hold."""
    return START + escape(role).replace("\n", LINE_FEED) + "\n"


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    if not formatted.startswith(START) or formatted.find(END) != len(formatted) - len(END):
        raise ValueError("not one formatted turn")
    role, text = formatted[len(START): -len(END)].split("\n", 1)
    return unescape(role.replace(LINE_FEED, "\n")), unescape(text)


def byte_tokenizer(path: str) -> Tokenizer:
    """A lossless tokenizer that takes control strings in texts for ordinary text."""
    out = Tokenizer.from_file(path)
    out.encode_special_tokens = True
    return out


def history(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``role`` and ``text`` of every turn.

    ``node`` is a hash of the turn and all turns before it. Turns are ordered
    by ``turn``, then role and text; repeated rows are repeated turns. Null
    roles and texts are empty.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, depth, node = object(), 0, b""
        for batch in batches:
            nodes, depths = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != conversation:
                    conversation, depth, node = conv, 0, b""
                parts = [node, *(hashlib.blake2b(s.encode(), digest_size=16).digest() for s in (role, text))]
                node = hashlib.blake2b(b"".join(parts), digest_size=16).digest()
                nodes.append(node)
                depths.append(depth)
                depth += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(depths, pa.int32()), pa.array(nodes, pa.binary()), batch.column("role"),
                 batch.column("text")], ["conv_id", "depth", "node", "role", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        chain, f"conv_id {kind}, depth int, node binary, role string, text string")


def tokenized(nodes: DataFrame, tokenizer: str) -> DataFrame:
    """``node``, ``depth``, ``ids`` (32-bit), ``n_tokens`` and the tokens to learn, ``learn_from`` to ``learn_to``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = byte_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                before, body, after = (to_ids.encode(s, add_special_tokens=False).ids for s in (header(role), escape(text), END))
                ids = before + body + after
                learned = (len(before), len(before) + len(body)) if role == LEARNED_ROLE else (0, 0)
                rows.append((np.array(ids, "<u4").tobytes(), len(ids), *learned))
            ids, n, low, high = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("depth"), pa.array(ids, pa.binary()), pa.array(n, pa.int64()),
                 pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["node", "depth", "ids", "n_tokens", "learn_from", "learn_to"])

    return nodes.mapInArrow(encode, "node binary, depth int, ids binary, n_tokens long, learn_from long, learn_to long")


def attention(visits: DataFrame) -> DataFrame:
    """``node``, ``offset``, ``position`` and ``ancestors``, from each distinct path's nodes in order."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, position, spans = None, 0, []
        for batch in batches:
            rows = []
            for rank, node, offset, n, first in zip(*(batch.column(c).to_pylist() for c in ("rank", "node", "offset", "n_tokens", "first"))):
                if rank != path:
                    path, position, spans = rank, 0, []
                if first == rank:
                    rows.append((node, offset, position, [{"start": a, "end": b} for a, b in spans]))
                position += n
                if spans and spans[-1][1] == offset:
                    spans[-1] = (spans[-1][0], offset + n)
                else:
                    spans.append((offset, offset + n))
            if rows:
                node, offset, at, ancestors = zip(*rows)
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node, pa.binary()), pa.array(offset, pa.int64()), pa.array(at, pa.int64()),
                     pa.array(ancestors, pa.list_(span))], ["node", "offset", "position", "ancestors"])

    return visits.repartition("rank").sortWithinPartitions("rank", "depth").mapInArrow(
        walk, "node binary, offset long, position long, ancestors array<struct<start: long, end: long>>")


def prefix_tree(turns: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """The merged conversations, and which nodes each conversation is made of.

    The first table has a row for each node: ``node``, ``depth``, ``offset``
    in the stream, ``position``, ``ancestors``, ``ids``, ``n_tokens``,
    ``learn_from`` and ``learn_to``. The second has ``conv_id``, ``depth`` and
    ``node``. ``tokenizer`` is a byte-level vocabulary file.
    """
    steps = stored(history(turns), "chat-steps")
    distinct = steps.groupBy("node").agg(F.first("depth").alias("depth"), F.first("role").alias("role"), F.first("text").alias("text"))
    nodes = stored(tokenized(distinct, tokenizer), "chat-nodes")
    # Sorted by their nodes, conversations with a common beginning are neighbours.
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("path")).select("path").distinct()
    visits = stored(with_positions(paths, ["path"], "rank", unique=True).select("rank", F.explode("path").alias("step")).select(
        "rank", "step.depth", "step.node"), "chat-paths")
    firsts = visits.groupBy("node").agg(F.min("rank").alias("first"))
    placed = with_positions_and_offsets(
        nodes.select("node", "depth", "n_tokens").join(firsts, "node"), ["first", "depth"], "n_tokens").drop("depth", "position")
    return nodes.join(attention(visits.join(placed, "node")), "node"), steps.select("conv_id", "depth", "node")


def read_back(tree: DataFrame, members: DataFrame, tokenizer: str) -> DataFrame:
    """What each conversation's tokens say: ``conv_id``, ``n_turns``, ``turns_sha256``
    (role, line feed, text, line feed of every turn), ``loss_chars`` and
    ``loss_sha256`` of all learned text, and ``formatted_chars``."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_text = byte_tokenizer(tokenizer).decode
        state: list | None = None

        def row(s: list) -> tuple:
            return s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]

        for batch in batches:
            done = []
            for conv, ids, low, high in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "learn_from", "learn_to"))):
                if state is None or state[0] != conv:
                    done += [row(state)] if state else []
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.frombuffer(ids, "<u4").tolist()
                formatted = to_text(ids, skip_special_tokens=False)
                learned = unescape(to_text(ids[low:high], skip_special_tokens=False))
                state[1] += 1
                state[2].update("".join(f"{part}\n" for part in read_turn(formatted)).encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(formatted)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row(state)], names)

    kind = members.schema["conv_id"].dataType.simpleString()
    tokens = members.join(tree.select("node", "ids", "learn_from", "learn_to"), "node").repartition("conv_id").sortWithinPartitions(
        "conv_id", "depth")
    return tokens.select("conv_id", "ids", "learn_from", "learn_to").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as a prefix tree and report what each one reads as."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return read_back(*prefix_tree(turns, tokenizer), tokenizer)
