"""Draft entity markup for texts that have none, from entities known elsewhere.

The known texts may be too many for one machine. A filter of fixed size says
which stretches of a text may be one of them; only those are joined with the
known texts. Each text is then read from left to right with its own matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter takes 8 MB. Beyond about ten million texts it lets more through to the join.
FILTER_BITS = 1 << 26
BASE = 0x9E3779B97F4A7C15
MATCHES = "array<struct<start:int,length:int,type:string>>"


def _hashing():
    """Hashes of all stretches of a text with a given length, and their two bits in
    the filter. Built as closures so they are shipped to the workers by value."""
    bits, base, inverse = np.uint64(FILTER_BITS), np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))

    def powers(of: np.uint64, n: int) -> np.ndarray:
        out = np.full(n, of, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    def stretches(text: str, lengths: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the two bits of the stretch that starts at each position."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(base, len(codes)))])
        back = powers(inverse, len(codes))
        for n in lengths:
            if 0 < n <= len(codes):
                h = (sums[n:] - sums[:-n]) * back[: len(codes) - n + 1]
                h = (h ^ (h >> np.uint64(31))) * base
                h ^= h >> np.uint64(29)
                yield n, h % bits, (h >> np.uint64(32)) % bits

    return stretches


def known_text_filter(known: DataFrame) -> np.ndarray:
    """One bit map for all values of ``text``, as 64-bit words."""
    stretches = _hashing()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bit[0] for t in batch.column(0).to_pylist() for _, *two in stretches(t, [len(t)]) for bit in two]
            at = np.array(found, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(
                (np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["word", "bits"])

    words = known.select("text").mapInArrow(place, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def find_known(texts: DataFrame, known: DataFrame, keys: Sequence[str], column: str = "input") -> DataFrame:
    """``keys`` and ``matches``: every place where a known text stands, with its type."""
    bitmap, stretches = known_text_filter(known), _hashing()
    lengths = sorted(r[0] for r in known.select(F.length("text")).distinct().collect())
    names = [*keys, "start", "length", "text"]

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def is_set(bit: np.ndarray) -> np.ndarray:
            return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

        for batch in batches:
            for row, text in enumerate(batch.column(len(keys)).to_pylist()):
                hits = [(int(at), n, text[at: at + n]) for n, a, b in stretches(text, lengths) for at in np.flatnonzero(is_set(a) & is_set(b))]
                if hits:
                    start, length, stretch = zip(*hits)
                    own = [batch.column(k).take(pa.array([row] * len(hits))) for k in range(len(keys))]
                    yield pa.RecordBatch.from_arrays([*own, pa.array(start, pa.int32()), pa.array(length, pa.int32()), pa.array(stretch)], names)

    schema = ", ".join(f"{k} {texts.schema[k].dataType.simpleString()}" for k in keys) + ", start int, length int, text string"
    return texts.select(*keys, column).mapInArrow(possible, schema).join(known, "text").groupBy(*keys).agg(
        F.collect_list(F.struct("start", "length", "type")).alias("matches"))


def _draft_udf():
    def mark(text: str, matches: list[dict]) -> dict:
        out, done, entities = [], 0, 0
        for m in sorted(matches, key=lambda m: (m["start"], -m["length"])):
            if m["start"] >= done:
                end = m["start"] + m["length"]
                out += [text[done: m["start"]], "{{", m["type"], ":", text[m["start"]: end], "}}"]
                done, entities = end, entities + 1
        return {"draft": "".join(out) + text[done:], "entities": entities}

    def mark_all(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.array([mark(t, m) for t, m in zip(texts.to_pylist(), matches.to_pylist())],
                        pa.struct([("draft", pa.string()), ("entities", pa.int64())]))

    return F.arrow_udf(mark_all, "draft string, entities long")


def draft_markup(texts: DataFrame, known: DataFrame, keys: Sequence[str] = ("record_id", "shard_file"),
                 column: str = "input") -> DataFrame:
    """``keys``, ``draft`` and ``entities``: each text with the known texts in it marked.

    Where known texts start, the longest becomes ``{{type:text}}`` and reading
    goes on after it. ``known`` has distinct, non-empty ``text`` and its
    ``type``; ``keys`` are unique and, like the texts, never null.
    """
    found = texts.select(*keys, column).join(find_known(texts, known, keys, column), list(keys), "left")
    matches = F.coalesce("matches", F.array().cast(MATCHES))
    return found.select(*keys, _draft_udf()(F.col(column), matches).alias("_made")).select(*keys, "_made.*")
