"""Runs of words that repeat with a period, and texts without the repetitions.

A run with period p holds the same words at every place as p places before. A
pair of equal passages that differ in the word before and in the word after
them, a maximal pair, is a whole run if the passages start p words apart and
are long enough. So it suffices to list such pairs.

They come from the tree of intervals of the sorted suffixes: an interval holds
the places that share a passage. The tree is walked bottom-up. Where two
intervals join, the places of the smaller one are put among those of the
larger, each labelled with the class of its left word. Only neighbours need a
look, since the two first periods of a run never have a third place that
shares as long a passage between them.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entiloom.llm import words as W
from entiloom.llm.quality import repeated

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in sorted order, and how many symbols each shares with the one before.

    The last symbol must occur once. Sorted by prefixes of doubling length;
    suffixes whose place is settled aren't touched again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    slots, key, levels, length = np.arange(n), symbols[order], [], 1
    rank = np.zeros(n, np.int32)
    while len(slots):
        head = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(head, np.arange(len(slots)), 0))]
        levels.append(rank.copy())
        slots = slots[~(head & np.append(head[1:], True))]
        at = order[slots]
        key = rank[at].astype(np.int64) * n + rank[np.minimum(at + length, n - 1)]
        sort = np.argsort(key, kind="stable")
        order[slots], key = at[sort], key[sort]
        length *= 2
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][a] == levels[k][b]
        a[same] += 1 << k
        b[same] += 1 << k
        shared[1:][same] += 1 << k
    return order, shared


def maximal_runs(symbols: np.ndarray, least: int, periods: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run with at least ``least`` symbols and ``periods`` periods.

    The last symbol must occur once.
    """
    shortest = min(max(least - p, (periods - 1) * p) for p in range(1, least + 1))
    order, shared = suffix_order(symbols)
    inner = shared >= shortest  # outside these intervals no pair is long enough
    used = np.flatnonzero(inner | np.append(inner[1:], False))
    left = dict(zip(order[used].tolist(), np.where(order[used] > 0, symbols[order[used] - 1], -1).tolist()))
    found: dict[tuple[int, int], int] = {}

    def pair(i: int, j: int, depth: int) -> None:
        p = j - i
        if depth >= (periods - 1) * p and depth + p >= least and left[i] != left[j]:
            run = i, depth + p
            found[run] = min(p, found.get(run, p))

    open_intervals: list[tuple[int, list[int]]] = []  # what each shares with the next, and its places in order
    depths = np.append(shared[1:], 0)[used]
    for place, depth in zip(order[used].tolist(), np.where(depths >= shortest, depths, 0).tolist()):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= depth:
            common, others = open_intervals.pop()
            few, many = (places, others) if len(places) < len(others) else (others, places)
            for i in few:
                k = bisect(many, i)
                if k:
                    pair(many[k - 1], i, common)
                if k < len(many):
                    pair(i, many[k], common)
            if len(few) < 8:
                for i in few:
                    insort(many, i)
            else:
                many += few
                many.sort()
            places = many
        if depth:
            open_intervals.append((depth, places))
    return sorted((start, length, p) for (start, length), p in found.items())


def _runs_of_texts(x: W.Texts, least: int, periods: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs by text, for the texts that have some."""
    n, hashes = len(x.counts), x.word_hashes()
    salt = W.mix(np.arange(1, n + 1).astype(np.uint64))
    shortest = min(max(least - p, (periods - 1) * p) for p in range(1, least + 1))
    passages, first = x.runs(shortest, hashes)
    of = np.repeat(np.arange(n), np.diff(first))
    texts = np.unique(of[repeated(passages ^ salt[of])[0]])  # in other texts no passage occurs twice
    if not len(texts):
        return {}
    # One line of symbols: words of different texts differ, and so do the ends of texts.
    keep = np.isin(x.text, texts)
    counts = x.counts[texts] + 1
    end = np.cumsum(counts) - 1
    line = np.zeros(counts.sum(), np.uint64)
    inside = np.ones(len(line), bool)
    inside[end] = False
    line[inside] = hashes[keep] ^ salt[x.text[keep]]
    line[end] = W.mix(~np.arange(len(texts)).astype(np.uint64))
    symbols = np.unique(line, return_inverse=True)[1]
    out: dict[int, list[tuple[int, int, int]]] = {}
    begin = end - counts + 1
    for start, length, p in maximal_runs(symbols, least, periods):
        k = int(np.searchsorted(end, start))
        out.setdefault(int(texts[k]), []).append((start - int(begin[k]), length, p))
    return out


def _kept(n: int, runs: list[tuple[int, int, int]]) -> list[bool]:
    """Which of ``n`` words no run repeats."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, p in runs:
        edges[start + p] += 1
        edges[start + length] -= 1
    return (np.cumsum(edges[:-1]) == 0).tolist()


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each document, words being parted by ASCII white space.

    ``runs`` has start (word number from 0), length and smallest period, in
    words, of every stretch of at least ``least`` words and ``periods``
    periods that can't be extended. ``collapsed`` keeps only the first period
    of each run, its words joined by single spaces. A null or empty text has no runs and
    collapses to an empty one. Each row is judged by itself, whatever its id.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.SPACED):
                runs = _runs_of_texts(x, least, periods)
                texts = [(t.as_py() or b"").split() for t in part.column(1).cast(pa.large_binary())]
                for t, found in runs.items():
                    texts[t] = list(compress(texts[t], _kept(len(texts[t]), found)))
                sizes = [len(runs.get(t, ())) for t in range(len(texts))]
                flat = np.array([r for t in sorted(runs) for r in runs[t]], np.int64).reshape(-1, 3)
                structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), structs),
                     pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with most periods, and hashes of all runs and of the collapsed text.

    Equally many periods go to the smaller start, then to the smaller period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return collapsed.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.before")).alias("start"), F.col("_best.length").alias("length"),
        (-F.col("_best.shorter")).alias("period"),
        F.expr("1000 * _best.length DIV -_best.shorter").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
