"""Periodic runs of words against a search for every period."""

import random

import numpy as np

from entiloom.llm.periodic import collapse_runs, maximal_runs, run_digests


def plain_runs(words, least, periods):
    found = {}
    for p in range(1, len(words) // periods + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, periods * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted((start, length, p) for (start, length), p in found.items())


def test_random_words():
    rng = random.Random(7)
    for _ in range(3000):
        words = []
        letters = rng.choice([1, 2, 3])
        for _ in range(rng.randrange(12)):
            part = [rng.randrange(letters) for _ in range(rng.randint(1, 5))]
            words += part * rng.choice([1, 1, 2, 4, 7])
        least, periods = rng.choice([(6, 4), (4, 2), (9, 3)])
        assert maximal_runs(np.array([*words, 9]), least, periods) == plain_runs(words, least, periods)


def test_collapsed_texts(spark):
    rows = [(1, "start " + "la " * 9 + "end"), (1, "a b c " * 4), (2, "a b c " * 3), (None, None), (3, ""), (4, " \n "),
            (5, "\n".join(["same line here"] * 5)), (6, "w " * 300_000)]
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, [(1, 9, 1)], "start la end"), (1, [(0, 12, 3)], "a b c"), (2, [], "a b c a b c a b c"), (None, [], ""), (3, [], ""), (4, [], ""),
        (5, [(0, 15, 3)], "same line here"), (6, [(0, 300_000, 1)], "w")], key=str)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_most_periods_win_and_ties_go_to_the_first(spark):
    docs = spark.createDataFrame([(1, "x y x y x y x y and a b a b a b a b"), (2, "x y x y x y x y and z z z z z z")], "doc_id long, text string")
    got = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(collapse_runs(docs)).collect()}
    assert got == {1: (2, 0, 8, 2, 4000), 2: (2, 9, 6, 1, 6000)}
