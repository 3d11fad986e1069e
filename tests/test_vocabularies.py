"""Subword vocabulary and misspelt names against plain searches."""

import random
import re
import unicodedata
from collections import Counter
from entiloom.operators.misspellings import misspelt
from entiloom.plans import entities
from tests import brute
from tests.compare import assert_same_rows, spark_rows


def words_of(text):
    out, run = [], ""
    for ch in text:
        if unicodedata.category(ch)[0] == "L":
            run += ch
            continue
        out += [run, ch] if run else [ch]
        run = ""
    return out + [run] if run else out


def plain_merges(words, merges):
    words = [([bytes([b]) for b in word.encode()], n) for word, n in words.items()]
    out = []
    while len(out) < merges:
        pairs = Counter()
        for symbols, n in words:
            for pair in zip(symbols, symbols[1:]):
                pairs[pair] += n
        (a, b), most = min(pairs.items(), key=lambda p: (-p[1], p[0]), default=((b"", b""), 0))
        if most < 2:
            break
        out.append((a, b, most))
        for symbols, _ in words:
            k = 0
            while k < len(symbols) - 1:
                if symbols[k] == a and symbols[k + 1] == b:
                    symbols[k: k + 2] = [a + b]
                k += 1
    return out


def one_edit_apart(a, b):
    """Whether one character other than a digit, inserted, deleted or replaced, turns one text into the other."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest_a, rest_b = a[k + (len(a) >= len(b)):], b[k + (len(b) >= len(a)):]
    changed = (a[k: k + 1] if len(a) >= len(b) else "") + (b[k: k + 1] if len(b) >= len(a) else "")
    return rest_a == rest_b and not re.search("[0-9]", changed)


def plain_misspelt(names):
    out = []
    for kind, text, n in names:
        better = [(-m, other) for k, other, m in names if k == kind and m >= 10 * n and one_edit_apart(text, other)]
        if len(text) >= 4 and better:
            m, likely = min(better)
            out.append((kind, text, n, likely, -m))
    return out


def test_misspelt_entities(spark, data_dir):
    names = Counter((t, x) for r in brute.ner_rows(data_dir) for t, x in brute.clean_mentions(r["output"]))
    assert_same_rows(spark_rows(entities.misspelt_entities(spark, data_dir)), plain_misspelt([(*k, n) for k, n in names.items()]))


def test_misspelt_names_of_all_kinds(spark):
    rng = random.Random(2)
    texts = {"".join(rng.choice("ab1") for _ in range(rng.randint(3, 6))) for _ in range(400)}
    names = [(rng.choice("xy"), t, rng.choice([1, 1, 2, 10, 30])) for t in sorted(texts)]
    expected = plain_misspelt(names)
    assert len(expected) > 50
    assert_same_rows(spark_rows(misspelt(spark.createDataFrame(names, "type string, text string, mentions long"))), expected)
