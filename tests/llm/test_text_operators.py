"""The text operators against plain-Python versions of their rules, on rows made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from entiloom.llm import chat_tree, licenses, mixing, near_duplicates, nearest, packing, quality, token_files, toxicity, urls
from entiloom.llm.tokenizing import spaced_word_tokenizer, tokenizer_file

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, root long"


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words with a few common ones."""
    rng = np.random.default_rng(seed)
    return " ".join(f"w{k}" if k > 9 else "The" for k in rng.integers(0, 400, n))


def odd_texts() -> list:
    long = prose(1, 30_000)
    changed = prose(2, 300).split()
    changed[17] = "Other"
    passage = prose(3, 60)
    return [None, "", " \n\t ", "one", "one two", "One Two", "ÉCOLE straße ñ x 中文 字", "a|b <|endoftext|> #x\n\na|b <|endoftext|> #x",
            "line\nline\nline", prose(2, 300), prose(2, 300), " ".join(changed), long, long + " end", "x" * 50_000, passage,
            passage + " " + prose(4, 200), passage + " " + prose(5, 200), "o'clock it's Í ẛ̣ ½ 12 a1b2,c;!", "İstanbul ΣΑΣ"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, null languages and sources, and a column with a name that the operators use themselves."""
    rows = [(k, t, [None, "en", "fr"][k % 3], [None, "a", "b", "c"][k % 4], 0, 7) for k, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts(docs):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for k, text in enumerate(odd_texts()):
        text = text or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[k][c] for c in quality.COUNTS) == want, k
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert got[k].base_failed == failed and not (failed and got[k].kept)


def test_quality_rejects_the_outlier(spark):
    texts = [prose(k, 100 + k) for k in range(80)] + [" ".join(w + "###" for w in prose(99, 150).split())]
    rows = [(k, t, "en", "a", 0, 0) for k, t in enumerate(texts)]
    assert [r.doc_id for r in quality.judge(spark.createDataFrame(rows, DOCS)).where("NOT kept").collect()] == [80]


@pytest.mark.parametrize("copies", [20, 40, 50])
def test_quality_rejects_many_copies(spark, copies):
    """Copies of one made-up junk text that fill up to two fifths of a group are no part of its bulk."""
    junk = " ".join(w + "###" for w in prose(99, 150).split())
    texts = [prose(k, 100 + k) for k in range(80)] + [junk] * copies
    rows = [(k, t, "en", "a", 0, 0) for k, t in enumerate(texts)]
    rejected = quality.judge(spark.createDataFrame(rows, DOCS)).where("NOT kept").collect()
    assert {r.doc_id for r in rejected} == set(range(80, 80 + copies))


def brute_groups(texts, n, percent):
    sets = []
    for t in texts:
        w = SPACED.findall((t or "").translate(A_TO_Z))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, n, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(docs, n, percent).collect()}
    assert got == brute_groups(odd_texts(), n, percent)


def test_near_duplicates_in_blocks(spark, monkeypatch):
    """A chain of ever more changed copies, with tiles so small that every group is cut into blocks."""
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 4)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 500)
    texts, words = [], prose(7, 120).split()
    for k in range(40):
        words[3 * k] = f"new{k}"
        texts.append(" ".join(words))
    table = spark.createDataFrame([(k, t, None, None, 0, 0) for k, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(table, 3, 90).collect()}
    assert got == brute_groups(texts, 3, 90)


def test_packing_matches_the_tokenizer(docs):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack(docs, path).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.get(r.doc_id, b"")) // 4 and len(r.ids) == 4 * r.length
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    full = Tokenizer.from_file(path)
    for k, text in enumerate(odd_texts()):
        assert ids[k] == np.array(full.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes(), k
    end = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= packing.SEQUENCE_TOKENS
    assert zlib.crc32(ids[0]) == zlib.crc32(b"\0\0\0\0")


def test_words_are_tokenized_once_in_a_process():
    path = tokenizer_file("word_bpe_49k.json")
    first = spaced_word_tokenizer(path)
    words, asked = ["Straße.", "The,", "É;!", "it's", "&&&", "中文."], []
    expected = [np.array(Tokenizer.from_file(path).encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert first.encode(" ".join(words).encode()) == b"".join(expected)
    again = spaced_word_tokenizer(path)
    again.words.find = lambda word: asked.append(word) or b""
    try:
        assert again.encode(" ".join(words[::-1]).encode()) == b"".join(expected[::-1]) and not asked
    finally:
        again.words.find = again._word


def test_best_fit_closes_the_fullest():
    bins = packing.OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 3, 8, 4, 9)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (3, 0)]
    bins.place(5)  # closes sequence 3, which has one place left
    assert bins.place(1) == (2, 8)


def test_mix_meets_targets(spark, docs):
    rows = [(k, prose(k, 20 + k % 90), None, f"s{k % 4}" if k % 5 else None, 0, 0) for k in range(900)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).toPandas()
    total = got["size"].sum()
    assert got.groupby("source", dropna=False).target.first().sum() == pytest.approx(total)
    for _, g in got.groupby("source", dropna=False):
        assert g.copies.between(0, 3).all()
        assert (g.copies * g["size"]).sum() == pytest.approx(g.target.iloc[0], rel=0.02)
    assert mixing.mix(docs).count() == len(odd_texts())


def test_license_names(spark):
    texts = [None, "", "MIT license; mit License, cc by", "under the GNU General Public License.", "mit a license",
             "Permission is hereby granted, free of charge, to any person getting a copy of this software and documentation files"]
    rows = [(k, t, None, None, 0, 0) for k, t in enumerate(texts)]
    got = sorted((r.doc_id, r.label, r.named, r.start) for r in licenses.license_spans(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(2, "cc-by", True, 4), (2, "mit", True, 0), (2, "mit", True, 2), (3, "gpl", True, 2), (5, "mit", False, 0)]


def test_toxicity_finds_telling_words(spark):
    texts = [prose(k, 60) + (" vile" if k % 5 == 0 else "") for k in range(1000)]
    table = spark.createDataFrame([(k, t, None, None, 0, 0) for k, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(0, 700)], "doc_id long, quality int, toxic int")
    got = toxicity.score(table, toxicity.train(table, labels)).where("doc_id >= 700 AND rejected").collect()
    assert {r.doc_id for r in got} == set(range(700, 1000, 5))


def test_toxicity_knows_unseen_forms(spark):
    """Every toxic text has its own compound of a word, so only the beginning is common to them."""
    texts = [prose(k, 60) + (f" vile{chr(97 + k % 26)}{k}" if k % 5 == 0 else "") for k in range(1000)]
    table = spark.createDataFrame([(k, t, None, None, 0, 0) for k, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(0, 700)], "doc_id long, quality int, toxic int")
    got = toxicity.score(table, toxicity.train(table, labels)).where("doc_id >= 700 AND rejected").collect()
    assert {r.doc_id for r in got} == set(range(700, 1000, 5))


def test_toxicity_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(str(data_root / "sf0.1" / f"{t}.parquet")) for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.where("doc_id % 2 = 0"))
    got = toxicity.score(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("toxic").agg(
        F.avg(F.col("rejected").cast("int")).alias("rejected")).collect()
    share = {r.toxic: r.rejected for r in got}
    assert share[1] > 0.8 and share[0] < 0.005


def test_url_rules_and_list(spark):
    pages = [(0, None), (1, "no scheme"), (2, "http://A.Example.com/en/x?y#z"), (3, "https://www.example.com/en/"), (4, "http://x.net/es/a"),
             (5, "http://b.org/p/?ref=x"), (6, "https://www.b.org/p#top"), (7, "http://b.org/q"), (8, "ftp://c.com"), (9, "http://b.org/p")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(table, table.where("page_id IN (0, 5)")).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.com", "/en/x", "example.com/en/", "block"),
                   3: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 4: ("x.net", "/es/a", "net/es/", "block"),
                   5: ("b.org", "/p/", None, "block"), 6: ("www.b.org", "/p", None, "block"), 7: ("b.org", "/q", None, "allow"),
                   8: ("c.com", "", None, "allow"), 9: ("b.org", "/p", None, "block")}


def test_top_matches_with_ties(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(-3, 4, (500, 8))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, vector array<long>")
    got = sorted(map(tuple, nearest.top_matches(table, F.col("vec_id") % 50 == 0, 5).collect()))
    want = [(q, rank + 1, k, int(x[k] @ x[q])) for q in range(0, 500, 50)
            for rank, k in enumerate(sorted((k for k in range(500) if k != q), key=lambda k: (-(x[k] @ x[q]), k))[:5])]
    assert got == want


def test_chat_round_trip(spark):
    # Made-up turns, some of which look like control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (2, 0, "user", "hi"), (2, 1, "assistant", None),
             (3, 0, "user", "hi"), (4, None, None, "<\\|x <|endoftext|>"), (4, 2, "a\nb<n|", "é́ "), (4, 2, "assistant", "twice"), (4, 2, "assistant", "twice")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    tree, members = chat_tree.prefix_tree(table, tokenizer)
    got = {r.conv_id: r for r in chat_tree.read_back(tree, members, tokenizer).collect()}
    for conv in range(1, 5):
        said = [(r or "", x or "") for _, _, r, x in sorted(
            (t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))]
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in said).encode()).hexdigest()
        assert got[conv].loss_chars == sum(len(x) for r, x in said if r == "assistant")
    nodes = sorted(tree.collect(), key=lambda r: r.offset)
    assert len(nodes) == 7  # "hi" is shared by three conversations
    for r in nodes:
        assert sum(a.end - a.start for a in r.ancestors) == r.position


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files(spark, tmp_path, block):
    files = {"a.bin": [5, 9, 9, 6, 7, 8, 1, 2, 9], "b.bin": [1, 2, 3], "c.bin": []}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
    got = sorted((os.path.basename(r.file), *tuple(r)[1:]) for r in token_files.document_lengths(spark, str(tmp_path), 9, block_tokens=block).collect())
    assert got == [("a.bin", 0, 0, 1, True), ("a.bin", 1, 2, 0, True), ("a.bin", 2, 3, 5, True), ("b.bin", 0, 0, 3, False)]


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for table in (quality.judge(none), near_duplicates.group_near_duplicates(none), mixing.mix(none), licenses.license_spans(none),
                  packing.pack(none, tokenizer_file("word_bpe_49k.json")), toxicity.score(none, toxicity.train(none, labels))):
        assert table.count() == 0
    assert nearest.top_matches(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True), 3).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_tree.conversation_digests(turns).count() == 0
