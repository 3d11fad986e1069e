"""Url verdicts, license places and source targets of whole tables against plain Python."""

import re

import pytest

from entiloom.llm import licenses, mixing, urls
from entiloom.sources.tables import read_table

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_url_verdicts(spark, data_dir):
    def judged(url):
        if url is None or "://" not in url:
            return "", "", None
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = lower(host)
        fitting = [r for r in RULES for of, below in [r.split("/", 1)]
                   if (host == of or host.endswith("." + of)) and path.startswith("/" + below)]
        return host, path, max(fitting, key=len, default=None)

    got = {r.page_id: r for r in urls.url_verdicts(spark, data_dir).collect()}
    pages = read_table(spark, data_dir, "pages").select("page_id", "url").collect()
    assert len(got) == len(pages)
    for page_id, url in pages:
        r = got[page_id]
        assert (r.host, r.path, r.rule) == judged(url)
        assert r.verdict == (RULES[r.rule] if r.rule else "block" if r.listed else "allow")


def test_license_places(spark, data_dir):
    got = {r.doc_id: r for r in licenses.license_scan(spark, data_dir).collect()}
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    named = 0
    for doc_id, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i] == phrase.split()[0] and words[i: i + len(phrase.split())] == phrase.split()]
        at, labels = [i for i, _ in places], sorted({label for _, label in places})
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(at), min(at, default=None), max(at, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        named += bool(at)
    assert named


def test_source_targets_and_what_is_taken(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text").collect()
    size = {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs}
    totals = {}
    for d in docs:
        totals[d.source] = totals.get(d.source, 0) + size[d.doc_id]
    order = sorted(totals, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full, target = set(), {}
    while True:
        left = sum(totals.values()) - sum(3 * totals[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * totals[s] if s in full else left * weight[s] / rest for s in order}
        over = {s for s in order if target[s] > 3 * totals[s]}
        if not over:
            break
        full |= over
    got = mixing.source_mix(spark, data_dir).collect()
    assert len(got) == len(docs)
    taken = dict.fromkeys(order, 0)
    for r in got:
        assert (r.size, r.source_size) == (size[r.doc_id], totals[r.source]) and r.taken <= 3 * r.size
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + max(size.values()) / 2 for s in order)
