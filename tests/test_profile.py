from collections import Counter, defaultdict

from entiloom.plans import profile
from tests import brute
from tests.compare import assert_same_rows, spark_rows

SPLIT = {"train": "train", "valid": "validation"}


def test_shard_inventory(spark, data_dir):
    files = defaultdict(list)
    for r in brute.table(data_dir, "task_rows"):
        files[r["shard_file"]].append(r)
    expected = []
    for f, rs in files.items():
        ner = sum(r["task_name_in_eng"] == brute.NER for r in rs)
        expected.append((f, min(r["source_split"] for r in rs), len(rs), ner, ner > 0,
                         min(r["arrived_at"] for r in rs), max(r["arrived_at"] for r in rs)))
    got = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in row)
           for row in spark_rows(profile.shard_inventory(spark, data_dir))]
    expected = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in row)
                for row in expected]
    assert_same_rows(got, expected)


def test_merge_audit_defaults_to_last_arrived_file(spark, data_dir):
    rows = brute.table(data_dir, "task_rows")
    new = max(rows, key=lambda r: (r["arrived_at"], r["shard_file"]))["shard_file"]
    ner = [r for r in rows if r["task_name_in_eng"] == brute.NER]
    existing = sum(r["shard_file"] != new for r in ner)
    shard = sum(r["shard_file"] == new for r in rows)
    kept = sum(r["shard_file"] == new for r in ner)
    assert spark_rows(profile.merge_audit(spark, data_dir)) == [(existing, shard, kept, existing + kept)]
    assert spark_rows(profile.merge_audit(spark, data_dir, new_file="no-such-file")) == [(len(ner), 0, 0, len(ner))]


def test_source_distribution(spark, data_dir):
    c = Counter(r["other"] for r in brute.ner_rows(data_dir) if r["other"] is not None)
    ranked = sorted(c, key=lambda o: (-c[o], o.encode("utf-8")))
    assert_same_rows(spark_rows(profile.source_distribution(spark, data_dir)),
                     [(o, c[o], i + 1) for i, o in enumerate(ranked)])


def test_task_distribution(spark, data_dir):
    rows = brute.table(data_dir, "task_rows")
    c = Counter((r["source_split"], r["task_name_in_eng"]) for r in rows)
    per = Counter(r["source_split"] for r in rows)
    assert_same_rows(spark_rows(profile.task_distribution(spark, data_dir)),
                     [(s, t, n, n / per[s]) for (s, t), n in c.items()])


def test_domain_distribution(spark, data_dir):
    ner = brute.ner_rows(data_dir)
    c = Counter(d for r in ner for d in brute.domain_labels(r["domain"]))
    assert_same_rows(spark_rows(profile.domain_distribution(spark, data_dir)),
                     [(d, n, 100.0 * n / len(ner)) for d, n in c.items()])


def test_field_completeness(spark, data_dir):
    files = defaultdict(list)
    for r in brute.table(data_dir, "task_rows"):
        files[r["shard_file"]].append(r)
    expected = []
    for f, rs in files.items():
        for field in ["task_name_in_eng", "other", "instruction", "input", "output"]:
            present = sum(r[field] is not None for r in rs)
            expected.append((f, field, present, len(rs), 100.0 * present / len(rs)))
    assert_same_rows(spark_rows(profile.field_completeness(spark, data_dir)), expected)


def test_markup_conformance(spark, data_dir):
    tot, mk = Counter(), Counter()
    for r in brute.ner_rows(data_dir):
        k = (SPLIT.get(r["source_split"], r["source_split"]), r["other"])
        tot[k] += 1
        mk[k] += brute.marked(r["output"])
    assert_same_rows(spark_rows(profile.markup_conformance(spark, data_dir)),
                     [(s, o, mk[(s, o)], n, 100.0 * mk[(s, o)] / n) for (s, o), n in tot.items()])


def test_quality_report(spark, data_dir):
    by = defaultdict(list)
    for r in brute.ner_rows(data_dir):
        by[SPLIT.get(r["source_split"], r["source_split"])].append(r)
    expected = []
    for s, rs in by.items():
        n = len(rs)
        items = [("rows", "all", n)]
        items += [("fields", f, sum(r[f] is not None for r in rs)) for f in ("instruction", "input", "output")]
        items += [("markup", "braces", sum(brute.marked(r["output"]) for r in rs))]
        items += [("domain", d, c) for d, c in Counter(d for r in rs for d in brute.domain_labels(r["domain"])).items()]
        expected += [(s, sec, item, c, n, 100.0 * c / n) for sec, item, c in items]
    assert_same_rows(spark_rows(profile.quality_report(spark, data_dir)), expected)


def test_domain_split_overlap(spark, data_dir):
    ner = brute.ner_rows(data_dir)
    nt = sum(r["source_split"] == "train" for r in ner)
    nv = sum(r["source_split"] == "valid" for r in ner)
    t, v = Counter(), Counter()
    for r in ner:
        for d in brute.domain_labels(r["domain"]):
            t[d] += r["source_split"] == "train"
            v[d] += r["source_split"] == "valid"
    expected = [(d, t[d], v[d], t[d] / nt if nt else 0.0, v[d] / nv if nv else 0.0) for d in set(t) | set(v)]
    assert_same_rows(spark_rows(profile.domain_split_overlap(spark, data_dir)), expected)


def test_placeholder_share_by_domain(spark, data_dir):
    n, ph = Counter(), Counter()
    for r in brute.ner_rows(data_dir):
        if r["input"] is None and not brute.marked(r["output"]):
            continue
        for d in brute.domain_labels(r["domain"]):
            k = (SPLIT.get(r["source_split"], r["source_split"]), d)
            n[k] += 1
            ph[k] += not brute.marked(r["output"])
    assert_same_rows(spark_rows(profile.placeholder_share_by_domain(spark, data_dir)),
                     [(*k, c, ph[k], ph[k] / c) for k, c in n.items()])
