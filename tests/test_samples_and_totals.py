"""Review samples, quality totals, saved splits and the default shard of a merge."""

from collections import Counter, defaultdict
from itertools import product

from entiloom.operators.corpus import last_delivered_file
from entiloom.operators.sampling import sample_groups
from entiloom.plans import profile, records
from tests import brute
from tests.compare import assert_same_rows, spark_rows

SPLITS = {"train": "train", "valid": "validation"}


def test_domain_review_sample(spark, data_dir):
    members, texts = defaultdict(set), {}
    for r in brute.ner_rows(data_dir):
        texts[r["record_id"], r["shard_file"]] = (r["instruction"], r["input"], r["output"])
        for label in brute.domain_labels(r["domain"]):
            members[label].add((r["record_id"], r["shard_file"]))
    rows = spark_rows(records.domain_review_sample(spark, data_dir))
    drawn = Counter(r[0] for r in rows)
    assert drawn == {label: min(10, len(m)) for label, m in members.items()}
    assert len({r[:3] for r in rows}) == len(rows)
    assert all(r[1:3] in members[r[0]] and texts[r[1:3]] == r[3:] for r in rows)
    assert sorted(rows, key=str) == sorted(spark_rows(records.domain_review_sample(spark, data_dir)), key=str)


def test_every_member_is_drawn_equally_often(spark):
    members = spark.createDataFrame([("a", k) for k in range(20)] * 2 + [(None, 1)], "name string, id long")
    drawn = Counter()
    for seed in range(60):
        sample = spark_rows(sample_groups(members.repartition(1 + seed % 3), "name", ["id"], 5, seed))
        assert len(sample) == 6
        drawn.update(r[1] for r in sample if r[0])
    assert len(drawn) == 20 and max(drawn.values()) < 30  # 15 expected, standard deviation 3.4


def test_quality_totals(spark, data_dir):
    counts = defaultdict(Counter)
    for r in brute.ner_rows(data_dir):
        row = {"rows": 1, "inputs": r["input"] is not None, "marked": brute.marked(r["output"])}
        domains = [(False, d) for d in brute.domain_labels(r["domain"])] + [(True, None)]
        for split, other, domain in product([(False, SPLITS[r["source_split"]]), (True, None)], [(False, r["other"]), (True, None)], domains):
            counts[split[0], other[0], domain[0], split[1], other[1], domain[1]].update(row)
    expected = [(*k, c["rows"], c["inputs"], c["marked"], 100 * c["marked"] / c["rows"]) for k, c in counts.items()]
    assert_same_rows(spark_rows(profile.quality_totals(spark, data_dir)), expected)


def test_a_late_row_does_not_make_its_file_the_last_one(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 9), ("b", 2), ("c", 2)], "shard_file string, arrived_at int")
    assert last_delivered_file(rows).first()[0] == "c"
