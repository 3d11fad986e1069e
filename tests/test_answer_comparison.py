"""Scores by shared characters, at answer time and between runs, against plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from entiloom.operators.resampling import difference_intervals
from entiloom.operators.scoring import f1
from entiloom.plans import scoring
from tests import brute
from tests.compare import assert_same_rows, spark_rows


def covered(text, mentions):
    """Distinct (place, type) that the mentions cover; those not in the text cover places of their own."""
    out = set()
    for kind, phrase in set(mentions):
        starts = [i for i in range(len(text)) if text.startswith(phrase, i)]
        out |= {(s + k, kind) for s in starts for k in range(len(phrase))} or {(phrase, kind, k) for k in range(len(phrase))}
    return out


def test_span_overlap_scores(spark, data_dir):
    sums = defaultdict(Counter)
    for s in brute.scored(data_dir):
        gold, pred = covered(s["g"]["input"], s["gold"]), covered(s["g"]["input"], s["pred"])
        sums[s["a"]["run_name"]].update(gold=len(gold), pred=len(pred), shared=len(gold & pred))
    expected = [(run, c["gold"], c["pred"], c["shared"], c["shared"] / c["pred"] if c["pred"] else 0.0,
                 c["shared"] / c["gold"] if c["gold"] else 0.0,
                 2 * c["shared"] / (c["gold"] + c["pred"]) if c["gold"] + c["pred"] else 0.0) for run, c in sums.items()]
    assert_same_rows(spark_rows(scoring.span_overlap_scores(spark, data_dir)), expected)


def test_gold_at_answer_time(spark, data_dir):
    delivered = defaultdict(list)
    for r in brute.ner_rows(data_dir):
        delivered[r["record_id"]].append((r["arrived_at"], r["shard_file"], r["output"]))
    markers, expected = brute.specials(data_dir), []
    for a in brute.table(data_dir, "model_answers"):
        pred = brute.clean_mentions(brute.answer_of(brute.strip_specials(a["transcript"], markers)))
        there = [d for d in delivered[a["record_id"]] if d[0] <= a["generated_at"]]
        row = (a["answer_id"], a["record_id"], a["run_name"])
        if not there:
            expected.append((*row, None, None, len(pred), None))
            continue
        _, file, output = max(there, key=lambda d: d[:2])
        gold = brute.clean_mentions(output)
        expected.append((*row, file, len(gold), len(pred), (Counter(gold) & Counter(pred)).total()))
    assert_same_rows(spark_rows(scoring.gold_at_answer_time(spark, data_dir)), expected)


def test_difference_intervals_cover_the_right_share_of_resamples(spark, data_dir):
    samples = defaultdict(dict)
    for s in brute.sample_scores(data_dir):
        samples[s["run_name"]][s["record_id"]] = (s["exact_matches"], s["true_entities"] + s["pred_entities"])

    def score(counts):
        mentions = sum(n for _, n in counts)
        return 2 * sum(e for e, _ in counts) / mentions if mentions else 0.0

    got = {(r.run_a, r.run_b): r for r in scoring.score_difference_intervals(spark, data_dir).collect()}
    pairs = {(a, b): sorted(samples[a].keys() & samples[b].keys()) for a, b in combinations(sorted(samples), 2)}
    assert got.keys() == {p for p, shared in pairs.items() if shared}
    rng = random.Random(5)
    for (a, b), row in got.items():
        shared = pairs[a, b]
        assert row.records == len(shared) and row.low <= row.high
        assert abs(row.difference - (score([samples[a][r] for r in shared]) - score([samples[b][r] for r in shared]))) < 1e-12
        if len(shared) < 30:
            continue
        drawn = [[rng.choice(shared) for _ in shared] for _ in range(1500)]
        differences = [score([samples[a][r] for r in d]) - score([samples[b][r] for r in d]) for d in drawn]
        assert sum(d < row.low for d in differences) <= 0.06 * len(drawn) and sum(d <= row.low for d in differences) >= 0.003 * len(drawn)
        assert sum(d > row.high for d in differences) <= 0.06 * len(drawn) and sum(d >= row.high for d in differences) >= 0.003 * len(drawn)


def test_difference_intervals_do_not_depend_on_partitions(spark):
    rows = [("a", "b", r, r % 3, 4, r % 2, 4) for r in range(200)] + [("a", "c", r, r % 3, 4, r % 3, 4) for r in range(200)]
    shared = spark.createDataFrame(rows, "run_a string, run_b string, record_id long, exact long, mentions long, exact_b long, mentions_b long")
    one, many = (sorted(map(tuple, difference_intervals(shared.repartition(n), f1).collect())) for n in (1, 7))
    assert one == many
    assert one[1] == ("a", "c", 200, 0.0, 0.0, 0.0)
    assert one[0][4] < one[0][3] < one[0][5]
