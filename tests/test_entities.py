from collections import Counter, defaultdict

from entiloom.plans import entities
from tests import brute
from tests.compare import assert_same_rows, spark_rows


def test_entity_type_mentions(spark, data_dir):
    expected = [(r["split"], r["record_id"], r["shard_file"], i, t)
                for r in brute.instruction_records(data_dir) for i, t in enumerate(brute.LOOSE.findall(r["output"]))]
    assert_same_rows(spark_rows(entities.entity_type_mentions(spark, data_dir)), expected)


def test_top_entity_types_counts_a_prefix_with_first_seen_ties(spark, data_dir):
    train = sorted((r for r in brute.instruction_records(data_dir) if r["split"] == "train"),
                   key=lambda r: (r["record_id"], r["shard_file"]))[:1000]
    counts, first = Counter(), {}
    for i, r in enumerate(train):
        for j, t in enumerate(brute.LOOSE.findall(r["output"])):
            counts[t] += 1
            first.setdefault(t, (i, j))
    ranked = sorted(counts, key=lambda t: (-counts[t], first[t]))[:20]
    expected = [(t, counts[t], k + 1) for k, t in enumerate(ranked)]
    assert_same_rows(spark_rows(entities.top_entity_types(spark, data_dir)), expected)


def test_entity_type_totals(spark, data_dir):
    mentions, recs = Counter(), Counter()
    for r in brute.instruction_records(data_dir):
        labels = brute.LOOSE.findall(r["output"])
        for t in labels:
            mentions[(r["split"], t)] += 1
        for t in set(labels):
            recs[(r["split"], t)] += 1
    expected = [(s, t, n, recs[(s, t)]) for (s, t), n in mentions.items()]
    assert_same_rows(spark_rows(entities.entity_type_totals(spark, data_dir)), expected)


def _gold(data_dir):
    out = []
    for r in brute.ner_rows(data_dir):
        for i, (t, x) in enumerate(brute.clean_mentions(r["output"])):
            out.append((r, i, t, x))
    return out


def test_gold_mentions(spark, data_dir):
    expected = [(r["record_id"], r["shard_file"], i, t, x) for r, i, t, x in _gold(data_dir)]
    assert_same_rows(spark_rows(entities.gold_mentions(spark, data_dir)), expected)


def test_entity_offsets(spark, data_dir):
    expected = []
    for r, i, t, x in _gold(data_dir):
        if r["input"] is None or x not in r["input"]:
            continue
        s = r["input"].find(x)
        expected.append((r["record_id"], r["shard_file"], i, t, x, s, s + len(x), s / len(r["input"])))
    assert_same_rows(spark_rows(entities.entity_offsets(spark, data_dir)), expected)


def test_labelled_entity_lists(spark, data_dir):
    colours = {r["type"]: r["color"] for r in brute.table(data_dir, "entity_types")}
    expected = []
    for r in brute.ner_rows(data_dir):
        ms = brute.clean_mentions(r["output"])
        expected.append((r["record_id"], r["shard_file"], len(ms), [f"{t}: {x}" for t, x in ms],
                         [colours.get(t) for t, _ in ms]))
    assert_same_rows(spark_rows(entities.labelled_entity_lists(spark, data_dir)), expected)


def test_vocabulary_and_untyped(spark, data_dir):
    known = {r["type"] for r in brute.table(data_dir, "entity_types")}
    n, recs = Counter(), defaultdict(set)
    tn, trecs = Counter(), defaultdict(set)
    for r, _, t, x in _gold(data_dir):
        n[(t, x)] += 1
        recs[(t, x)].add(r["record_id"])
        if t not in known:
            tn[t] += 1
            trecs[t].add(r["record_id"])
    assert_same_rows(spark_rows(entities.entity_vocabulary(spark, data_dir)),
                     [(t, x, c, len(recs[(t, x)])) for (t, x), c in n.items()])
    assert_same_rows(spark_rows(entities.untyped_mentions(spark, data_dir)),
                     [(t, c, len(trecs[t])) for t, c in tn.items()])


def test_gold_markup_errors(spark, data_dir):
    expected = []
    for r in brute.ner_rows(data_dir):
        if r["output"] is None:
            continue
        loose, parsed, dropped = brute.markup_health(r["output"])
        if loose != parsed or dropped > 0:
            expected.append((r["record_id"], r["shard_file"], loose, parsed, dropped))
    assert_same_rows(spark_rows(entities.gold_markup_errors(spark, data_dir)), expected)


def test_approximate_vocabulary_and_heavy_hitters(spark, data_dir):
    by_type, distinct = Counter(), defaultdict(set)
    pair = Counter()
    for _, _, t, x in _gold(data_dir):
        by_type[t] += 1
        distinct[t].add(x)
        pair[(t, x)] += 1
    got = {r.type: r for r in entities.approx_entity_vocabulary_size(spark, data_dir).collect()}
    assert set(got) == set(by_type)
    for t, r in got.items():
        assert r.mentions == by_type[t]
        assert abs(r.distinct_texts - len(distinct[t])) <= 0.05 * len(distinct[t])
    hh = {(r.type, r.text): r for r in entities.approx_frequent_entities(spark, data_dir).collect()}
    for (t, x), c in pair.items():
        if c > 0.001 * by_type[t]:
            assert (t, x) in hh and abs(hh[(t, x)].est_mentions - c) <= 0.0005 * by_type[t]
        if c < 0.0005 * by_type[t]:
            assert (t, x) not in hh
    for r in hh.values():
        assert r.type_mentions == by_type[r.type]


def test_annotation_backfill(spark, data_dir):
    uses = defaultdict(Counter)
    for r in brute.ner_rows(data_dir):
        for t, x in brute.clean_mentions(r["output"]):
            uses[x][t] += 1
    known = {x: min(c, key=lambda t: (-c[t], t)) for x, c in uses.items()}
    lengths = sorted({len(x) for x in known}, reverse=True)
    expected = {}
    for r in brute.ner_rows(data_dir):
        text = r["input"]
        if text is None or brute.marked(r["output"]):
            continue
        draft, n, i = "", 0, 0
        while i < len(text):
            x = next((text[i:i + k] for k in lengths if text[i:i + k] in known), text[i])
            draft += f"{{{{{known[x]}:{x}}}}}" if x in known else x
            n += x in known
            i += len(x)
        expected[r["record_id"], r["shard_file"]] = (draft, n)
    assert_same_rows(spark_rows(entities.annotation_backfill(spark, data_dir)), [(*k, *v) for k, v in expected.items()])
