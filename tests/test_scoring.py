from collections import Counter, defaultdict
from itertools import combinations

from entiloom.operators.scoring import match_mentions, max_partial
from entiloom.plans import scoring
from tests import brute
from tests.compare import assert_same_rows, spark_rows


def test_special_token_strip_and_answers(spark, data_dir):
    toks = brute.specials(data_dir)
    ans = brute.table(data_dir, "model_answers")
    stripped = scoring.special_token_strip(spark, data_dir)
    assert_same_rows(spark_rows(stripped), [(a["answer_id"], brute.strip_specials(a["transcript"], toks)) for a in ans])
    assert_same_rows(spark_rows(scoring.answer_extraction(spark, data_dir)),
                     [(a["answer_id"], a["record_id"], a["run_name"],
                       brute.answer_of(brute.strip_specials(a["transcript"], toks))) for a in ans])


def test_sample_scores_and_csv_round_trip(spark, data_dir, tmp_path):
    expected = brute.sample_scores(data_dir)
    cols = list(expected[0].keys()) if expected else None
    rows = [tuple(r.values()) for r in expected]
    assert_same_rows(spark_rows(scoring.sample_scores(spark, data_dir), cols), rows)
    written = scoring.model_scoring(spark, data_dir, out_dir=str(tmp_path / "scores"))
    assert_same_rows(spark_rows(written, cols), rows)
    for r in expected:
        assert r["false_positives"] == r["pred_entities"] - r["exact_matches"] - r["partial_matches"]


def test_mention_matching(spark, data_dir):
    expected = []
    for s in brute.scored(data_dir):
        run, rec = s["a"]["run_name"], s["a"]["record_id"]
        for i, (t, x) in enumerate(s["gold"]):
            cls = "exact" if i in s["ge"] else "partial" if i in s["gp"] else "false_negative"
            expected.append((run, rec, "gold", i, t, x, cls, s["ge"].get(i, s["gp"].get(i))))
        for j, (t, x) in enumerate(s["pred"]):
            cls = "exact" if j in s["pe"] else "partial" if j in s["pp"] else "false_positive"
            expected.append((run, rec, "pred", j, t, x, cls, s["pe"].get(j, s["pp"].get(j))))
    assert_same_rows(spark_rows(scoring.mention_matching(spark, data_dir)), expected)


def test_corpus_and_per_type_scores(spark, data_dir):
    samples = brute.sample_scores(data_dir)
    by = defaultdict(list)
    for s in samples:
        by[s["run_name"]].append(s)
    expected = []
    for run, ss in by.items():
        t = sum(s["true_entities"] for s in ss)
        p = sum(s["pred_entities"] for s in ss)
        e = sum(s["exact_matches"] for s in ss)
        q = sum(s["partial_matches"] for s in ss)
        P, R = (e / p if p else 0.0), (e / t if t else 0.0)
        expected.append((run, len(ss), t, p, e, q, P, R, 2 * P * R / (P + R) if P + R else 0.0,
                         sum(s["precision_strict"] for s in ss) / len(ss),
                         sum(s["recall_strict"] for s in ss) / len(ss)))
    assert_same_rows(spark_rows(scoring.corpus_scores(spark, data_dir)), expected)

    g, p, e, q = Counter(), Counter(), Counter(), Counter()
    for s in brute.scored(data_dir):
        run = s["a"]["run_name"]
        for i, (t, _) in enumerate(s["gold"]):
            g[(run, t)] += 1
            e[(run, t)] += i in s["ge"]
            q[(run, t)] += i in s["gp"]
        for t, _ in s["pred"]:
            p[(run, t)] += 1
    rows = []
    for k in set(g) | set(p):
        P = e[k] / p[k] if p[k] else 0.0
        R = e[k] / g[k] if g[k] else 0.0
        rows.append((*k, g[k], p[k], e[k], q[k], P, R, 2 * P * R / (P + R) if P + R else 0.0))
    assert_same_rows(spark_rows(scoring.per_type_scores(spark, data_dir)), rows)


def test_type_confusion(spark, data_dir):
    c = Counter()
    for s in brute.scored(data_dir):
        fn = [m for i, m in enumerate(s["gold"]) if i not in s["ge"] and i not in s["gp"]]
        fp = [m for j, m in enumerate(s["pred"]) if j not in s["pe"] and j not in s["pp"]]
        by_text = defaultdict(list)
        for m in fp:
            by_text[m[1]].append(m)
        seen = Counter()
        for t, x in fn:
            k = seen[x]
            seen[x] += 1
            if k < len(by_text[x]):
                c[(s["a"]["run_name"], t, by_text[x][k][0])] += 1
    assert_same_rows(spark_rows(scoring.type_confusion(spark, data_dir)), [(*k, n) for k, n in c.items()])


def test_unscored_answers_partition_all_answers(spark, data_dir):
    kept = {a["answer_id"] for a in brute.kept_answers(data_dir)}
    gold = brute.gold_by_record(data_dir)
    expected = []
    for a in brute.table(data_dir, "model_answers"):
        if a["answer_id"] not in kept:
            reason = "superseded"
        elif a["record_id"] not in gold:
            reason = "no ner record"
        elif gold[a["record_id"]]["input"] is None:
            reason = "null input"
        else:
            continue
        expected.append((a["answer_id"], a["record_id"], a["run_name"], reason))
    assert_same_rows(spark_rows(scoring.unscored_answers(spark, data_dir)), expected)
    assert len(expected) + len(brute.sample_scores(data_dir)) == len(brute.table(data_dir, "model_answers"))


def largest_matching(gold, pred):
    """Size of a largest set of partial pairs, by trying to move earlier pairs on."""
    partner = {}

    def place(j, tried):
        for i, (t, x) in gold.items():
            if i not in tried and t == pred[j][0] and (x in pred[j][1] or pred[j][1] in x):
                tried.add(i)
                if i not in partner or place(partner[i], tried):
                    partner[i] = j
                    return True
        return False

    return sum(place(j, set()) for j in pred)


def test_max_partial_matching(spark, data_dir):
    expected = []
    for s in brute.scored(data_dir):
        left = [{k: m for k, m in enumerate(s[side]) if k not in s[paired]} for side, paired in (("gold", "ge"), ("pred", "pe"))]
        expected.append((s["a"]["run_name"], s["a"]["record_id"], len(s["ge"]), len(s["gp"]), largest_matching(*left)))
    assert_same_rows(spark_rows(scoring.max_partial_matching(spark, data_dir)), expected)


def test_max_partial_exceeds_one_round(spark):
    # Made-up answer: both predictions propose to the first gold mention, and one of them could take the second.
    mention = "array<struct<pos:int,type:string,text:string>>"
    row = [([(0, "t", "ab"), (1, "t", "bc")], [(0, "t", "abc"), (1, "t", "a")])]
    matched = match_mentions(spark.createDataFrame(row, f"gold {mention}, pred {mention}"))
    assert tuple(max_partial(matched, keys=()).first()) == (0, 1, 2)


def test_location_rate_markup_errors_and_showcase(spark, data_dir):
    scored = brute.scored(data_dir)
    pred, loc, ans, empty, bad = Counter(), Counter(), Counter(), Counter(), Counter()
    for s in scored:
        run = s["a"]["run_name"]
        ans[run] += 1
        empty[run] += s["answer"] == ""
        loose, parsed, dropped = brute.markup_health(s["answer"])
        bad[run] += loose != parsed or dropped > 0
        for _, x in s["pred"]:
            pred[run] += 1
            loc[run] += x in s["g"]["input"]
    assert_same_rows(spark_rows(scoring.mention_location_rate(spark, data_dir)),
                     [(r, pred[r], loc[r], loc[r] / pred[r] if pred[r] else None) for r in ans])
    assert_same_rows(spark_rows(scoring.answer_markup_errors(spark, data_dir)),
                     [(r, ans[r], empty[r], bad[r], bad[r] / ans[r]) for r in ans])
    run = min(ans, key=lambda r: (-ans[r], [-ord(ch) for ch in r]))
    colours = {r["type"]: r["color"] for r in brute.table(data_dir, "entity_types")}
    expected = []
    for s in scored:
        if s["a"]["run_name"] != run:
            continue
        inp = s["g"]["input"]
        for j, (t, x) in enumerate(s["pred"]):
            if x in inp:
                st = inp.find(x)
                expected.append((s["a"]["record_id"], s["a"]["answer_id"], j, t, x, colours.get(t), st,
                                 st + len(x), st / len(inp)))
    assert_same_rows(spark_rows(scoring.entity_showcase(spark, data_dir, run=run)), expected)
    most = max(ans, key=lambda r: (ans[r], r))
    default = scoring.entity_showcase(spark, data_dir)
    assert_same_rows(spark_rows(default), spark_rows(scoring.entity_showcase(spark, data_dir, run=most)))


def test_domain_scores(spark, data_dir):
    agg = defaultdict(lambda: [0, 0, 0, 0])
    samples = {(s["run_name"], s["record_id"]): s for s in brute.sample_scores(data_dir)}
    for s in brute.scored(data_dir):
        k = (s["a"]["run_name"], s["a"]["record_id"])
        for d in brute.domain_labels(s["g"]["domain"]):
            a = agg[(k[0], d)]
            a[0] += 1
            a[1] += samples[k]["true_entities"]
            a[2] += samples[k]["pred_entities"]
            a[3] += samples[k]["exact_matches"]
    expected = [(r, d, n, t, p, e, e / p if p else 0.0, e / t if t else 0.0) for (r, d), (n, t, p, e) in agg.items()]
    assert_same_rows(spark_rows(scoring.domain_scores(spark, data_dir)), expected)


def test_score_trend(spark, data_dir):
    import re
    runs = {r.run_name: r for r in scoring.corpus_scores(spark, data_dir).collect()}
    fams = defaultdict(list)
    for name, r in runs.items():
        fam, _, ck = name.partition("/")
        ck = ck or name
        m = re.search(r"(\d+)$", ck)
        fams[fam].append((int(m.group(1)) if m else None, ck, r))
    expected = []
    for fam, items in fams.items():
        items.sort(key=lambda t: (t[0] is None, t[0] or 0, t[1]))
        prev = None
        for step, ck, r in items:
            expected.append((fam, ck, step, r.micro_f1, None if prev is None else r.micro_f1 - prev))
            prev = r.micro_f1
    got = spark_rows(scoring.score_trend(spark, data_dir), ["family", "checkpoint", "step", "micro_f1", "delta_f1"])
    assert_same_rows(got, expected)


def test_run_comparison(spark, data_dir):
    by_run = defaultdict(dict)
    for s in brute.sample_scores(data_dir):
        by_run[s["run_name"]][s["record_id"]] = (2 * s["exact_matches"], s["true_entities"] + s["pred_entities"])

    def f1(pairs):
        hits, mentions = (sum(p[k] for p in pairs) for k in range(2))
        return hits / mentions if mentions else 0.0

    expected = []
    for a, b in combinations(sorted(by_run), 2):
        if shared := by_run[a].keys() & by_run[b].keys():
            own = [(f1([by_run[a][r]]), f1([by_run[b][r]])) for r in shared]
            expected.append((a, b, len(shared), f1([by_run[a][r] for r in shared]), f1([by_run[b][r] for r in shared]),
                             sum(x > y for x, y in own), sum(x < y for x, y in own), sum(x == y for x, y in own)))
    assert_same_rows(spark_rows(scoring.run_comparison(spark, data_dir)), expected)


def test_unseen_entity_recall(spark, data_dir):
    holders = defaultdict(set)
    for r in brute.ner_rows(data_dir):
        if r["source_split"] == "train":
            for m in brute.clean_mentions(r["output"]):
                holders[m].add(r["record_id"])
    gold, exact = Counter(), Counter()
    for s in brute.scored(data_dir):
        for i, m in enumerate(s["gold"]):
            key = (s["a"]["run_name"], bool(holders[m] - {s["a"]["record_id"]}))
            gold[key] += 1
            exact[key] += i in s["ge"]
    assert_same_rows(spark_rows(scoring.unseen_entity_recall(spark, data_dir)),
                     [(*k, n, exact[k], exact[k] / n) for k, n in gold.items()])


def test_many_mentions_are_matched_like_few(spark):
    """Made-up mentions: 3,000 a side with repeats, other types and texts within texts."""
    gold = [(f"t{k % 3}", f"name{k % 700}") for k in range(3000)]
    pred = [(f"t{k % 3}", f"name{k % 500}" + "x" * (k % 7 == 0)) for k in range(3000)]
    rows = [tuple([(i, *m) for i, m in enumerate(side)] for side in (gold, pred))]
    mention = "array<struct<pos:int,type:string,text:string>>"
    got = match_mentions(spark.createDataFrame(rows, f"gold {mention}, pred {mention}")).first()
    ge, pe, gp, pp = brute.match(gold, pred)
    assert [(m.exact, m.partial) for m in got.gold] == [(ge.get(i), gp.get(i)) for i in range(3000)]
    assert [(m.exact, m.partial) for m in got.pred] == [(pe.get(i), pp.get(i)) for i in range(3000)]
