"""Reviews of annotations, labels, agreement and tool calls against plain Python."""

import json
from collections import Counter, defaultdict

from entiloom.operators.tool_calls import faulty_calls
from entiloom.plans import entities, scoring
from tests import brute
from tests.compare import assert_same_rows, spark_rows


def pieces_of(output):
    """(start, text, type) of mentions and of the stretches between them."""
    out, done = [], 0
    for m in brute.STRICT.finditer(output or ""):
        kind, text = m[1].strip(), m[2].strip()
        if kind and text:
            out += [(done, output[done: m.start()], None), (m.start(), text, kind)]
            done = m.end()
    return [*out, (done, (output or "")[done:], None)] if out else []


def annotated_rows(data_dir):
    rows = {(r["record_id"], r["shard_file"]): r for r in brute.ner_rows(data_dir)}
    return {k: (r, pieces_of(r["output"])) for k, r in rows.items() if brute.clean_mentions(r["output"])}


def test_annotation_review(spark, data_dir):
    mentions = Counter((x, t) for r in brute.ner_rows(data_dir) for t, x in brute.clean_mentions(r["output"]))
    usual = {}
    for (text, kind), n in sorted(mentions.items(), key=lambda m: (-m[1], m[0][1])):
        usual.setdefault(text, kind)
    lengths, expected = sorted({len(t) for t in usual}, reverse=True), []
    for key, (_, pieces) in annotated_rows(data_dir).items():
        for start, text, kind in pieces:
            if kind is not None:
                expected += [(*key, start, "other type", text, kind, usual[text])] if usual[text] != kind else []
                continue
            at = 0
            while at < len(text):
                known = next((text[at: at + n] for n in lengths if at + n <= len(text) and text[at: at + n] in usual), None)
                expected += [(*key, start + at, "unmarked", known, None, usual[known])] if known else []
                at += len(known or "x")
    cols = ["record_id", "shard_file", "start", "reason", "text", "type", "usual_type"]
    assert_same_rows(spark_rows(entities.annotation_review(spark, data_dir), cols), expected)


def test_sequence_labels(spark, data_dir):
    expected = []
    for key, (r, pieces) in annotated_rows(data_dir).items():
        plain, given = "".join(t for _, t, _ in pieces), r["input"]
        if given is None or plain.strip() != given.strip():
            continue
        tags = [tag for _, t, kind in pieces for tag in (["O"] * len(t) if kind is None else [f"B-{kind}"] + [f"I-{kind}"] * (len(t) - 1))]
        lead = len(plain) - len(plain.lstrip())
        before = len(given) - len(given.lstrip())
        inner = tags[lead: lead + len(given.strip())]
        expected.append((*key, r["source_split"], list(given), ["O"] * before + inner + ["O"] * (len(given) - before - len(inner))))
    assert expected
    assert_same_rows(spark_rows(entities.sequence_labels(spark, data_dir)), expected)


def test_checkpoint_agreement(spark, data_dir):
    answers = defaultdict(list)
    for s in brute.scored(data_dir):
        seen = Counter()
        for m in s["pred"]:
            if m[1] in s["g"]["input"]:
                seen[m] += 1
        answers[s["a"]["record_id"]].append({(*m, k) for m, n in seen.items() for k in range(n)})
    expected = []
    for record, held in answers.items():
        if len(held) > 1:
            votes = Counter(item for items in held for item in items)
            agreed = sorted(i[:2] for i, n in votes.items() if 2 * n > len(held))
            expected.append((record, len(held), agreed, len(votes) - len(agreed), len(agreed) / len(votes) if votes else 1.0))
    assert_same_rows(spark_rows(scoring.checkpoint_agreement(spark, data_dir)), expected)


def json_object(text):
    def refuse(_):
        raise ValueError

    try:
        value = json.loads(text, parse_constant=refuse)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_tool_calls_of_all_kinds(spark):
    # Calls and signatures are made up for the test.
    calls = [("f", '{"a": 1}'), ("f", '{"b": null}'), ("f", "{}"), ("f", "[1]"), ("f", '{"a": NaN}'), ("f", None), ("F", "{}"), (None, "{}"), None, ("g", "{}")]
    turns = spark.createDataFrame([(1, 0, calls), (1, 0, calls)], "conv_id int, turn int, tool_calls array<struct<name:string, arguments:string>>")
    tools = ['{"function": {"name": "f", "parameters": {"required": ["a"]}}}', '{"name": "f", "parameters": {"required": ["b"]}}', '{"name": "g"}', "[]", "x"]
    found = faulty_calls(turns, spark.createDataFrame([(1, t) for t in tools], "conv_id int, tool_json string"))
    assert {r.call_pos: r.reason for r in found.collect()} == {
        2: "missing argument", 3: "bad arguments", 4: "bad arguments", 5: "bad arguments", 6: "not offered", 7: "not offered"}
