"""Plain-Python versions of the jobs, written straight from their rules.

They load whole tables with pandas and loop row by row; tests compare the
Spark jobs against them on small tables.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq

NER = "named_entity_recognition"
LOOSE = re.compile(r"\{\{([^:]+):")
STRICT = re.compile(r"\{\{([^:{}]+):([^{}]*)\}\}")
PLACEHOLDER = "未找到实体标注。原始文本："


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def val(x):
    """None for pandas missing values, the value otherwise."""
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    try:
        if pd.isna(x) is True:
            return None
    except (TypeError, ValueError):
        pass
    return x


def table(data_dir: str, name: str) -> list[dict]:
    """Rows as dicts: null is None, NaN stays a float NaN."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def ner_rows(data_dir: str) -> list[dict]:
    return [r for r in table(data_dir, "task_rows") if r["task_name_in_eng"] == NER]


def marked(output) -> bool:
    return output is not None and "{{" in output and "}}" in output


def core_of(instruction):
    if instruction is None:
        return None
    if len(instruction) > 500:
        return instruction.split("\n", 1)[0]
    return instruction


def response_of(r) -> str:
    if marked(r["output"]):
        return r["output"]
    return PLACEHOLDER + (r["input"] if r["input"] is not None else "None")[:100] + "..."


def instruction_records(data_dir: str) -> list[dict]:
    out = []
    for r in ner_rows(data_dir):
        if r["input"] is None and not marked(r["output"]):
            continue
        core = core_of(r["instruction"])
        resp = response_of(r)
        out.append({
            "split": {"train": "train", "valid": "validation"}.get(r["source_split"], r["source_split"]),
            "record_id": r["record_id"], "shard_file": r["shard_file"],
            "instruction": (core or "")[:300] if core is not None else "",
            "input": r["input"], "output": resp,
            "text": f"### 指令：{core if core is not None else 'None'}\n\n### 输入："
                    f"{r['input'] if r['input'] is not None else 'None'}\n\n### 输出：{resp}",
            "domain": r.get("domain"),
        })
    return out


def chat_prompt(inp) -> str:
    return ("<|im_start|>system\n你是一个专业的中文命名实体识别助手。<|im_end|>\n<|im_start|>user\n"
            "请识别以下文本中的实体：\n\n" + (inp if inp is not None else "None")
            + "\n\n格式：{实体类型: 实体}<|im_end|>\n<|im_start|>assistant\n")


def clean_mentions(text) -> list[tuple[str, str]]:
    if text is None:
        return []
    out = []
    for t, x in STRICT.findall(text):
        t, x = t.strip(), x.strip()
        if t and x:
            out.append((t, x))
    return out


def markup_health(text) -> tuple[int, int, int]:
    loose = text.count("{{")
    raw = STRICT.findall(text)
    dropped = sum(1 for t, x in raw if not t.strip() or not x.strip())
    return loose, len(raw), dropped


def domain_labels(domain) -> list:
    if domain is None or len(domain) == 0:
        return [None]
    seen = []
    for d in domain:
        d = val(d)
        if d not in seen:
            seen.append(d)
    return seen


def specials(data_dir: str) -> list[str]:
    m = load(data_dir, "marker_tokens")
    return sorted(m[m.special]["token"].tolist(), key=len, reverse=True)


def all_markers(data_dir: str) -> list[str]:
    return sorted(load(data_dir, "marker_tokens")["token"].tolist(), key=lambda t: (-len(t), t))


def strip_specials(text, toks):
    if text is None:
        return None
    for t in toks:
        text = text.replace(t, "")
    return text


def answer_of(stripped):
    if stripped is None:
        return None
    return stripped.rsplit("assistant", 1)[-1].strip()


def tokenize(text: str, markers: list[str]) -> list[str]:
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        hit = next((m for m in markers if text.startswith(m, i)), None)
        if hit:
            out.append(hit)
            i += len(hit)
        elif ch.isascii() and ch.isalnum():
            j = i
            while j < n and text[j].isascii() and text[j].isalnum():
                j += 1
            out.append(text[i:j])
            i = j
        elif ch in " \t\r\n":
            i += 1
        else:
            out.append(ch)
            i += 1
    return out


def match(gold: list[tuple[str, str]], pred: list[tuple[str, str]]):
    """Per mention partner dicts for the exact-then-one-round-partial rule."""
    g_exact, p_exact = {}, {}
    occ_g, occ_p = defaultdict(list), defaultdict(list)
    for i, m in enumerate(gold):
        occ_g[m].append(i)
    for j, m in enumerate(pred):
        occ_p[m].append(j)
    for m, gs in occ_g.items():
        for gi, pj in zip(gs, occ_p.get(m, [])):
            g_exact[gi] = pj
            p_exact[pj] = gi
    target = {}
    for j, (pt, px) in enumerate(pred):
        if j in p_exact:
            continue
        cands = [i for i, (gt, gx) in enumerate(gold)
                 if i not in g_exact and gt == pt and (px in gx or gx in px)]
        if cands:
            target[j] = min(cands)
    g_partial, p_partial = {}, {}
    for i in range(len(gold)):
        if i in g_exact:
            continue
        props = [j for j, t in target.items() if t == i]
        if props:
            g_partial[i] = min(props)
            p_partial[min(props)] = i
    return g_exact, p_exact, g_partial, p_partial


def kept_answers(data_dir: str) -> list[dict]:
    ans = table(data_dir, "model_answers")
    best = {}
    for a in ans:
        k = (a["record_id"], a["run_name"])
        if k not in best or (a["generated_at"], a["answer_id"]) > (best[k]["generated_at"], best[k]["answer_id"]):
            best[k] = a
    return list(best.values())


def gold_by_record(data_dir: str) -> dict:
    gold = {}
    for r in ner_rows(data_dir):
        k = r["record_id"]
        if k not in gold or (r["arrived_at"], r["shard_file"]) < (gold[k]["arrived_at"], gold[k]["shard_file"]):
            gold[k] = r
    return gold


def scored(data_dir: str) -> list[dict]:
    gold = gold_by_record(data_dir)
    toks = specials(data_dir)
    out = []
    for a in kept_answers(data_dir):
        g = gold.get(a["record_id"])
        if g is None or g["input"] is None:
            continue
        text = answer_of(strip_specials(a["transcript"], toks))
        text = "" if text is None else text
        gm, pm = clean_mentions(g["output"]), clean_mentions(text)
        ge, pe, gp, pp = match(gm, pm)
        out.append({"a": a, "g": g, "answer": text, "gold": gm, "pred": pm,
                    "ge": ge, "pe": pe, "gp": gp, "pp": pp})
    return out


def sample_scores(data_dir: str) -> list[dict]:
    out = []
    for s in scored(data_dir):
        t, p = len(s["gold"]), len(s["pred"])
        e, q = len(s["ge"]), len(s["gp"])
        out.append({
            "run_name": s["a"]["run_name"], "record_id": s["a"]["record_id"], "answer_id": s["a"]["answer_id"],
            "text_length": len(s["g"]["input"]), "true_entities": t, "pred_entities": p,
            "exact_matches": e, "partial_matches": q, "false_positives": p - e - q, "false_negatives": t - e - q,
            "precision_strict": e / p if p else 0.0, "recall_strict": e / t if t else 0.0,
        })
    return out


def resolve_log(data_dir: str) -> dict:
    log = table(data_dir, "train_log")
    out = {}
    groups = defaultdict(list)
    for r in log:
        groups[(r["run_id"], r["step"])].append(r)
    for k, es in groups.items():
        tr = [e for e in es if e["learning_rate"] is not None]
        ev = [e for e in es if e["eval_loss"] is not None]
        if not tr and not ev:
            continue
        lt = max(tr, key=lambda e: e["logged_at"]) if tr else None
        le = max(ev, key=lambda e: e["logged_at"]) if ev else None
        la = max(tr + ev, key=lambda e: e["logged_at"])

        def distinct(entries):
            return len({tuple(sorted((kk, repr(vv)) for kk, vv in e.items())) for e in entries})

        out[k] = {"run_id": k[0], "step": k[1], "epoch": la["epoch"],
                  "train_loss": lt["train_loss"] if lt else None, "eval_loss": le["eval_loss"] if le else None,
                  "learning_rate": lt["learning_rate"] if lt else None, "grad_norm": lt["grad_norm"] if lt else None,
                  "relogged": distinct(tr) >= 2 or distinct(ev) >= 2}
    return out
