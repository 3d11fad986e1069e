"""Strict scoring of model answers against gold annotations.

Each kept answer is one row holding its gold and predicted mention arrays.
Matching runs inside the row with array functions: equal mentions meet by
sorting, and only what is left is compared, so no table of candidate pairs is
ever materialised:

1. exact: same type and text; the n-th gold occurrence of a (type, text)
   pairs with the n-th predicted one, by position;
2. partial, among the rest, in one round: each predicted mention proposes to
   its unpaired gold candidate (same type, one text containing the other)
   with the smallest position, and each gold mention accepts its proposer
   with the smallest position;
3. the rest are false positives (predicted) or false negatives (gold).

A partial match earns no strict credit and is not an error either:
false_positives = pred - exact - partial, false_negatives = gold - exact - partial.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entiloom.functions import markup, text
from entiloom.operators import answers as answer_ops
from entiloom.operators.asof import as_of
from entiloom.operators.profile import domain_labels
from entiloom.sources.workspace import cut_lineage

SIDE_GOLD = "gold"
SIDE_PRED = "pred"
EXACT = "exact"
PARTIAL = "partial"
FALSE_POSITIVE = "false_positive"
FALSE_NEGATIVE = "false_negative"


def latest_answers(answers: DataFrame) -> DataFrame:
    """One answer per (record_id, run_name): latest generated_at, then larger id.

    A partial aggregate keeps the winner map-side, so a hot record or run
    costs no shuffle beyond one row per key and map task.
    """
    best = F.max_by(F.struct("answer_id", "transcript"), F.struct("generated_at", "answer_id"))
    return answers.groupBy("record_id", "run_name").agg(best.alias("a")).select(
        "record_id", "run_name", "a.answer_id", "a.transcript"
    )


def gold_rows(ner: DataFrame) -> DataFrame:
    """One gold row per record: earliest arrival, then smaller shard file."""
    first = F.min_by(F.struct("input", "output", "domain", "shard_file"), F.struct("arrived_at", "shard_file"))
    return ner.groupBy("record_id").agg(first.alias("g")).select(
        "record_id", "g.input", "g.output", "g.domain", F.col("g.shard_file").alias("gold_shard_file")
    )


def score_inputs(answers: DataFrame, gold: DataFrame, specials: list[str]) -> DataFrame:
    """Answers joined to their gold row, with answer text and both mention arrays.

    ``gold`` is the output of ``gold_rows``; answers whose gold input is null
    or whose record has no gold row drop out.
    """
    joined = answers.join(gold.where(F.col("input").isNotNull()), "record_id")
    answer_text = F.coalesce(answer_ops.extract_answer(answer_ops.strip_tokens("transcript", specials)), F.lit(""))
    with_text = joined.withColumn("answer", answer_text)
    return with_text.withColumn("gold", markup.clean_mentions("output")).withColumn(
        "pred", markup.clean_mentions("answer"))


def scored_answers(answers: DataFrame, ner: DataFrame, markers: DataFrame) -> DataFrame:
    """Kept answers joined to their gold row, with answer text and mentions.

    Rows of records that no answer is about go before their texts are compared.
    """
    specials = answer_ops.marker_token_list(markers, special=True)
    answered = ner.join(answers.select("record_id"), "record_id", "left_semi")
    return score_inputs(latest_answers(answers), gold_rows(answered), specials).select(
        "run_name", "record_id", "answer_id", "input", "output", "domain", "answer", "gold", "pred")


def _contains_either(a: Column, b: Column) -> Column:
    return a.contains(b) | b.contains(a)


def _by_key(arr: str) -> Column:
    """Mentions in order of type and text, equal ones by position. No type holds a colon."""
    return F.array_sort(F.transform(arr, lambda m: F.struct(
        F.concat(m["type"], F.lit(":"), m["text"]).alias("key"), m["pos"].alias("pos"))))


def _numbered(arr: Column, side: int) -> Column:
    """``nth`` counts equal mentions of a side; only repeated ones need a look back."""
    def nth(m: Column, i: Column) -> Column:
        return F.when(F.get(arr, i - 1)["key"] == m["key"], i + 1 - F.array_position(arr["key"], m["key"])).otherwise(0)

    return F.transform(arr, lambda m, i: F.struct(
        m["key"].alias("key"), nth(m, i).alias("nth"), F.lit(side).alias("side"), m["pos"].alias("pos")))


def match_mentions(df: DataFrame, gold: str = "gold", pred: str = "pred") -> DataFrame:
    """Replace ``gold`` and ``pred`` with arrays of struct<pos, type, text,
    exact, partial> where ``exact`` / ``partial`` hold the partner's pos."""
    step = df.withColumns({"_g": _by_key(gold), "_p": _by_key(pred)})
    # In order of key and number, exact partners stand next to each other.
    both = F.array_sort(F.concat(_numbered(F.col("_g"), 0), _numbered(F.col("_p"), 1)))
    step = step.withColumn("_both", both)

    def partner(m: Column, i: Column) -> Column:
        other = F.get(F.col("_both"), i + 1 - 2 * m["side"])
        return F.when((other["key"] == m["key"]) & (other["nth"] == m["nth"]), other["pos"])

    # By side and position: the gold mentions, then the predicted ones.
    step = step.withColumn("_exact", F.array_sort(F.transform("_both", lambda m, i: F.struct(
        m["side"].alias("side"), m["pos"].alias("pos"), partner(m, i).alias("exact")))))

    def with_exact(arr: str, before: Column) -> Column:
        return F.transform(arr, lambda m, i: F.struct(
            m["pos"].alias("pos"), m["type"].alias("type"), m["text"].alias("text"),
            F.get(F.col("_exact"), before + i)["exact"].alias("exact")))

    step = step.withColumns({"_g1": with_exact(gold, F.lit(0)), "_p1": with_exact(pred, F.size(gold))})
    # Each unpaired prediction proposes to its earliest unpaired candidate.
    step = step.withColumn("_proposals", F.transform(F.filter("_p1", lambda p: p["exact"].isNull()), lambda p: F.struct(
        p["pos"].alias("pos"), F.array_min(F.transform(F.filter(
            "_g1", lambda g: g["exact"].isNull() & (g["type"] == p["type"]) & _contains_either(g["text"], p["text"])
        ), lambda g: g["pos"])).alias("target"))))

    def with_partial(arr: str, partial: Callable[[Column], Column]) -> Column:
        return F.transform(arr, lambda m: F.struct(
            m["pos"].alias("pos"), m["type"].alias("type"), m["text"].alias("text"), m["exact"].alias("exact"),
            F.when(m["exact"].isNull(), partial(m)).alias("partial")))

    # Each gold mention accepts its earliest proposer.
    proposals = F.col("_proposals")
    step = step.withColumn("_g2", with_partial("_g1", lambda g: F.get(
        proposals, F.array_position(proposals["target"], g["pos"]).cast("int") - 1)["pos"]))
    step = step.withColumn("_p2", with_partial("_p1", lambda p: F.get(
        F.col("_g2"), F.array_position(F.col("_g2")["partial"], p["pos"]).cast("int") - 1)["pos"]))
    return step.withColumns({gold: F.col("_g2"), pred: F.col("_p2")}).drop(
        "_g", "_p", "_both", "_exact", "_g1", "_p1", "_proposals", "_g2", "_p2")


def _count(arr: str, cond) -> Column:
    return F.size(F.filter(F.col(arr), cond)).cast("long")


def sample_scores(matched: DataFrame, carry: tuple[str, ...] = (),
                  keys: tuple[str, ...] = ("run_name", "record_id", "answer_id")) -> DataFrame:
    """The per-sample strict score table (plus any ``carry`` columns)."""
    exact = _count("gold", lambda g: g["exact"].isNotNull())
    partial = _count("gold", lambda g: g["partial"].isNotNull())
    true_n = F.size("gold").cast("long")
    pred_n = F.size("pred").cast("long")
    return matched.select(
        *keys, *carry,
        F.length("input").cast("long").alias("text_length"),
        true_n.alias("true_entities"), pred_n.alias("pred_entities"),
        exact.alias("exact_matches"), partial.alias("partial_matches"),
        (pred_n - exact - partial).alias("false_positives"),
        (true_n - exact - partial).alias("false_negatives"),
        F.coalesce(F.try_divide(exact.cast("double"), pred_n), F.lit(0.0)).alias("precision_strict"),
        F.coalesce(F.try_divide(exact.cast("double"), true_n), F.lit(0.0)).alias("recall_strict"),
    )


def _klass(m: Column, unpaired: str) -> Column:
    return (F.when(m["exact"].isNotNull(), F.lit(EXACT))
            .when(m["partial"].isNotNull(), F.lit(PARTIAL)).otherwise(F.lit(unpaired)))


def mention_classes(matched: DataFrame) -> DataFrame:
    """One row per gold or predicted mention with its class and partner."""
    def side(arr: str, name: str, unpaired: str) -> Column:
        return F.transform(arr, lambda m: F.struct(
            F.lit(name).alias("side"), m["pos"].alias("pos"), m["type"].alias("type"), m["text"].alias("text"),
            _klass(m, unpaired).alias("class"), F.coalesce(m["exact"], m["partial"]).alias("partner_pos")))
    both = F.concat(side("gold", SIDE_GOLD, FALSE_NEGATIVE), side("pred", SIDE_PRED, FALSE_POSITIVE))
    return matched.select("run_name", "record_id", F.explode(both).alias("m")).select(
        "run_name", "record_id", "m.side", "m.pos", "m.type", "m.text", "m.class", "m.partner_pos"
    )


def micro_scores(samples: DataFrame, by: list[str]) -> DataFrame:
    sums = samples.groupBy(*by).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("true_entities").alias("true_entities"),
        F.sum("pred_entities").alias("pred_entities"),
        F.sum("exact_matches").alias("exact_matches"),
        F.sum("partial_matches").alias("partial_matches"),
        F.avg("precision_strict").alias("mean_precision"),
        F.avg("recall_strict").alias("mean_recall"),
    )
    p = F.coalesce(F.try_divide(F.col("exact_matches").cast("double"), F.col("pred_entities")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("exact_matches").cast("double"), F.col("true_entities")), F.lit(0.0))
    return sums.withColumn("micro_precision", p).withColumn("micro_recall", r).withColumn(
        "micro_f1", F.coalesce(F.try_divide(2 * F.col("micro_precision") * F.col("micro_recall"),
                                            F.col("micro_precision") + F.col("micro_recall")), F.lit(0.0)))


def corpus_scores(samples: DataFrame) -> DataFrame:
    return micro_scores(samples, ["run_name"]).select(
        "run_name", "samples", "true_entities", "pred_entities", "exact_matches", "partial_matches",
        "micro_precision", "micro_recall", "micro_f1", "mean_precision", "mean_recall",
    )


def checkpoint_trend(run_scores: DataFrame) -> DataFrame:
    """Strict scores of each run family's checkpoints in step order.

    A run name ``family/checkpoint`` (e.g. ``sft-r32/ckpt-300``) gives the
    family and checkpoint; the step is the checkpoint's trailing number, and a
    checkpoint without one (such as ``final``) sorts last. ``delta_f1`` is the
    change of micro F1 from the previous checkpoint of the family. The input
    has one row per run, so the family window is small.
    """
    family = F.substring_index("run_name", "/", 1)
    checkpoint = F.substring_index("run_name", "/", -1)
    step = F.regexp_extract(checkpoint, r"(\d+)$", 1)
    out = run_scores.select(
        family.alias("family"), checkpoint.alias("checkpoint"),
        F.when(step != "", step.cast("long")).alias("step"),
        "samples", "micro_precision", "micro_recall", "micro_f1")
    w = Window.partitionBy("family").orderBy(F.asc_nulls_last("step"), "checkpoint")
    return out.withColumn("delta_f1", F.col("micro_f1") - F.lag("micro_f1").over(w))


def f1(exact: str, mentions: str) -> Column:
    """F1 from exact matches and the mentions of both sides; 0 without any mention."""
    return F.coalesce(F.try_divide(2.0 * F.col(exact), F.col(mentions)), F.lit(0.0))


def shared_records(samples: DataFrame) -> DataFrame:
    """One row per two runs and record that both answered, with their counts.

    ``samples`` has one row per run and record.
    """
    slim = samples.select("record_id", "run_name", F.col("exact_matches").alias("exact"),
                          (F.col("true_entities") + F.col("pred_entities")).alias("mentions"))
    a = cut_lineage(slim)
    b = a.select("record_id", *[F.col(c).alias(f"{c}_b") for c in a.columns[1:]])
    return a.join(b, "record_id").where(F.col("run_name") < F.col("run_name_b")).withColumnsRenamed(
        {"run_name": "run_a", "run_name_b": "run_b"})


def compare_runs(samples: DataFrame) -> DataFrame:
    """Every two runs on the records that both answered."""
    better = f1("exact", "mentions") - f1("exact_b", "mentions_b")
    sums = shared_records(samples).groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(c).alias(c) for c in ("exact", "mentions", "exact_b", "mentions_b")],
        F.count_if(better > 0).alias("better_a"), F.count_if(better < 0).alias("better_b"))
    return sums.select("run_a", "run_b", "records", f1("exact", "mentions").alias("f1_a"), f1("exact_b", "mentions_b").alias("f1_b"),
                       "better_a", "better_b", (F.col("records") - F.col("better_a") - F.col("better_b")).alias("ties"))


def scores_when_answered(answers: DataFrame, ner: DataFrame, specials: list[str]) -> DataFrame:
    """Every answer against the gold row that had been delivered last when it was generated.

    Of rows delivered at the same time, the one from the greatest shard file
    counts. Without any, ``shard_file`` and the gold counts are null.
    """
    answer_text = answer_ops.extract_answer(answer_ops.strip_tokens("transcript", specials))
    asked = answers.select("answer_id", "record_id", "run_name", "generated_at", markup.clean_mentions(answer_text).alias("pred"))
    delivered = ner.select("record_id", "arrived_at", "shard_file", markup.clean_mentions("output").alias("gold"))
    found = as_of(asked, delivered, "record_id", "generated_at", "arrived_at", ["shard_file", "gold"], "_current")
    gold = F.coalesce("_current.gold", F.array().cast(delivered.schema["gold"].dataType))
    there = F.col("_current").isNotNull()
    return match_mentions(found.withColumn("gold", gold)).select(
        "answer_id", "record_id", "run_name", F.col("_current.shard_file").alias("shard_file"),
        F.when(there, F.size("gold").cast("long")).alias("true_entities"), F.size("pred").cast("long").alias("pred_entities"),
        F.when(there, _count("gold", lambda g: g["exact"].isNotNull())).alias("exact_matches"))


def unseen_recall(mentions: DataFrame, training: DataFrame) -> DataFrame:
    """Strict recall per run, apart for gold mentions that other training records hold and those they don't.

    ``mentions`` comes from ``mention_classes``; ``training`` has ``record_id``,
    ``type`` and ``text`` of the training split's gold mentions.
    """
    # A mention occurs in another record unless its own is both the first and the last with it.
    known = training.groupBy("type", "text").agg(F.min("record_id").alias("_first"), F.max("record_id").alias("_last"))
    elsewhere = (F.col("_first") != F.col("record_id")) | (F.col("_last") != F.col("record_id"))
    return mentions.where(F.col("side") == SIDE_GOLD).join(known, ["type", "text"], "left").groupBy(
        "run_name", F.coalesce(elsewhere, F.lit(False)).alias("seen")).agg(
        F.count(F.lit(1)).alias("gold"), F.count_if(F.col("class") == EXACT).alias("exact"),
    ).withColumn("recall", F.col("exact") / F.col("gold"))


def per_type_scores(mentions: DataFrame) -> DataFrame:
    gold = F.col("side") == SIDE_GOLD
    agg = mentions.groupBy("run_name", "type").agg(
        F.count_if(gold).alias("gold"),
        F.count_if(~gold).alias("pred"),
        F.count_if(gold & (F.col("class") == EXACT)).alias("exact"),
        F.count_if(gold & (F.col("class") == PARTIAL)).alias("partial"),
    )
    p = F.coalesce(F.try_divide(F.col("exact").cast("double"), F.col("pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("exact").cast("double"), F.col("gold")), F.lit(0.0))
    return agg.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")), F.lit(0.0)))


def type_confusion(matched: DataFrame) -> DataFrame:
    """Pairs of unpaired gold and predicted mentions with equal text, by occurrence."""
    fn = F.filter("gold", lambda g: g["exact"].isNull() & g["partial"].isNull())
    fp = F.filter("pred", lambda p: p["exact"].isNull() & p["partial"].isNull())
    step = matched.select("run_name", fn.alias("fn"), fp.alias("fp"))

    def occ(arr: str) -> Column:
        return F.transform(arr, lambda m, i: F.struct(
            m["type"].alias("type"), m["text"].alias("text"),
            F.size(F.filter(F.slice(F.col(arr), 1, i), lambda x: x["text"] == m["text"])).alias("occ")))

    step = step.select("run_name", occ("fn").alias("fn"), occ("fp").alias("fp"))
    pairs = F.filter(F.transform("fn", lambda g: F.struct(
        g["type"].alias("gold_type"),
        F.try_element_at(F.transform(F.filter(F.col("fp"), lambda p: (p["text"] == g["text"]) & (p["occ"] == g["occ"])),
                                 lambda p: p["type"]), F.lit(1)).alias("pred_type"))),
        lambda x: x["pred_type"].isNotNull())
    return (step.select("run_name", F.explode(pairs).alias("x"))
            .groupBy("run_name", F.col("x.gold_type").alias("gold_type"), F.col("x.pred_type").alias("pred_type"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def _matching_sizes_fn():
    """The per-batch function for ``mapInPandas``, built as a closure so it is
    shipped to the Python workers by value (no package import needed there)."""

    def max_matching_size(adjacency) -> int:
        # Maximum bipartite matching by augmenting paths (Kuhn). `adjacency`
        # holds, per left vertex, the right vertices it may pair with; one
        # answer's mentions at a time, so the graph is small.
        if adjacency is None:
            return 0
        lists = [list(a) if a is not None else [] for a in adjacency]
        owner: dict[int, int] = {}

        def augment(start: int) -> bool:
            seen: set[int] = set()
            path = [(start, iter(lists[start]))]
            chosen: list[int] = []  # the right vertex that each step but the last went through
            while path:
                v = next((v for v in path[-1][1] if v not in seen), None)
                if v is None:
                    path.pop()
                    if chosen:
                        chosen.pop()
                    continue
                seen.add(v)
                chosen.append(v)
                if v not in owner:
                    owner.update({w: u for (u, _), w in zip(path, chosen)})
                    return True
                path.append((owner[v], iter(lists[owner[v]])))
            return False

        return sum(1 for u in range(len(lists)) if augment(u))

    def matching_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sizes = pdf["_adjacency"].map(max_matching_size).astype("int64")
            yield pdf.drop(columns=["_adjacency"]).assign(max_partial=sizes)

    return matching_sizes


def max_partial(matched: DataFrame, keys: tuple[str, ...] = ("run_name", "record_id")) -> DataFrame:
    """Per answer: exact and one-round partial counts and the size of a maximum
    one-to-one set of partial pairs among mentions left after exact pairs."""
    gold_left = F.filter("gold", lambda g: g["exact"].isNull())
    pred_left = F.filter("pred", lambda p: p["exact"].isNull())
    adjacency = F.transform(pred_left, lambda p: F.transform(
        F.filter(gold_left, lambda g: (g["type"] == p["type"]) & _contains_either(g["text"], p["text"])),
        lambda g: g["pos"]))
    slim = matched.select(
        *keys,
        F.size(F.filter("gold", lambda g: g["exact"].isNotNull())).cast("long").alias("exact_matches"),
        F.size(F.filter("gold", lambda g: g["partial"].isNotNull())).cast("long").alias("partial_matches"),
        adjacency.alias("_adjacency"),
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.schema.fields if f.name != "_adjacency")
    return slim.mapInPandas(_matching_sizes_fn(), f"{schema}, max_partial long")


def answer_markup_health(scored: DataFrame) -> DataFrame:
    """Per run: answers, empty answers, answers whose markup does not parse cleanly."""
    health = markup.markup_health("answer")
    bad = (health["loose"] != health["parsed"]) | (health["dropped"] > 0)
    return scored.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("answer") == "").alias("empty"),
        F.count_if(bad).alias("malformed"),
    ).withColumn("malformed_share", F.col("malformed") / F.col("answers"))


def location_rate(scored: DataFrame) -> DataFrame:
    """Per run: predicted mentions and how many occur in the gold input."""
    located = F.size(F.filter("pred", lambda p: F.instr(F.col("input"), p["text"]) > 0))
    return scored.groupBy("run_name").agg(
        F.sum(F.size("pred")).cast("long").alias("predicted"),
        F.sum(located).cast("long").alias("located"),
    ).withColumn("rate", F.try_divide(F.col("located").cast("double"), F.col("predicted")))


def domain_scores(matched: DataFrame) -> DataFrame:
    """Strict micro scores per run and gold domain label.

    The domain list travels with each scored answer, so the labels explode
    in place; no join back to the samples is needed.
    """
    samples = sample_scores(matched, carry=("domain",))
    per = samples.withColumn("domain", F.explode(domain_labels("domain")))
    return micro_scores(per, ["run_name", "domain"]).select(
        "run_name", "domain", "samples", "true_entities", "pred_entities", "exact_matches",
        "micro_precision", "micro_recall")


def unscored_answers(answers: DataFrame, ner: DataFrame) -> DataFrame:
    """Answers that scoring leaves out, each with the reason."""
    kept = answers.groupBy("record_id", "run_name").agg(
        F.max_by("answer_id", F.struct("generated_at", "answer_id")).alias("answer_id")).select("answer_id", F.lit(True).alias("_kept"))
    gold = ner.groupBy("record_id").agg(
        F.min_by(F.col("input").isNull(), F.struct("arrived_at", "shard_file")).alias("_null_input"))
    out = answers.select("answer_id", "record_id", "run_name").join(kept, "answer_id", "left").join(
        gold, "record_id", "left")
    reason = (F.when(F.col("_kept").isNull(), F.lit("superseded"))
              .when(F.col("_null_input").isNull(), F.lit("no ner record"))
              .when(F.col("_null_input"), F.lit("null input")))
    return out.select("answer_id", "record_id", "run_name", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def showcase(scored: DataFrame, types: DataFrame, run: Column | str) -> DataFrame:
    """Predicted mentions of one run's answers with colour and first offsets."""
    run_col = F.lit(run) if isinstance(run, str) else run
    lookup = types.agg(F.map_from_entries(F.collect_list(F.struct("type", "color")))).scalar()
    rows = scored.where(F.col("run_name") == run_col).select(
        "record_id", "answer_id", "input", F.explode("pred").alias("m"), lookup.alias("_colours"))
    start = F.instr(F.col("input"), F.col("m.text")) - 1
    return rows.select(
        "record_id", "answer_id", F.col("m.pos").alias("pos"), F.col("m.type").alias("type"),
        F.col("m.text").alias("text"), F.try_element_at(F.col("_colours"), F.col("m.type")).alias("color"),
        start.alias("start"), F.length("input").alias("_len"),
    ).where(F.col("start") >= 0).select(
        "record_id", "answer_id", "pos", "type", "text", "color", "start",
        (F.col("start") + F.length("text")).alias("end"),
        F.try_divide(F.col("start").cast("double"), F.col("_len")).alias("rel_start"))
