"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each classifier sees how
common telling terms are in a text and the probabilities of the categories
before it. Terms are whole words and the beginnings of words: an inflected or
compound form may be too rare to tell anything by itself.
In training those probabilities come from models that haven't seen the
document (out of fold), as they will for new documents.

The chain is fitted on at most ``LABELLED`` labelled documents, chosen by a
hash of their id; every document is then scored on its whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiloom.llm import words as W
from entiloom.llm.storage import stored
from entiloom.sources.tables import read_table

#: In the order of the chain: what the labels must say for a document to be in the category.
CATEGORIES = {"toxic": "toxic = 1", "toxic_junk": "toxic = 1 AND quality = 0"}
LABELLED = 16_000
FOLDS = 4
#: Lengths in bytes of the beginnings of words that count as terms.
BEGINNINGS = (4, 5, 6)
#: Terms of each category that its classifier may look at, and how many standard
#: errors their share in it must differ from their share elsewhere.
TELLING_TERMS = 256
LEAST_ERRORS = 6.0
PENALTY = 1.0
REJECTED_FROM = 0.5


def fit_linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression (the last one is the constant), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), PENALTY)
    penalty[-1] = 1e-3
    for _ in range(30):
        p = predict(x[:, :-1], w)
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -50, 50)))


def terms(x: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every term of the texts: number of the text, hash, and the share of the text's words that it is."""
    text, term = [x.text], [x.word_hashes()]
    for n in BEGINNINGS:
        long = np.flatnonzero(x.end - x.start >= n)
        text.append(x.text[long])
        term.append(x.hashes(x.start[long], x.start[long] + n) ^ np.uint64(n))
    of = np.concatenate(text)
    return of, np.concatenate(term), 1 / x.counts[of]


def features(text: np.ndarray, term: np.ndarray, share: np.ndarray, texts: int, vocabulary: np.ndarray) -> np.ndarray:
    """How common each term of the vocabulary is in each text, on a scale that sets rare apart from absent."""
    size = len(vocabulary)
    if not size:
        return np.zeros((texts, 0))
    at = np.minimum(np.searchsorted(vocabulary, term), size - 1)
    known = np.flatnonzero(vocabulary[at] == term)
    return np.log1p(1000 * np.bincount(text[known] * size + at[known], share[known], texts * size)).reshape(texts, size)


def fit_chain(x: np.ndarray, labels: np.ndarray) -> list[list[float]]:
    """The weights of each category's classifier. ``labels`` has a column for each category."""
    n, categories = labels.shape
    fold, weights = np.arange(n) % FOLDS, []
    for k in range(categories):
        y, unseen = labels[:, k], np.zeros(n)
        for f in range(FOLDS):
            unseen[fold == f] = predict(x[fold == f], fit_linear(x[fold != f], y[fold != f]))
        weights.append(fit_linear(x, y).tolist())
        x = np.column_stack([x, unseen])
    return weights


def telling_terms(sample: DataFrame, names: Sequence[str]) -> list[int]:
    """The terms whose presence differs most between each category and the rest.

    ``sample`` has ``text`` and a column of 0 or 1 for each of ``names``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.ALNUM, lower=True):
                text, term, _ = terms(x)
                order = np.lexsort((text, term))
                text, term = text[order], term[order]
                once = np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[: len(text)]
                found, at = np.unique(term[once], return_inverse=True)
                inside = [np.bincount(at, y.to_numpy()[text[once]], len(found)) for y in part.columns[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(at, minlength=len(found)).astype(float)),
                                                  *map(pa.array, inside)], ["term", "every", *names])

    n, *inside = sample.agg(F.count(F.lit(1)), *[F.sum(c) for c in names]).first()
    counts = sample.select("text", *names).mapInArrow(count, f"term long, every double, {', '.join(f'{c} double' for c in names)}").groupBy(
        "term").agg(*[F.sum(c).alias(c) for c in ("every", *names)])
    every, errors = F.col("every"), {}
    for c, total in zip(names, inside):
        share = (total or 0) / max(n, 1)
        errors[c] = F.abs(F.col(c) - share * every) / F.sqrt(every * share * (1 - share) * (1 - every / (n + 1)) + 1)
    telling = stored(counts.select("term", *[e.alias(c) for c, e in errors.items()]).where(
        " OR ".join(f"{c} >= {LEAST_ERRORS}" for c in names)), "telling-terms")
    best = [telling.where(F.col(c) >= LEAST_ERRORS).orderBy(F.desc(c), "term").limit(TELLING_TERMS).collect() for c in names]
    return sorted({row.term % (1 << 64) for rows in best for row in rows})


def train(docs: DataFrame, labels: DataFrame, categories: Mapping[str, str] = CATEGORIES) -> dict:
    """Fit the chain on labelled documents. Without any, no document is in a category.

    Returns the ``vocabulary`` of telling terms and each classifier's ``weights``.
    """
    flags = [F.coalesce(F.expr(rule), F.lit(False)).cast("double").alias(f"y{k}") for k, rule in enumerate(categories.values())]
    chosen = labels.join(docs.select("doc_id"), "doc_id", "left_semi").select("doc_id", *flags).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    names = [f"y{k}" for k in range(len(categories))]
    # At most LABELLED short rows are broadcast, and as many texts are kept.
    sample = stored(docs.select("text", "doc_id").join(F.broadcast(chosen), "doc_id").select("text", "doc_id", *names), "labelled")
    vocabulary = telling_terms(sample, names)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.ALNUM, lower=True):
                rows = features(*terms(x), part.num_rows, np.array(vocabulary, np.uint64))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", *names, "x"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(batches).sort_by("doc_id").combine_chunks()
            x = table.column("x").combine_chunks().flatten().to_numpy().reshape(table.num_rows, len(vocabulary))
            weights = fit_chain(x, np.stack([table.column(c).to_numpy() for c in names], 1))
            yield pa.RecordBatch.from_pydict({"weights": [json.dumps(weights)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = sample.mapInArrow(measure, f"doc_id {kind}, {', '.join(f'{c} double' for c in names)}, x array<double>")
    # One task fits the chain: LABELLED rows with a number for each telling term.
    fitted = measured.repartition(1).mapInArrow(fit, "weights string").first()
    return {"vocabulary": vocabulary, "weights": json.loads(fitted[0]) if fitted else [[0.0] * k + [-50.0] for k in range(len(names))]}


def probabilities(x: W.Texts, model: dict) -> np.ndarray:
    """How likely each text is in each category: a row for each text."""
    vocabulary = np.array(model["vocabulary"], np.uint64)
    seen = features(*terms(x), len(x.counts), vocabulary)
    for w in model["weights"]:
        seen = np.column_stack([seen, predict(seen, np.array(w))])
    return seen[:, len(vocabulary):]


def score(docs: DataFrame, model: dict, categories: Mapping[str, str] = CATEGORIES) -> DataFrame:
    """``doc_id``, the probability ``p_<category>`` of each category, and ``rejected``.

    A document is rejected if any category is likelier than not. Null and
    empty texts hold no telling terms and get the probability of such a text.
    """
    names = [f"p_{c}" for c in categories]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.ALNUM, lower=True):
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, probabilities(x, model).T)], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(chain, f"doc_id {kind}, {', '.join(f'{c} double' for c in names)}")
    return scored.withColumn("rejected", F.greatest(*names, F.lit(0.0)) >= REJECTED_FROM)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by category, and whether it is rejected."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, train(docs, read_table(spark, data_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that aren't rejected as toxic."""
    model = train(docs, read_table(spark, data_dir, "labels"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.ALNUM, lower=True):
                yield part.filter(pa.array((probabilities(x, model) < REJECTED_FROM).all(1)))

    return docs.mapInArrow(keep, docs.schema)
