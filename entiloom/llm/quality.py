"""Quality rules: fixed limits on word counts and repetition, then robust outliers.

Every text is measured whole. Documents that pass the fixed limits are judged
against others of their language and source: a minimum-covariance-determinant
estimate describes the bulk of each group's transformed measurements, and
documents too far from it, by Mahalanobis distance, are rejected.

The estimates are found by concentration steps over all documents. A step
measures every document's distance from its group's centre, takes the nearest
share of each group and re-estimates centre and covariance from it, so one
group-by per step does the work however large a group is. Each group's
moments are blended with those of the whole corpus, weighted as
``PRIOR_DOCUMENTS`` documents, so that small groups need no rule of their own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entiloom.llm import words as W
from entiloom.llm.storage import ROW, stored, with_row_keys, without_rows
from entiloom.sources.tables import read_table

SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
#: Share of a group that is taken for its bulk: junk can hold up to nearly half of a group without entering it.
CORE = 0.5
#: How much wider a normal distribution in four dimensions is than its nearest half, in variance.
CORE_SCALE = 2.1
STEPS = 4
PRIOR_DOCUMENTS = 200
#: Least standard deviations of the measurements below, so that a measurement
#: that is nearly constant in a group doesn't reject the rare document with another value.
LEAST_SPREAD = (0.08, 0.5, 0.5, 0.05)
#: Squared distance beyond which a document is rejected: with four measurements,
#: about four normally distributed documents in 10 ** 9.
MAX_DISTANCE = 45.0
GROUP = ("lang", "source")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once, and which of them repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_of = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_of[order[1:]] = same
    any_of[order[:-1]] |= same
    return any_of, later


def count_features(x: W.Texts) -> dict[str, np.ndarray]:
    """The counts of COUNTS for each text."""
    n = len(x.counts)
    starts_char = np.concatenate([[0], np.cumsum((x.data & 0xC0) != 0x80)])
    out = {"n_words": x.counts,
           "word_chars": np.bincount(x.text, starts_char[x.end] - starts_char[x.start], n),
           "n_symbols": np.diff(np.searchsorted(np.flatnonzero(SYMBOL[x.data]), x.offsets))}
    breaks = np.flatnonzero(x.data == 0x0A)
    start = np.unique(np.concatenate([x.offsets[:-1], breaks + 1]))
    start = start[start < len(x.data)]
    end = np.minimum(np.append(breaks, len(x.data))[np.searchsorted(breaks, start)],
                     x.offsets[np.searchsorted(x.offsets, start, "right")])
    worded = np.searchsorted(x.start, end) > np.searchsorted(x.start, start)
    start, end = start[worded], end[worded]
    text = np.searchsorted(x.offsets, start, "right") - 1
    salt = W.mix(np.arange(1, n + 1).astype(np.uint64))
    out["n_dup_lines"] = np.bincount(text[repeated(x.hashes(start, end) ^ salt[text])[1]], minlength=n)
    runs, first = x.runs(WINDOW)
    of = np.repeat(np.arange(n), np.diff(first))
    at = (np.arange(len(runs)) - first[of] + x.first[of])[repeated(runs ^ salt[of])[0]]
    covered = np.zeros(len(x.start), bool)
    for k in range(WINDOW):
        covered[at + k] = True
    out["n_repeat_words"] = np.bincount(x.text[covered], minlength=n)
    return {k: v.astype(np.int64) for k, v in out.items()}


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and COUNTS of each document; a null text has no words.

    ``n_repeat_words`` counts the words in runs of three that the text holds
    more than once; ``n_dup_lines`` the lines with a word that equal an earlier one.
    """
    kept = ["doc_id", *GROUP]
    schema = ", ".join([f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} long" for c in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.SPACED):
                columns = {c: part.column(part.schema.get_field_index(c)) for c in kept}
                yield pa.RecordBatch.from_pydict(columns | {k: pa.array(v) for k, v in count_features(x).items()})

    return docs.select("text", *kept).mapInArrow(count, schema)


def _measurements() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words), F.log1p(100 * F.col("n_symbols") / words),
            F.log1p(F.col("n_dup_lines")), F.col("n_repeat_words") / words]


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(p) for b in range(a, p)]


def _estimates(core: DataFrame, p: int, least: np.ndarray) -> DataFrame:
    """Centre (m0..) and inverse covariance (i0_0..) of each group's core."""
    moments = stored(core.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f"x{k}").alias(f"s{k}") for k in range(p)],
        *[F.sum(F.col(f"x{a}") * F.col(f"x{b}")).alias(f"s{a}_{b}") for a, b in _pairs(p)]), "moments")
    total = moments.agg(*[F.sum(c).alias(c) for c in moments.columns[1:]]).first().asDict()
    share = PRIOR_DOCUMENTS / (total["n"] or 1)

    def invert(frames):
        for f in frames:
            blended = {c: f[c].to_numpy() + share * (total[c] or 0) for c in total}
            mean = [blended[f"s{k}"] / blended["n"] for k in range(p)]
            cov = np.empty((len(f), p, p))
            for a, b in _pairs(p):
                cov[:, a, b] = cov[:, b, a] = blended[f"s{a}_{b}"] / blended["n"] - mean[a] * mean[b]
            inverse = np.linalg.inv(CORE_SCALE * cov + np.diag(least ** 2))
            yield f[["_group"]].assign(**{f"m{k}": mean[k] for k in range(p)},
                                       **{f"i{a}_{b}": inverse[:, a, b] for a, b in _pairs(p)})

    schema = ["_group string"] + [f"m{k} double" for k in range(p)] + [f"i{a}_{b} double" for a, b in _pairs(p)]
    return moments.mapInPandas(invert, ", ".join(schema))


def robust_distances(rows: DataFrame, measurements: Sequence[Column], least_spread: Sequence[float],
                     keys: Sequence[str]) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance from the core of the row's group.

    Rows with a null key form groups of their own. The first core of a group
    is the share of its rows nearest to its medians.
    """
    p, columns = len(measurements), rows.columns
    least = np.array(least_spread)
    rows = rows.withColumns({f"x{k}": m.cast("double") for k, m in enumerate(measurements)}
                            | {"_group": F.to_json(F.struct(*keys))})

    def core(measured: DataFrame) -> DataFrame:
        limits = measured.groupBy("_group").agg(F.percentile_approx("distance", CORE, 1000).alias("_limit"))
        return measured.join(limits, "_group").where(F.col("distance") <= F.col("_limit"))

    medians = rows.groupBy("_group").agg(*[F.percentile_approx(f"x{k}", 0.5, 1000).alias(f"m{k}") for k in range(p)])
    off = [F.col(f"x{k}") - F.col(f"m{k}") for k in range(p)]
    nearest = core(rows.join(medians, "_group").withColumn(
        "distance", sum((off[k] / float(least[k])) ** 2 for k in range(p))))
    for _ in range(STEPS):
        distance = sum(off[a] * off[b] * F.col(f"i{a}_{b}") * (1 if a == b else 2) for a, b in _pairs(p))
        measured = rows.join(_estimates(nearest, p, least), "_group").withColumn("distance", distance)
        nearest = core(measured)
    return measured.select(*columns, "distance")


def judge(docs: DataFrame) -> DataFrame:
    """Measurements and verdict of every document.

    Returns ``doc_id``, ``lang``, ``source``, the COUNTS, ``base_failed``
    (too few words, or too many of them in repeated runs), ``distance`` (null
    if base_failed) and ``kept``. Documents that fail the fixed limits take no
    part in the estimates. Null and empty texts have no words and so fail.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = stored(measure(docs).withColumn("base_failed", failed), "quality-counts")
    judged = robust_distances(counted.where(~F.col("base_failed")), _measurements(), LEAST_SPREAD, GROUP)
    return judged.unionByName(counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))).withColumn(
        "kept", F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False)))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the form of running text, and the counts that decide it."""
    return judge(read_table(spark, data_dir, "documents"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    keyed = with_row_keys(docs)
    judged = judge(keyed.withColumn("doc_id", F.col(ROW)))
    return without_rows(keyed, judged.where("NOT kept").select(F.col("doc_id").alias(ROW)))
