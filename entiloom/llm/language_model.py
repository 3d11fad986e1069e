"""Word pair language model whose pair counts live in a log-frequency Bloom filter.

A pair that occurs c times is entered 1 + log2(c) times, rounded down, with a
number each time. A lookup asks for the pair with number 1, 2, and so on until
the filter says no, which tells how often the pair occurs to within a factor
of two. The filter holds no pairs, only bits: about two bytes for each.

The model is made and used in sections of the hash range. Each section has
exact counts of its words and a filter of its own, sized by the pairs that
fell into it, so filters grow with the corpus and keep their accuracy. As many
sections as fit into ``BROADCAST_BYTES`` are sent to the workers together. A
model that is larger is sent in portions, each for a scan of its own, and what
they find for each word is added up.

A corpus that holds the texts to learn from needs no scans for portions:
``score_corpus`` sends the distinct words and pairs of a few megabytes of text
to their sections, where they are counted, and the sections answer. What is
shuffled is in proportion to the corpus, however large the model gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entiloom.llm import words as W
from entiloom.llm.storage import ROW, row_in_file, stored, with_row_keys
from entiloom.sources.tables import read_table

BROADCAST_BYTES = 1 << 26
#: Text whose words and pairs make up about one section.
SECTION_BYTES = 1 << 22
#: Words that a task counts before it passes their counts on.
COUNTED_AT_ONCE = 1 << 21
#: Bits of the filter for each entry. An entry sets up to four, all in one 64-bit word, so that a lookup reads one word.
ENTRY_BITS = 14
#: Text of a corpus whose words and pairs are sent to the sections together.
ASKED_TOGETHER_BYTES = 1 << 23
#: Texts whose findings are added up together.
ADDED_AT_ONCE = 1000
#: How many occurrences of a word the prediction from single words is worth.
PRIOR = 256.0
#: Stands between texts: it ends one and comes before the first word of the next.
END = np.uint64(0x632BE59BD9B4E019)
SCORES = "n_tokens long, n_known long, base_score double, score double"
SECTION = "section int, tokens long, keys binary, counts binary, bits binary"


def _entries(keys: np.ndarray, level: int, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry number ``level`` of each key: its word in a filter of ``size`` words, and the bits it sets there."""
    h = W.mix(keys + np.array([level], np.uint64) * W.BASE)
    bits = np.zeros(len(h), np.uint64)
    for k in range(0, 24, 6):
        bits |= np.uint64(1) << ((h >> np.uint64(k)) & np.uint64(63))
    return ((h >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64), bits


def token_hashes(x: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and ends, those of each with the one before it, and where each text begins."""
    first = x.first + np.arange(len(x.first))
    tokens = np.full(first[-1], END)
    tokens[np.arange(len(x.text)) + x.text] = x.word_hashes()
    before = np.append(END, tokens[:-1])
    return tokens, W.mix(before * W.BASE + tokens), first


def _sections_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[at], np.add.reduceat(counts[order], at) if len(at) else np.zeros(0, np.int64)


def _joined(parts: pa.Table, column: str, kind: str = "<u8") -> np.ndarray:
    """The numbers of all rows of a binary column; counts become signed."""
    values = np.frombuffer(b"".join(parts.column(column).to_pylist()), kind)
    return values if column in ("words", "pairs") else values.astype(np.int64)


def _filter(pairs: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The filter of distinct pairs that occur ``m`` times each."""
    levels = np.frexp(m)[1]  # 1 + log2, rounded down
    field = np.zeros(-(-max(1, int(levels.sum())) * ENTRY_BITS // 64), np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, bits = _entries(pairs[levels >= level], level, np.uint64(len(field)))
        np.bitwise_or.at(field, at, bits)
    return field


def count_sections(texts: DataFrame, bits: int) -> DataFrame:
    """The model of ``text`` in 2 ** ``bits`` sections, one row each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            columns = []
            edges = np.arange(1 << bits)
            for keys in (np.concatenate(k) for k in zip(*held)):
                keys, counts = _counted(keys)
                cut = np.append(np.searchsorted(_sections_of(keys, bits), edges), len(keys))
                for values, kind in ((keys, "<u8"), (counts, "<u4")):
                    columns.append(pa.array([values[a:b].astype(kind).tobytes() for a, b in zip(cut, cut[1:])], pa.binary()))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(edges, pa.int32()), *columns], ["section", "words", "n", "pairs", "m"])

        for batch in batches:
            for _, x in W.text_chunks(batch, "text", W.SPACED, True):
                held.append(token_hashes(x)[:2])
                if sum(len(words) for words, _ in held) >= COUNTED_AT_ONCE:
                    yield passed_on()
        if held:
            yield passed_on()

    def build(key: tuple, parts: pa.Table) -> pa.Table:
        words, n = _counted(_joined(parts, "words"), _joined(parts, "n", "<u4"))
        field = _filter(*_counted(_joined(parts, "pairs"), _joined(parts, "m", "<u4")))
        return pa.table({"section": pa.array([key[0].as_py()], pa.int32()), "tokens": [int(n.sum())], "keys": [words.tobytes()],
                         "counts": [n.astype("<u4" if n.max(initial=0) < 1 << 32 else "<u8").tobytes()], "bits": [field.tobytes()]})

    partial = texts.select("text").mapInArrow(count, "section int, words binary, n binary, pairs binary, m binary")
    return partial.groupBy("section").applyInArrow(build, SECTION)


@dataclass
class Sections:
    """Neighbouring sections of a model, joined for lookups."""

    bits: int
    first: int
    keys: np.ndarray
    counts: np.ndarray
    field: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """How often each word occurs; 0 for those of other sections."""
        if not len(self.keys):
            return np.zeros(len(words), np.int64)
        distinct, of = np.unique(words, return_inverse=True)  # in order, neighbouring lookups meet in the cache
        at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
        return np.where(self.keys[at] == distinct, self.counts[at], 0).astype(np.int64)[of]

    def pair_levels(self, pairs: np.ndarray) -> np.ndarray:
        """How many numbered entries of each pair the filter has; 0 for those of other sections."""
        out, level = np.zeros(len(pairs), np.uint8), 1
        section = _sections_of(pairs, self.bits) - self.first
        left = np.flatnonzero((section >= 0) & (section < len(self.sizes)))
        left = left[self.sizes[section[left]] > 0]
        while len(left):
            of = section[left]
            at, bits = _entries(pairs[left], level, self.sizes[of])
            left = left[self.field[self.starts[of] + at] & bits == bits]
            out[left] = level
            level += 1
        return out


@dataclass
class LanguageModel:
    """A model's sections as a table, with its number of tokens and of distinct ones."""

    sections: DataFrame
    bits: int
    tokens: int
    distinct: int

    def portions(self, most_bytes: int) -> list[tuple[int, int]]:
        """First and end of consecutive sections, about equally large and of ``most_bytes`` at most (or one section)."""
        sizes = dict(self.sections.select("section", F.length("keys") + F.length("counts") + F.length("bits")).collect())
        total = sum(sizes.values())
        most_bytes, starts, held = min(most_bytes, total / (-(-total // most_bytes) or 1) + max(sizes.values(), default=0)), [0], 0
        for section in range(1 << self.bits):
            size = sizes.get(section, 0)
            if held and held + size > most_bytes:
                starts.append(section)
                held = 0
            held += size
        return list(zip(starts, [*starts[1:], 1 << self.bits]))

    def portion(self, first: int, end: int) -> Sections:
        found = self.sections.where(F.col("section").between(first, end - 1)).select("section", "keys", "counts", "bits").toArrow()
        found = found.sort_by("section").combine_chunks()
        sizes = np.zeros(end - first, np.int64)
        sizes[found.column("section").to_numpy() - first] = pc.binary_length(found.column("bits")).to_numpy() // 8

        keys, counts, fields = ([v.as_buffer() for v in found.column(c)] for c in ("keys", "counts", "bits"))
        # Counts take four bytes each, or eight in a section with a very frequent word.
        numbers = [np.frombuffer(c, f"<u{8 * len(c) // len(k)}") for k, c in zip(keys, counts) if len(k)]
        return Sections(self.bits, first, np.frombuffer(b"".join(keys), np.uint64), np.concatenate([np.zeros(0, np.uint32), *numbers]),
                        np.frombuffer(b"".join(fields), np.uint64), np.cumsum(sizes) - sizes, sizes.astype(np.uint64))


def _section_bits(size: int) -> int:
    return (size // SECTION_BYTES).bit_length()


def learn(texts: DataFrame) -> LanguageModel:
    """Count the words and word pairs of ``text``, A-Z in lower case; every text also has an end."""
    bits = _section_bits(texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0)
    sections = stored(count_sections(texts, bits), "language-model")
    tokens, distinct = sections.agg(F.sum("tokens"), F.sum(F.length("keys") / 8)).first()
    return LanguageModel(sections, bits, int(tokens or 0), int(distinct or 0))


def _sums(first: np.ndarray, n: np.ndarray, levels: np.ndarray, total: int) -> list[pa.Array]:
    """The columns of SCORES for texts that begin at ``first``, from how often each token and its pair occur."""
    single = (n + 1) / total
    before = np.append(0, n[:-1])
    before[first[:-1]] = n[first[1:] - 1]  # every text ends with the end
    # The middle of the counts that have so many entries; no pair is more frequent than its words.
    pair = np.where(levels > 0, 0.75 * np.exp2(levels.astype(float)) - 0.5, 0)
    pair = np.minimum(pair, np.minimum(n, before))
    return [pa.array(v) for v in (
        np.diff(first), np.add.reduceat(n > 0, first[:-1], dtype=np.int64), np.add.reduceat(np.log10(single), first[:-1]),
        np.add.reduceat(np.log10((pair + PRIOR * single) / (before + PRIOR)), first[:-1]))]


def score(texts: DataFrame, model: LanguageModel, most_bytes: int = BROADCAST_BYTES, key: str | None = None) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to the rows of ``texts``.

    ``base_score`` is the log10 probability of the text's tokens one by one,
    each having one occurrence more than counted; ``score`` is that of each
    token after the one before it. A pair's estimated count is completed with
    the single words' prediction, which weighs as much as ``PRIOR`` occurrences.
    A null or empty text has only its end. ``key`` may name a column that tells
    rows apart in every scan; without one, a large model has the rows numbered first.
    """
    total, context = model.tokens + model.distinct + 1, texts.sparkSession.sparkContext
    count_type = "<u4" if model.tokens < 1 << 32 else "<u8"

    def sums(first: np.ndarray, n: np.ndarray, levels: np.ndarray) -> list[pa.Array]:
        return _sums(first, n, levels, total)

    def look_up(portion: tuple[int, int], answer):
        sent = context.broadcast(model.portion(*portion))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, x in W.text_chunks(batch, "text", W.SPACED, True):
                    tokens, pairs, first = token_hashes(x)
                    found = answer(first, sent.value.word_counts(tokens), sent.value.pair_levels(pairs))
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], [*part.schema.names[:-1], *map(str, range(len(found)))])

        return run

    def with_found(df: DataFrame, run, found: str) -> DataFrame:
        """The other columns of ``df``, then those that ``run`` finds for its last one."""
        schema = StructType(df.schema.fields[:-1] + StructType.fromDDL(found).fields)
        return df.mapInArrow(_renamed(run, schema.names), schema)

    portions = model.portions(most_bytes)
    others = [c for c in texts.columns if c != "text"]
    if len(portions) == 1:
        return with_found(texts.select(*others, "text"), look_up(portions[0], sums), SCORES)
    keyed = texts if key else with_row_keys(texts)

    def by_token(first: np.ndarray, n: np.ndarray, levels: np.ndarray) -> list[pa.Array]:
        return [pa.array([v[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()) for v in (n.astype(count_type), levels)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ADDED_AT_ONCE):
                part = batch.slice(at, ADDED_AT_ONCE)
                rows = part.column(part.num_columns - 1).to_pylist()
                first = np.cumsum([0, *(len(found[0]["levels"]) for found in rows)])
                n, levels = np.zeros(first[-1], np.int64), np.zeros(first[-1], np.uint8)
                for found, a, b in zip(rows, first, first[1:]):
                    for f in found:
                        n[a:b] += np.frombuffer(f["n"], count_type).astype(np.int64)
                        levels[a:b] += np.frombuffer(f["levels"], np.uint8)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *sums(first, n, levels)], [*part.schema.names[:-1], *"0123"])

    # Every portion is looked up in a scan of its own. What it finds is mostly zeros, which take no room in the shuffle.
    row = key or ROW
    found = reduce(DataFrame.unionByName, [with_found(
        keyed.select(*dict.fromkeys([*others, row]), "text"), look_up(p, by_token), "n binary, levels binary") for p in portions])
    gathered = found.groupBy(F.col(row).alias("_key")).agg(
        *[F.first(c).alias(c) for c in others], F.collect_list(F.struct("n", "levels")).alias("found"))
    return with_found(gathered.drop("_key"), add_up, SCORES)


def _renamed(run, names: list[str]):
    """``run`` with its columns named as the result's are."""
    return lambda batches: (pa.RecordBatch.from_arrays(b.columns, names) for b in run(batches))


def _vocabulary_size(texts: DataFrame) -> tuple[int, int]:
    """Number of tokens of ``text``, and of distinct ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def passed_on() -> pa.RecordBatch:
            words, n = _counted(np.concatenate(held))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for _, x in W.text_chunks(batch, "text", W.SPACED, True):
                held.append(token_hashes(x)[0])
                if sum(map(len, held)) >= COUNTED_AT_ONCE:
                    yield passed_on()
        if held:
            yield passed_on()

    words = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    tokens, distinct = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    return tokens or 0, distinct


def _all_hashes(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``token_hashes`` of all rows together."""
    parts = [token_hashes(x) for batch in texts.to_batches() for _, x in W.text_chunks(batch, "text", W.SPACED, True)]
    tokens, pairs, first = zip(*parts)
    return np.concatenate(tokens), np.concatenate(pairs), np.cumsum(np.concatenate([[0], *map(np.diff, first)]))


def score_corpus(texts: DataFrame, learned: str, key: str) -> DataFrame:
    """Learn from the rows of ``texts`` for which the column ``learned`` is true, and score all rows.

    Adds the columns of ``score``, with the same values as with a model that
    ``learn`` makes, and ``train_tokens``, the number of tokens learned from.
    ``key`` names a column that tells rows apart in every scan.
    """
    size = F.octet_length("text").cast("long")
    all_bytes, learned_bytes = texts.agg(F.sum(size), F.sum(F.when(F.col(learned), size))).first()
    bits = _section_bits(learned_bytes or 0)
    tokens, distinct = _vocabulary_size(texts.where(learned))
    total, count_type = tokens + distinct + 1, "<u4" if tokens < 1 << 32 else "<u8"
    others = [c for c in texts.columns if c not in ("text", key)]
    # The words of a group are compared in order of their hashes, so it doesn't matter in which order its texts come.
    grouped = texts.select(F.pmod(F.xxhash64(key), F.lit((all_bytes or 0) // ASKED_TOGETHER_BYTES + 1)).alias("_group"), *others, "text")

    def ask(group: tuple, rows: pa.Table) -> pa.Table:
        words, pairs, first = _all_hashes(rows)
        counted = np.repeat(rows.column(learned).to_numpy(), np.diff(first))
        edges, columns = np.arange(1 << bits), []
        for keys in (words, pairs):
            keys, of = np.unique(keys, return_inverse=True)
            counts = np.bincount(of[counted], minlength=len(keys))
            cut = np.append(np.searchsorted(_sections_of(keys, bits), edges), len(keys))
            for values, kind in ((keys, "<u8"), (counts, "<u4")):
                columns.append(pa.array([values[a:b].astype(kind).tobytes() for a, b in zip(cut, cut[1:])], pa.binary()))
        return pa.table([pa.array(np.full(len(edges), group[0].as_py())), pa.array(edges, pa.int32()), *columns],
                        ["_group", "section", "words", "n", "pairs", "m"])

    def answer(section: tuple, asked: pa.Table) -> pa.Table:
        """Count a section's words and pairs in all groups, and tell each group what the model says of its own."""
        words, pairs = _joined(asked, "words"), _joined(asked, "pairs")
        seen, n = _counted(words, _joined(asked, "n", "<u4"))
        kept, m = _counted(pairs, _joined(asked, "m", "<u4"))
        field = _filter(kept[m > 0], m[m > 0])
        model = Sections(bits, section[0].as_py(), seen, n, field, np.zeros(1, np.int64), np.array([len(field)], np.uint64))
        columns = []
        for keys, found in ((asked.column("words"), model.word_counts(words).astype(count_type)), (asked.column("pairs"), model.pair_levels(pairs))):
            ends = np.cumsum(pc.binary_length(keys).to_numpy() // 8)
            columns.append(pa.array([found[a:b].tobytes() for a, b in zip(np.append(0, ends), ends)], pa.binary()))
        return pa.table([asked.column("_group"), asked.column("section"), *columns], ["_group", "section", "n", "levels"])

    def finish(rows: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("section")
        words, pairs, first = _all_hashes(rows)
        n = _joined(found, "n", count_type)[np.unique(words, return_inverse=True)[1]]
        levels = np.frombuffer(b"".join(found.column("levels").to_pylist()), np.uint8)[np.unique(pairs, return_inverse=True)[1]]
        return pa.table([*(rows.column(c) for c in others), *_sums(first, n, levels, total)], names)

    schema = StructType([texts.schema[c] for c in others] + StructType.fromDDL(SCORES).fields)
    names = schema.names
    asked = grouped.groupBy("_group").applyInArrow(ask, "_group long, section int, words binary, n binary, pairs binary, m binary")
    answers = asked.groupBy("section").applyInArrow(answer, "_group long, section int, n binary, levels binary")
    scored = grouped.groupBy("_group").cogroup(answers.groupBy("_group")).applyInArrow(finish, schema)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is to a model of the documents that aren't held out.

    A checksum of its id decides whether a document is held out; documents
    without an id are learned from.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 7 == 2).alias("held_out"), "text",
        row_in_file().alias(ROW))
    scored = score_corpus(docs.withColumn("learned", ~F.col("held_out")), "learned", ROW)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
