"""Exact Jaccard join of word n-gram sets, and the groups that its links form.

1. Every text becomes a set of hashed runs of ``n`` words, with a bitmap
   signature. Equal sets go on as one.
2. Two sets that are similar enough share one of their rarest runs: of a set
   of size s, the rarest ``s - ceil(threshold * s) + 1`` are enough. Sets that
   share such a run and are of comparable size form a tile. Within a tile, the
   bits set in one signature but not in the other bound the overlap of two sets
   from above. A tile hands on only as many links as it takes to connect what
   passes this bound.
3. The whole sets of each connected group meet once, are held against the
   same bound and then intersected exactly.

A bounded table of counts by hash bucket tells rare runs from common ones, so
a passage that many documents share doesn't bring them all together. Tiles
and groups that are too large for a task are cut into blocks, and each pair of
blocks becomes a tile of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entiloom.llm import words as W
from entiloom.llm.bloom import with_possible
from entiloom.llm.components import components
from entiloom.llm.storage import ROW, row_in_file, stored, with_row_keys, without_rows
from entiloom.sources.tables import read_table

WORDS = 5
PERCENT = 80
BUCKETS = 1 << 16
TILE_SETS = 20_000
TILE_SHINGLES = 2_000_000


def shingle_sets(x: W.Texts, n: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct runs of ``n`` words, hashed. A shorter text is one run."""
    words = x.word_hashes()
    runs, first = x.runs(n, words)
    for k, count in enumerate(x.counts):
        if count >= n:
            yield np.unique(runs[first[k]: first[k + 1]])
        elif count:
            yield np.frombuffer(xxhash.xxh3_64_digest(words[x.first[k]: x.first[k + 1]].tobytes()), np.uint64)
        else:
            yield words[:0]


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with one hashed bit for each shingle, one to two times as many bits as shingles."""
    size = max(64, 1 << (len(shingles) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[shingles & np.uint64(size - 1)] = True
    return np.packbits(bits).view(np.uint64)


class Signatures:
    """Signatures of sets in comparable widths.

    Of two sets that may be linked, the larger has a signature of the same
    width or of twice the width; laying its halves over each other gives the
    signature it would have at the smaller width.
    """

    def __init__(self, size: np.ndarray, rows: list[np.ndarray]):
        self.size, self.width = size, np.array([len(r) for r in rows])
        self.at, self.bits = {}, {}
        for w in np.unique(self.width):
            own, double = np.flatnonzero(self.width == w), np.flatnonzero(self.width == 2 * w)
            wide = np.concatenate([rows[k] for k in double]).reshape(-1, 2, w) if len(double) else np.zeros((0, 2, w), np.uint64)
            self.bits[w] = np.concatenate([np.concatenate([rows[k] for k in own]).reshape(-1, w), wide[:, 0] | wide[:, 1]])
            self.at[w] = np.zeros(len(rows), np.int64)
            self.at[w][np.concatenate([own, double])] = np.arange(len(own) + len(double))

    def may_link(self, i: int, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether set ``i`` and each of the sets ``j``, none of them smaller, can overlap enough."""
        bits, at = self.bits[self.width[i]], self.at[self.width[i]]
        return self._enough(bits[at[i]], bits[at[j]], self.size[i], self.size[j], percent)

    def pairs_may_link(self, i: np.ndarray, percent: int) -> np.ndarray:
        """The same for each set of ``i`` and the one after it."""
        out = np.zeros(len(i), bool)
        near = 100 * self.size[i] >= percent * self.size[i + 1]
        for w in self.bits:
            k = np.flatnonzero(near & (self.width[i] == w))
            a, b = self.at[w][i[k]], self.at[w][i[k] + 1]
            out[k] = self._enough(self.bits[w][a], self.bits[w][b], self.size[i[k]], self.size[i[k] + 1], percent)
        return out

    @staticmethod
    def _enough(a, b, size_a, size_b, percent):
        most = np.minimum(size_a - np.bitwise_count(a & ~b).sum(-1, dtype=np.int64),
                          size_b - np.bitwise_count(b & ~a).sum(-1, dtype=np.int64))
        return 100 * most >= percent * (size_a + size_b - most)


def bucket_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How many runs of the corpus fall in each of BUCKETS hash buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, x in W.text_chunks(batch, "text", W.SPACED, lower=True):
                total += np.bincount((x.runs(n)[0] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    out = np.zeros(BUCKETS, np.int64)
    for bucket, total in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = total
    return out


def signed_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``set_id``, and ``signature`` and
    ``rarest``, its rarest runs. The last two are given once for equal sets of a batch."""
    counts = bucket_counts(docs, n)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for part, x in W.text_chunks(batch, "text", W.SPACED, lower=True):
                rows = []
                for s in shingle_sets(x, n):
                    size, key = len(s), set_id(s)
                    if not size or key in seen:
                        rows.append((size, key, None, None))
                        continue
                    seen.add(key)
                    rare = np.lexsort((s, counts[(s % np.uint64(BUCKETS)).astype(np.int64)]))
                    rows.append((size, key, signature(s).tobytes(),
                                 s[rare[: size + (-percent * size // 100) + 1]].view(np.int64)))
                size, key, bits, rarest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size, pa.int64()), pa.array(key, pa.int64()), pa.array(bits, pa.binary()),
                     pa.array(rarest, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "signature", "rarest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, set_id long, signature binary, rarest array<long>")


def in_blocks(df: DataFrame, tile: str, blocks) -> DataFrame:
    """Add ``first`` and ``second``: every pair of blocks of the tile that the row belongs to."""
    own = F.pmod(F.xxhash64("set_id"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    paired = df.withColumns({"_own": own, "_other": other})
    return paired.withColumns({"first": F.least("_own", "_other"), "second": F.greatest("_own", "_other")}).drop(
        "_own", "_other").repartition(tile, "first", "second").sortWithinPartitions(tile, "first", "second", "n_shingles", "set_id")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches cut between tiles, with the bounds of each tile; the first three columns name it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        names = [batch.column(k).to_numpy() for k in range(3)]
        change = np.flatnonzero(np.any([v[1:] != v[:-1] for v in names], axis=0))
        fresh = len(held) > 1 and any(held[-2].column(k)[-1].as_py() != names[k][0] for k in range(3))
        if not len(change) and not fresh:
            continue
        cut = int(change[-1]) + 1 if len(change) else 0
        held[-1] = batch.slice(0, cut)
        yield bounded(held)
        held = [batch.slice(cut)]
    if held:
        yield bounded(held)


def bounded(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    names = [table.column(k).to_numpy() for k in range(3)]
    change = np.flatnonzero(np.any([v[1:] != v[:-1] for v in names], axis=0)) + 1
    return table, np.concatenate([[0], change, [table.num_rows]])


def connect(signatures: Signatures, at: int, to: int, percent: int,
            exact: Callable[[int, int], bool] | None = None) -> Iterator[tuple[int, int]]:
    """Links that connect all linked sets among ``at`` to ``to``, which are in order of size."""
    size, group = signatures.size[at:to], np.arange(to - at)
    ends = np.searchsorted(size, 100 * size // percent, "right")
    for i in range(len(size) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1: ends[i]] != group[i])
        if len(others):
            for j in others[signatures.may_link(at + i, at + others, percent)]:
                if group[i] != group[j] and (exact is None or exact(at + i, at + j)):
                    group[group == group[j]] = group[i]
                    yield at + i, at + j


def possible_links(signed: DataFrame, percent: int) -> DataFrame:
    """Links ``a`` - ``b`` that connect all sets whose signatures allow enough overlap."""
    distinct = signed.where("rarest IS NOT NULL")
    by_size = Window.partitionBy("run").orderBy("n_shingles", "set_id")
    band = Window.partitionBy("run", "band")
    near_last = 100 * F.lag("n_shingles").over(by_size) >= percent * F.col("n_shingles")
    near_next = 100 * F.col("n_shingles") >= percent * F.lead("n_shingles").over(by_size)
    # Where the next larger set is too large for a link, a new band of sizes begins.
    neighbours = distinct.select("set_id", "n_shingles", F.explode("rarest").alias("run")).select(
        "*", F.coalesce(near_last, F.lit(False)).alias("near_last"), F.coalesce(near_next, F.lit(False)).alias("near_next")).where(
        "near_last OR near_next")
    tiles = neighbours.withColumn("band", F.count_if(~F.col("near_last")).over(by_size)).withColumns({
        "low": F.min("set_id").over(band), "high": F.max("set_id").over(band), "n": F.count(F.lit(1)).over(band),
        "all": F.bit_xor(F.xxhash64("set_id")).over(band)}).where("low < high")
    # Runs that the same sets share make one tile.
    tiles = tiles.select(F.xxhash64("low", "high", "n", "all").alias("tile"), "set_id", "n_shingles", "n").dropDuplicates(
        ["tile", "set_id"])
    signatures = distinct.groupBy("set_id").agg(F.first("signature").alias("signature"))
    blocked = in_blocks(tiles.join(signatures, "set_id"), "tile", F.ceil(F.col("n") / TILE_SETS))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_tiles(batches):
            ids = table.column("set_id").to_numpy()
            signatures = Signatures(table.column("n_shingles").to_numpy(),
                                    [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("signature")])
            rows = np.diff(bounds)
            pairs = bounds[:-1][rows == 2]
            pairs = pairs[signatures.pairs_may_link(pairs, percent)]
            found = [np.stack([pairs, pairs + 1], 1)]
            for at, to in zip(bounds[:-1][rows > 2], bounds[1:][rows > 2]):
                found.append(np.array(list(connect(signatures, at, to, percent)), np.int64).reshape(-1, 2))
            links = np.unique(np.sort(ids[np.concatenate(found)], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return blocked.select("tile", "first", "second", "set_id", "n_shingles", "signature").mapInArrow(link, "a long, b long")


def exact_links(docs: DataFrame, chosen: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that connect all sets of the same ``root`` which are similar enough.

    ``chosen`` names a document for each set: ``doc_id``, ``set_id``, ``root``.
    """

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in W.text_chunks(batch, "text", W.SPACED, lower=True):
                sets = list(shingle_sets(x, n))
                same = pa.array([set_id(s) == k for s, k in zip(sets, part.column("set_id").to_pylist())], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["root", "set_id", "blocks", "n_shingles", "shingles"]).filter(same)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_tiles(batches):
            ids = table.column("set_id").to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
            signatures = Signatures(table.column("n_shingles").to_numpy(), [signature(s) for s in sets])

            def similar(i: int, j: int) -> bool:
                a, b = sets[i], sets[j]
                both = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
                return 100 * both >= percent * (len(a) + len(b) - both)

            links = [(ids[i], ids[j]) for at, to in zip(bounds[:-1], bounds[1:])
                     for i, j in connect(signatures, at, to, percent, similar)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    blocks = chosen.groupBy("root").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("blocks"))
    possible = with_possible(docs.select("doc_id", "text"), "doc_id", chosen, "_possible").where("_possible")
    texts = possible.join(chosen.join(blocks, "root"), "doc_id").select("text", "root", "set_id", "blocks")
    sets = texts.mapInArrow(resolve, "root long, set_id long, blocks long, n_shingles long, shingles binary")
    blocked = in_blocks(sets, "root", F.col("blocks"))
    return blocked.select("root", "first", "second", "set_id", "n_shingles", "shingles").mapInArrow(link, "a long, b long")


def group_near_duplicates(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of runs of ``n`` words, A-Z in lower
    case, have a Jaccard similarity of at least ``percent`` %. The component
    is named by the smallest ``doc_id`` that links lead to. A text with fewer
    words is one run; a null text or one without words is linked with nothing.
    ``doc_id`` may be of any type that has an order, and must tell rows apart.
    """
    signed = stored(signed_sets(docs, n, percent), "signed-sets")
    named = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    candidates = components(possible_links(signed, percent)).withColumnRenamed("node", "set_id")
    groups = components(exact_links(docs, stored(named.join(candidates, "set_id"), "candidates"), n, percent))
    rooted = named.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_set = rooted.join(smallest, "root").select("set_id", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return signed.where("n_shingles > 0").join(of_set, "set_id").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def _named_row(key: Column) -> Column:
    """A row's id with a key that tells it apart. Structs are in the order of their fields: rows without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias(ROW))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word runs.

    Each row is grouped by itself, whatever its id; a group is named by the
    smallest id in it, and by null only if no row has one.
    """
    docs = read_table(spark, data_dir, "documents").select(_named_row(row_in_file()).alias("doc_id"), "text")
    groups = group_near_duplicates(docs, n=3, percent=90)
    return groups.select("doc_id.doc_id", "n_shingles", F.col("component_id.doc_id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates.

    One row of a group stays, also if its rows share an id or have none.
    """
    keyed = with_row_keys(docs)
    groups = group_near_duplicates(keyed.withColumn("doc_id", _named_row(F.col(ROW))))
    return without_rows(keyed, groups.where("doc_id != component_id").select(F.col("doc_id")[ROW].alias(ROW)))
