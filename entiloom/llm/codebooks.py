"""Short codes for vectors, from codebooks learned over all of them.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position. The codebooks come from
Lloyd's algorithm with resident members: a part lives with the owner of its
position, entry and salt. In every round the owners sum up the parts that live
with them, which gives the new entries. Each part then compares them where it
is, and only parts that now belong to another entry are shuffled. Salts spread
an entry over several owners, however many parts it attracts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entiloom.llm.storage import stored
from entiloom.sources.tables import read_table
from entiloom.sources.workspace import cut_lineage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components count in steps of one over this.
STEPS = 4096
#: Components beyond this many steps count as this many, so that no distance overflows.
MOST_STEPS = 1 << 25
#: Below this, sums of squares are exact in floating point.
EXACT_STEPS = 1 << 20
#: About how many parts a task owns.
OWNED_PARTS = 1 << 15
#: Rounds after which the parts are written: a lost executor then costs a few rounds at most, and plans stay short.
ROUNDS_A_CHECKPOINT = 3
LABEL_SALTS = 16
OWNER = ("position", "entry", "salt")


def usable(vector: Column) -> Column:
    """Whether there is a vector and all its components are finite numbers."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def in_steps(vector: Column) -> Column:
    """Components as whole steps, rounded down."""
    most = F.lit(float(MOST_STEPS))
    return F.transform(vector, lambda x: F.floor(F.greatest(-most, F.least(most, STEPS * x.cast("double")))).cast("int"))


def rows_of(arrays: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` numbers each as the rows of a matrix."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equally near ones, and its squared distance."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if largest < EXACT_STEPS else np.int64
    x, e = parts.astype(kind), entries.astype(kind)
    squared = (x * x).sum(1)[:, None] - 2 * (x @ e.T) + (e * e).sum(1)
    best = squared.argmin(1)
    return best, squared[np.arange(len(x)), best].astype(np.int64)


def _nearest_entry(books: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def entry(position: pa.Array, part: pa.Array) -> pa.Array:
        at, parts = position.to_numpy(), rows_of(part, books.shape[2])
        out = np.zeros(len(at), np.int32)
        for p in np.unique(at):
            out[at == p] = nearest(parts[at == p], books[p])[0]
        return pa.array(out)

    return entry("position", "part")


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The mean of each entry's members, rounded down; an entry without members stays."""
    sums = members.groupBy("position", "entry").agg(
        F.count(F.lit(1)), *[F.sum(F.get("part", F.lit(k)).cast("long")) for k in range(books.shape[2])])
    out = books.copy()
    for position, entry, n, *total in sums.collect():  # at most one row for each entry
        out[position, entry] = np.array(total) // n
    return out


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of the integer vectors in ``vector``, as an array by position, entry and component.

    They start as the vectors with the smallest ``vec_id`` (rows without one
    come last). Shorter vectors count as filled up with zeros. Without rows
    the codebooks have no entries.
    """
    total, longest = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, -(-(longest or 0) // parts))
    whole = F.concat("vector", F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("vector")))
    first = vectors.select("vec_id", whole.alias("vector")).orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries)
    books = np.array([r.vector for r in first.collect()], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    if not total:
        return books
    tasks = -(-total * parts // OWNED_PARTS)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda k: F.slice("vector", k * width + 1, width))
    state = vectors.select(whole.alias("vector")).select(
        F.posexplode(pieces).alias("position", "part"), F.lit(-1).alias("entry"),
        F.pmod(F.monotonically_increasing_id(), F.lit(tasks)).cast("int").alias("salt"))
    before = None
    for k in range(rounds):
        state = state.withColumn("next", _nearest_entry(books))
        state = cut_lineage(state) if (k + 1) % ROUNDS_A_CHECKPOINT == 0 else state.persist(StorageLevel.MEMORY_AND_DISK)
        stay = state.where("next = entry").drop("next")
        move = state.where("next <> entry").withColumn("entry", F.col("next")).drop("next").repartition(tasks, *OWNER)
        members = stay.unionByName(move) if k else move  # at first, every part goes to its owner
        books = _updated(members, books)
        if before is not None:
            before.unpersist()
        before, state = state, members
    before.unpersist()
    return books


def encode(rows: DataFrame, books: np.ndarray, vector: str = "vector") -> DataFrame:
    """Add ``code`` (two hex digits for each part) and ``error``, the squared distance from the entries it names."""
    parts, _, width = books.shape

    @F.arrow_udf("struct<code: string, error: long>")
    def codes(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        x = np.zeros((len(vectors), parts * width), np.int64)
        x[np.arange(parts * width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        found = [nearest(x[:, p * width: (p + 1) * width], books[p]) for p in range(parts)]
        code = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in code], pa.string()),
                                           pa.array(sum(error for _, error in found))], ["code", "error"])

    return rows.withColumn("_found", codes(vector)).withColumns({"code": F.col("_found.code"), "error": F.col("_found.error")}).drop("_found")


def codebooks_hash(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of each usable vector, and the hash of the codebooks.

    Rows whose vector is null or holds null or non-finite components are left
    out. Rows that share an id or have none are coded each by itself.
    """
    kept = stored(rows.where(usable(F.col(vector))).select("vec_id", "label", in_steps(F.col(vector)).alias("vector")), "vectors")
    books = learn_codebooks(kept)
    return stored(encode(kept, books).select(
        "vec_id", "label", "code", "error", F.lit(codebooks_hash(books)).alias("codebooks_sha256")), "codes")


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over the rows with the same label, nulls together.

    Sums are joined back by label and salt, so that a frequent label spreads
    over many tasks. A sum beyond 64 bits is null.
    """
    sums = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1)))).withColumnRenamed("label", "_label")
    salted = coded.withColumn("_salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(LABEL_SALTS)).cast("int"))
    return salted.join(sums, ["_salt"]).where(F.col("label").eqNullSafe(F.col("_label"))).drop("_salt", "_label")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings and what they lose, by row and by label."""
    return with_label_error(compress(read_table(spark, data_dir, "embeddings"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
