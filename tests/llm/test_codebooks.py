"""Vector codes against Lloyd's algorithm in plain NumPy."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from entiloom.llm.codebooks import compress, compressed_vectors, learn_codebooks
from entiloom.sources.tables import read_table


def plain_codes(rows):
    """Code and error by id, error by label and the hash of the codebooks."""
    kept = sorted((r.vec_id, r.label, [math.floor(4096 * x) for x in r.embedding]) for r in rows
                  if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding))
    parts = np.array([x for _, _, x in kept]).reshape(len(kept), 8, -1).transpose(1, 0, 2)
    books = parts[:, :16].copy()

    def assign():
        squared = ((parts[:, :, None] - books[:, None]) ** 2).sum(3)
        return squared.argmin(2), squared.min(2).sum(0)

    for _ in range(6):
        entry, _ = assign()
        for p, e in np.ndindex(books.shape[:2]):
            if (entry[p] == e).any():
                members = parts[p][entry[p] == e]
                books[p, e] = members.sum(0) // len(members)
    entry, error = assign()
    labels = {}
    for (_, label, _), e in zip(kept, error):
        labels[label] = labels.get(label, 0) + int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((i, "".join(f"{e:02x}" for e in entry[:, k]), int(error[k]), labels[label], digest) for k, (i, label, _) in enumerate(kept))


def test_all_embeddings(spark, data_dir):
    assert sorted(map(tuple, compressed_vectors(spark, data_dir).collect())) == plain_codes(read_table(spark, data_dir, "embeddings").collect())


def test_owners_keep_their_parts_over_many_rounds(spark, monkeypatch):
    monkeypatch.setattr("entiloom.llm.codebooks.OWNED_PARTS", 100)
    vectors = spark.range(500).select(F.col("id").alias("vec_id"), F.expr("transform(sequence(1, 4), k -> int(pmod(hash(id, k), 99)))").alias("vector"))
    many = learn_codebooks(vectors, parts=2, entries=4, rounds=7)
    monkeypatch.setattr("entiloom.llm.codebooks.OWNED_PARTS", 10 ** 6)
    assert (many == learn_codebooks(vectors, parts=2, entries=4, rounds=7)).all()


def test_odd_rows(spark):
    rows = [(None, [1.0] * 8, 1), (1, None, 1), (2, [0.5] * 7 + [float("nan")], 1), (3, [0.5] * 7 + [None], 1), (4, [], None),
            (5, [0.25] * 5, None), (5, [0.25] * 5, 2), (6, [1e30] * 8, 2)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    got = compress(docs).collect()
    assert sorted(r.vec_id or 0 for r in got) == [0, 4, 5, 5, 6]
    assert all(r.error == 0 and len(r.code) == 16 for r in got)
    assert compress(docs.limit(0)).count() == 0
