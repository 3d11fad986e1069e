"""Exact top-k inner products by the threshold algorithm.

Vectors and queries are dealt into blocks, and each pair of blocks is searched
on its own. A block keeps one list per dimension, sorted by component. A query
reads its lists from their best ends at the same pace and scores every vector
it meets. No vector further down can score more than the components just read
would together; once that can't reach the k-th best score, the block is done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entiloom.llm.storage import stored
from entiloom.sources.tables import read_table

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
FIRST_DEPTH = 16


def usable(vector: Column) -> Column:
    """Whether the vector has components, and all of them are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


class SortedLists:
    """The vectors of a block (rows of ``x``), sorted by each component."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        order = np.argsort(ids, kind="stable")  # ties then go to the smaller id
        self.ids, self.x = ids[order], x[order]
        self.rising = np.argsort(self.x, axis=0, kind="stable")
        self.falling = self.rising[::-1]

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``own_id``."""
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query <= 0)
        seen = self.ids == own_id
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, depth = 0, FIRST_DEPTH
        while at < len(self.ids):
            to = min(at + depth, len(self.ids))
            met = np.zeros(len(self.ids), bool)
            met[self.falling[at:to, up]] = True
            met[self.rising[at:to, down]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.x[new] @ query])
            keep = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[keep], scores[keep]
            bound = query[up] @ self.x[self.falling[to - 1, up], up] + query[down] @ self.x[self.rising[to - 1, down], down]
            if len(rows) == k and scores[-1] > bound:
                break
            at, depth = to, 2 * depth
        return self.ids[rows], scores


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best matches.

    ``vectors`` has ``vec_id`` and an array of integers, ``vector``. Rows where
    ``is_query`` holds are searched for among all rows but those of the same
    id. Vectors are compared with those of equal length. Ties go to the smaller id.
    Rows without an id can't be named as a match and take no part.
    """
    vectors = stored(vectors.where("vec_id IS NOT NULL").select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("query")), "vectors")
    total, queries = vectors.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, query_blocks = -(-total // BLOCK_VECTORS) or 1, -(-queries // BLOCK_QUERIES) or 1
    place = F.xxhash64("vec_id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    searched = vectors.withColumn("query", F.lit(False)).withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn(
        "query_block", every(query_blocks))
    asked = vectors.where("query").withColumn("block", every(blocks)).withColumn(
        "query_block", F.pmod(place, F.lit(query_blocks)).cast("int"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, query = table.column("vec_id").to_numpy(), table.column("query").to_numpy()
        x = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        lists = SortedLists(ids[~query], x[~query])
        found = [(i, *lists.best(q, i, k)) for i, q in zip(ids[query], x[query])]
        none = [np.zeros(0, np.int64)]
        return pa.table({"query_id": np.concatenate(none + [np.full(len(v), i) for i, v, _ in found]),
                         "vec_id": np.concatenate(none + [v for _, v, _ in found]),
                         "score": np.concatenate(none + [s for _, _, s in found])})

    both = searched.unionByName(asked).withColumn("length", F.size("vector"))
    best = both.groupBy("length", "block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, by inner product in steps of 1/1024."""
    rows = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    return top_matches(rows.select("vec_id", steps.alias("vector")), F.col("vec_id") % 100 == 0, 10)
