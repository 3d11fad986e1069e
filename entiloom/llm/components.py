"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entiloom.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node of the links ``a`` - ``b``; one root per component.

    In each round every node is merged into its smallest neighbour and links
    within a merged node go. Ids should be random, such as hashes: the number
    of rounds then grows with the logarithm of the longest path.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("into")), "merged")
        roots = stored(roots.join(into, F.col("root") == F.col("a"), "left").select(
            "node", F.coalesce("into", "root").alias("root")), "roots")
        at_b = into.select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        merged = links.join(into, "a").join(at_b, "b").select(
            F.least("into", "into_b").alias("a"), F.greatest("into", "into_b").alias("b"))
        links = stored(merged.where("a < b").distinct(), "links")
    return roots
