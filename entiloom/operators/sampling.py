"""Random samples of a fixed size from every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_groups(members: DataFrame, group: str, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """``n`` members of each group, or all if it has fewer; a member is a row of distinct ``keys``.

    A hash of seed and keys puts the members in a random order, and the first
    ``n`` are drawn. Every task keeps no more than ``n`` of a group before rows
    are shuffled. The same rows and seed give the same sample, however the
    rows are dealt. Null is a group of its own.
    """
    members = members.select(group, *keys).distinct()
    order = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), *keys), *keys)
    return members.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n).drop("_place")
