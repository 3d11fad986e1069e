"""Approximate and exact frequency summaries of mention tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, value: str, log2_size: int = 14) -> DataFrame:
    """Exact row count and HyperLogLog distinct estimate of ``value`` per group.

    Sketches of ``2 ** log2_size`` entries count small groups exactly and stay
    well inside a 5% relative error for large ones. They are merged map-side,
    so a hot group costs no more than any other.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_size)), F.lit(0)).cast("double").alias("distinct_texts"),
    )


def frequent_items(df: DataFrame, group: str, item: str, phi: float = 0.001) -> DataFrame:
    """Items making up more than ``phi`` of their group's rows.

    Counts are exact (a partial-aggregated group-by), so every item above
    ``phi`` is returned and none below it; ``est_mentions`` equals the count.
    """
    per_item = df.groupBy(group, item).agg(F.count(F.lit(1)).alias("c"))
    per_group = per_item.groupBy(group).agg(F.sum("c").alias("type_mentions"))
    return (
        per_item.join(per_group, group)
        .where(F.col("c") > F.lit(phi) * F.col("type_mentions"))
        .select(group, item, "type_mentions", F.col("c").cast("double").alias("est_mentions"))
    )
