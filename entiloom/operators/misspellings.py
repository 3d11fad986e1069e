"""Rare names that differ from a frequent one by a single character.

Every name is listed once for each of its characters, with that character cut
out. Names that are equal after a cut in the same place differ by a replaced
character; a name that equals another one's cut lacks a character of it. Both
are equi-joins, so the work grows with the number of characters, not with the
number of pairs of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def misspelt(vocabulary: DataFrame, least_length: int = 4, times: int = 10) -> DataFrame:
    """Per (type, text) that may be misspelt: its ``mentions``, the ``likely_text`` and its ``likely_mentions``.

    ``vocabulary`` has ``type``, ``text`` and ``mentions``, one row per name.
    A name of at least ``least_length`` characters may misspell another one of
    its type that has at least ``times`` its mentions and differs by one
    character inserted, deleted or replaced. The most frequent such name is
    the likely one, then the smallest. Names that differ in a digit are
    different names.
    """
    def best(text: str | Column, mentions: str | Column) -> Column:
        return F.min_by(F.struct(F.col(text).alias("text"), F.col(mentions).alias("mentions")), F.struct(-F.col(mentions), F.col(text)))

    names = vocabulary.select("type", "text", "mentions")
    cut = names.withColumn("place", F.explode(F.sequence(F.lit(1), F.length("text")))).where(
        ~F.substring("text", F.col("place"), F.lit(1)).rlike("^[0-9]$")).withColumn(
        "rest", F.concat(F.substring("text", F.lit(1), F.col("place") - 1), F.substring("text", F.col("place") + 1, F.length("text"))))
    # A group has at most one name for each character there is.
    alike = Window.partitionBy("type", "place", "rest")
    replaced = cut.select("type", "text", "mentions", best("text", "mentions").over(alike).alias("likely"))
    # Cutting either of two equal neighbours gives the same rest; the repeated pair does no harm.
    longer = cut.select("type", F.col("rest").alias("text"), F.struct("text", "mentions").alias("longer"))
    pairs = names.join(longer, ["type", "text"])
    inserted = pairs.select("type", "longer.text", "longer.mentions", F.struct("text", "mentions").alias("likely"))
    deleted = pairs.select("type", "text", "mentions", F.col("longer").alias("likely"))
    found = replaced.unionByName(inserted).unionByName(deleted).where(
        (F.length("text") >= least_length) & (F.col("likely.mentions") >= times * F.col("mentions")))
    return found.groupBy("type", "text", "mentions").agg(best("likely.text", "likely.mentions").alias("likely")).select(
        "type", "text", "mentions", F.col("likely.text").alias("likely_text"), F.col("likely.mentions").alias("likely_mentions"))
