"""What several checkpoints agree on, record by record, without looking at gold annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS = "array<struct<type: string, text: string>>"


def checkpoint_agreement(scored: DataFrame) -> DataFrame:
    """Per record that two or more runs answered: the entities that most answers hold, and how many are disputed.

    ``scored`` comes from ``scored_answers``. An entity repeated in an answer
    is voted on repeat by repeat. Those that don't occur in the input are left out.
    """
    answers = scored.groupBy("record_id").agg(F.count(F.lit(1)).alias("answers")).where("answers > 1")
    held = scored.select("record_id", "run_name", "input", F.explode("pred").alias("m")).where(F.col("input").contains(F.col("m.text")))
    repeats = held.groupBy("record_id", "run_name", "m.type", "m.text").agg(F.count(F.lit(1)).cast("int").alias("n"))
    votes = repeats.withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("n")))).groupBy("record_id", "type", "text", "nth").agg(
        F.count(F.lit(1)).alias("votes"))
    most = 2 * F.col("votes") > F.col("answers")
    items = votes.join(answers, "record_id").groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.when(most, F.struct("type", "text")))).alias("agreed"), F.count_if(~most).alias("disputed"))
    agreed, disputed = F.coalesce("agreed", F.array().cast(ITEMS)), F.coalesce("disputed", F.lit(0).cast("long"))
    return answers.join(items, "record_id", "left").select(
        "record_id", "answers", agreed.alias("agreed"), disputed.alias("disputed"),
        F.coalesce(F.try_divide(F.size(agreed).cast("double"), F.size(agreed) + disputed), F.lit(1.0)).alias("agreement"))
