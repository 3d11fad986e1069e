"""Data-quality profiles of a multi-task or NER corpus.

Percentages divide by a total attached through a scalar subquery or an
equi-join on the grouping key, never through a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entiloom.functions import text
from entiloom.operators.ordering import with_positions

NULL_LABEL_ARRAY = "array<string>"


def domain_labels(domain: str | Column = "domain") -> Column:
    """Distinct labels of a row's domain list; ``[null]`` for a null or empty list."""
    d = text.col_(domain)
    return F.when(F.coalesce(F.size(d), F.lit(0)) > 0, F.array_distinct(d)).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def percent(part: str | Column, whole: str | Column) -> Column:
    return F.try_divide(text.col_(part).cast("double") * 100.0, text.col_(whole))


def share(part: str | Column, whole: str | Column) -> Column:
    return F.coalesce(F.try_divide(text.col_(part).cast("double"), text.col_(whole)), F.lit(0.0))


def source_distribution(df: DataFrame, column: str = "other") -> DataFrame:
    """Rows per non-null source, ranked by rows then source."""
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    ranked = with_positions(counted.withColumn("_fewer", -F.col("rows")), ["_fewer", column], "rank", unique=True)
    return ranked.select(column, "rows", (F.col("rank") + 1).cast("int").alias("rank"))


def domain_distribution(df: DataFrame, domain: str = "domain") -> DataFrame:
    """Rows per domain label and percentage of all rows."""
    total = df.select(F.count(F.lit(1))).scalar()
    per = df.select(F.explode(domain_labels(domain)).alias("domain")).groupBy("domain").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per.select("domain", "rows", percent("rows", total).alias("percent"))


def field_completeness(df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group and field: non-null values, rows and percentage."""
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"), *[F.count(F.col(f)).alias(f) for f in fields]
    )
    long = counts.unpivot([*by, "total"], list(fields), "field", "present")
    return long.select(*by, "field", F.col("present").cast("long"), "total",
                       percent("present", "total").alias("percent"))


def markup_conformance(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Marked outputs, rows and percentage per group."""
    return df.groupBy(*by).agg(
        F.count_if(text.has_markup("output")).alias("marked"), F.count(F.lit(1)).alias("total")
    ).withColumn("percent", percent("marked", "total"))


def task_distribution(df: DataFrame) -> DataFrame:
    """Rows per (source_split, task name) and share of the split's rows."""
    per = df.groupBy("source_split", "task_name_in_eng").agg(F.count(F.lit(1)).alias("rows"))
    totals = per.groupBy("source_split").agg(F.sum("rows").alias("_split_rows"))
    return per.join(totals, "source_split").select(
        "source_split", "task_name_in_eng", "rows", share("rows", "_split_rows").alias("share")
    )


def shard_inventory(df: DataFrame, task: str = text.NER_TASK) -> DataFrame:
    """Per shard file: rows, task rows, whether it holds any, arrival span."""
    return df.groupBy("shard_file").agg(
        F.min("source_split").alias("source_split"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(text.is_ner("task_name_in_eng", task)).alias("ner_rows"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    ).select("shard_file", "source_split", "rows", "ner_rows", (F.col("ner_rows") > 0).alias("has_ner"),
             "first_arrival", "last_arrival")


def merge_audit(df: DataFrame, new_file: str | Column, task: str = text.NER_TASK) -> DataFrame:
    """One row: existing NER rows, new shard rows, kept shard rows, merged rows."""
    is_new = F.coalesce(F.col("shard_file") == (F.lit(new_file) if isinstance(new_file, str) else new_file), F.lit(False))
    ner = text.is_ner("task_name_in_eng", task)
    return df.agg(
        F.count_if(~is_new & ner).alias("existing_rows"),
        F.count_if(is_new).alias("shard_rows"),
        F.count_if(is_new & ner).alias("kept_rows"),
    ).withColumn("merged_rows", F.col("existing_rows") + F.col("kept_rows"))


def quality_report(ner: DataFrame, split: Column) -> DataFrame:
    """Long table (split, section, item, count, total, percent) of a NER corpus."""
    base = ner.select(split.alias("split"), "instruction", "input", "output", "domain")
    rows = base.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("instruction").alias("instruction"),
        F.count("input").alias("input"),
        F.count("output").alias("output"),
        F.count_if(text.has_markup("output")).alias("braces"),
    )
    totals = rows.select("split", F.col("rows").alias("total"))
    fixed = rows.select(
        "split",
        F.explode(F.array(
            F.struct(F.lit("rows").alias("section"), F.lit("all").alias("item"), F.col("rows").alias("count")),
            F.struct(F.lit("fields").alias("section"), F.lit("instruction").alias("item"), F.col("instruction").alias("count")),
            F.struct(F.lit("fields").alias("section"), F.lit("input").alias("item"), F.col("input").alias("count")),
            F.struct(F.lit("fields").alias("section"), F.lit("output").alias("item"), F.col("output").alias("count")),
            F.struct(F.lit("markup").alias("section"), F.lit("braces").alias("item"), F.col("braces").alias("count")),
        )).alias("r"),
    ).select("split", "r.section", "r.item", "r.count")
    domains = (
        base.select("split", F.explode(domain_labels("domain")).alias("item"))
        .groupBy("split", "item").agg(F.count(F.lit(1)).alias("count"))
        .select("split", F.lit("domain").alias("section"), "item", "count")
    )
    return fixed.unionByName(domains).join(totals, "split").select(
        "split", "section", "item", "count", "total", percent("count", "total").alias("percent")
    )


def domain_split_overlap(ner: DataFrame) -> DataFrame:
    """Per domain label: rows and share in the train and valid shards."""
    labelled = ner.select("source_split", F.explode(domain_labels("domain")).alias("domain"))
    per = labelled.groupBy("domain").agg(
        F.count_if(F.col("source_split") == "train").alias("train_rows"),
        F.count_if(F.col("source_split") == "valid").alias("validation_rows"),
    )
    sizes = ner.agg(
        F.count_if(F.col("source_split") == "train").alias("n_train"),
        F.count_if(F.col("source_split") == "valid").alias("n_valid"),
    )
    n_train = sizes.select("n_train").scalar()
    n_valid = sizes.select("n_valid").scalar()
    return per.select(
        "domain", "train_rows", "validation_rows",
        share("train_rows", n_train).alias("train_share"),
        share("validation_rows", n_valid).alias("validation_share"),
    )


def placeholder_share(ner: DataFrame, split: Column) -> DataFrame:
    """Per split and domain label: buildable rows and how many of them get a
    placeholder response because their output carries no markup."""
    buildable = text.has_markup("output") | F.col("input").isNotNull()
    rows = ner.where(buildable).select(split.alias("split"), F.explode(domain_labels("domain")).alias("domain"),
                                       (~text.has_markup("output")).alias("_placeholder"))
    return rows.groupBy("split", "domain").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_placeholder").alias("placeholders"),
    ).withColumn("placeholder_share", F.col("placeholders") / F.col("records"))


def quality_totals(ner: DataFrame, split: Column) -> DataFrame:
    """Rows, inputs and marked outputs by split, source and domain label, with all subtotals.

    ``all_splits``, ``all_sources`` and ``all_domains`` tell a subtotal from
    the group of rows that lack the value. A row counts under each of its
    labels, and once in totals over domains. The rows are read once: totals
    over splits and sources are summed up from the finer counts.
    """
    everywhere = F.struct(F.lit(True).alias("all_domains"), F.lit(None).cast("string").alias("domain"))
    labels = F.transform(domain_labels("domain"), lambda d: F.struct(F.lit(False).alias("all_domains"), d.alias("domain")))
    rows = ner.select(split.alias("split"), "other", "input", text.has_markup("output").alias("_marked"),
                      F.explode(F.concat(labels, F.array(everywhere))).alias("_label")).select("*", "_label.*")
    fine = rows.groupBy("split", "other", "all_domains", "domain").agg(
        F.count(F.lit(1)).alias("rows"), F.count("input").alias("inputs"), F.count_if("_marked").alias("marked"))
    domain = ["all_domains", "domain"]
    levels = [[*domain, "split", "other"], [*domain, "split"], [*domain, "other"], domain]
    return fine.groupingSets(levels, *domain, "split", "other").agg(
        (F.grouping("split") == 1).alias("all_splits"), (F.grouping("other") == 1).alias("all_sources"),
        *[F.sum(c).alias(c) for c in ("rows", "inputs", "marked")],
    ).select("all_splits", "all_sources", "all_domains", "split", "other", "domain", "rows", "inputs", "marked",
             percent("marked", "rows").alias("marked_percent"))
