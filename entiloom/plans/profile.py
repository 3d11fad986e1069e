"""Profiling jobs over the raw task rows and the NER corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from entiloom.functions import text
from entiloom.operators import profile, records
from entiloom.operators.corpus import last_delivered_file
from entiloom.plans.records import ner_rows, task_rows

FIELDS = ["task_name_in_eng", "other", "instruction", "input", "output"]


def merge_audit(spark: SparkSession, data_dir: str, new_file: str | None = None) -> DataFrame:
    """Row counts of merging one shard file into the corpus of the others.

    ``new_file`` defaults to the shard file delivered last.
    """
    rows = task_rows(spark, data_dir)
    return profile.merge_audit(rows, last_delivered_file(rows).scalar() if new_file is None else new_file)


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard file: rows, NER rows and arrival span."""
    return profile.shard_inventory(task_rows(spark, data_dir))


def source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """NER rows per non-null source collection, ranked."""
    return profile.source_distribution(ner_rows(spark, data_dir)).select("other", "rows", "rank")


def task_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per task name and source split, with share of the split."""
    return profile.task_distribution(task_rows(spark, data_dir))


def domain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """NER rows per domain label and percentage of all NER rows."""
    return profile.domain_distribution(ner_rows(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null share of each raw field per shard file."""
    return profile.field_completeness(task_rows(spark, data_dir), FIELDS, by=["shard_file"])


def markup_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NER outputs with brace markup per split and source."""
    ner = ner_rows(spark, data_dir).withColumn("split", records.split_name("source_split"))
    return profile.markup_conformance(ner, ["split", "other"]).select(
        "split", "other", "marked", "total", "percent"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, field presence, domain labels and markup, as a long table."""
    return profile.quality_report(ner_rows(spark, data_dir), records.split_name("source_split"))


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation quality by split, source and domain, with all subtotals."""
    return profile.quality_totals(ner_rows(spark, data_dir), records.split_name("source_split"))


def placeholder_share_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of instruction records per split and domain whose target is a placeholder."""
    return profile.placeholder_share(ner_rows(spark, data_dir), records.split_name("source_split"))


def domain_split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain labels of train versus validation NER rows."""
    return profile.domain_split_overlap(ner_rows(spark, data_dir))


# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their names; tests compare the jobs above with them.
TASK_DISTRIBUTION_SQL = """
SELECT source_split, task_name_in_eng, count(*)::BIGINT AS rows,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY source_split) AS share
FROM task_rows GROUP BY source_split, task_name_in_eng
"""

SOURCE_DISTRIBUTION_SQL = """
SELECT other, count(*)::BIGINT AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, other))::INTEGER AS rank
FROM task_rows
WHERE task_name_in_eng = 'named_entity_recognition' AND other IS NOT NULL
GROUP BY other
"""

FIELD_COMPLETENESS_SQL = """
WITH c AS (
  SELECT shard_file, count(*)::BIGINT AS total,
         count(task_name_in_eng)::BIGINT AS task_name_in_eng, count(other)::BIGINT AS other,
         count(instruction)::BIGINT AS instruction, count(input)::BIGINT AS input, count(output)::BIGINT AS output
  FROM task_rows GROUP BY shard_file)
SELECT shard_file, field, present, total, 100.0 * present / total AS percent
FROM c UNPIVOT (present FOR field IN (task_name_in_eng, other, instruction, input, output))
"""

MARKUP_CONFORMANCE_SQL = """
SELECT CASE source_split WHEN 'train' THEN 'train' WHEN 'valid' THEN 'validation' ELSE source_split END AS split,
       other,
       count(*) FILTER (WHERE coalesce(contains(output, '{{') AND contains(output, '}}'), false))::BIGINT AS marked,
       count(*)::BIGINT AS total,
       100.0 * count(*) FILTER (WHERE coalesce(contains(output, '{{') AND contains(output, '}}'), false))
             / count(*) AS percent
FROM task_rows WHERE task_name_in_eng = 'named_entity_recognition'
GROUP BY 1, 2
"""

MERGE_AUDIT_SQL = """
WITH f AS (SELECT shard_file AS new_file FROM task_rows GROUP BY shard_file ORDER BY min(arrived_at) DESC, shard_file DESC LIMIT 1)
SELECT count(*) FILTER (WHERE shard_file <> new_file AND task_name_in_eng = 'named_entity_recognition')::BIGINT
         AS existing_rows,
       count(*) FILTER (WHERE shard_file = new_file)::BIGINT AS shard_rows,
       count(*) FILTER (WHERE shard_file = new_file AND task_name_in_eng = 'named_entity_recognition')::BIGINT
         AS kept_rows,
       count(*) FILTER (WHERE task_name_in_eng = 'named_entity_recognition')::BIGINT AS merged_rows
FROM task_rows, f
"""

DOMAIN_DISTRIBUTION_SQL = """
WITH n AS (SELECT row_number() OVER () AS row_no, domain FROM task_rows
           WHERE task_name_in_eng = 'named_entity_recognition'),
l AS (SELECT DISTINCT row_no,
             unnest(CASE WHEN domain IS NULL OR len(domain) = 0 THEN [NULL::VARCHAR] ELSE domain END) AS domain
      FROM n)
SELECT domain, count(*)::BIGINT AS rows, 100.0 * count(*) / (SELECT count(*) FROM n) AS percent
FROM l GROUP BY domain
"""

_NER_WITH_SPLIT_SQL = """
SELECT row_number() OVER () AS row_no, source_split,
       CASE source_split WHEN 'train' THEN 'train' WHEN 'valid' THEN 'validation' ELSE source_split END AS split,
       instruction, input, output,
       CASE WHEN domain IS NULL OR len(domain) = 0 THEN [NULL::VARCHAR] ELSE domain END AS labels
FROM task_rows WHERE task_name_in_eng = 'named_entity_recognition'
"""

QUALITY_REPORT_SQL = f"""
WITH n AS ({_NER_WITH_SPLIT_SQL}),
t AS (SELECT split, count(*) AS total FROM n GROUP BY split),
items AS (
  SELECT split, 'rows' AS section, 'all' AS item, count(*) AS c FROM n GROUP BY split
  UNION ALL SELECT split, 'fields', 'instruction', count(instruction) FROM n GROUP BY split
  UNION ALL SELECT split, 'fields', 'input', count(input) FROM n GROUP BY split
  UNION ALL SELECT split, 'fields', 'output', count(output) FROM n GROUP BY split
  UNION ALL SELECT split, 'markup', 'braces',
                   count(*) FILTER (WHERE coalesce(contains(output, '{{{{') AND contains(output, '}}}}'), false))
            FROM n GROUP BY split
  UNION ALL SELECT split, 'domain', d, count(*)
            FROM (SELECT DISTINCT row_no, split, unnest(labels) AS d FROM n) GROUP BY split, d)
SELECT i.split, i.section, i.item, i.c::BIGINT AS "count", t.total::BIGINT AS total, 100.0 * i.c / t.total AS percent
FROM items i JOIN t ON i.split = t.split
"""

DOMAIN_SPLIT_OVERLAP_SQL = f"""
WITH n AS ({_NER_WITH_SPLIT_SQL}),
l AS (SELECT DISTINCT row_no, source_split, unnest(labels) AS domain FROM n),
s AS (SELECT count(*) FILTER (WHERE source_split = 'train') AS nt,
             count(*) FILTER (WHERE source_split = 'valid') AS nv FROM n)
SELECT domain,
       count(*) FILTER (WHERE source_split = 'train')::BIGINT AS train_rows,
       count(*) FILTER (WHERE source_split = 'valid')::BIGINT AS validation_rows,
       CASE WHEN max(s.nt) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE source_split = 'train')::DOUBLE / max(s.nt) END AS train_share,
       CASE WHEN max(s.nv) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE source_split = 'valid')::DOUBLE / max(s.nv) END AS validation_share
FROM l, s GROUP BY domain
"""

SOURCE_COUNTS_SQL = """
SELECT other, count(*)::BIGINT AS rows FROM task_rows
WHERE task_name_in_eng = 'named_entity_recognition' AND other IS NOT NULL GROUP BY other
"""
