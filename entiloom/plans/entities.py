"""Jobs over entity labels and gold mentions of the NER corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiloom.functions import markup
from entiloom.functions.text import has_markup
from entiloom.operators import annotation, backfill, entities, misspellings, sketches
from entiloom.plans.records import instruction_records, ner_rows
from entiloom.sources import tables
from entiloom.sources.workspace import cut_lineage, fresh_folder

KEYS = ["record_id", "shard_file"]


def entity_type_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loose type label of the formatted outputs, in order."""
    return entities.entity_type_mentions(instruction_records(spark, data_dir))


def top_entity_types(spark: SparkSession, data_dir: str, k: int = 20, first: int = 1000) -> DataFrame:
    """The ``k`` most frequent labels in the first ``first`` train records."""
    train = instruction_records(spark, data_dir).where(F.col("split") == "train")
    return entities.top_entity_types(train, k=k, first=first)


def entity_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label matches and records per split and type over all records."""
    return entities.type_totals(instruction_records(spark, data_dir))


def gold_mention_rows(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    ner = ner_rows(spark, data_dir)
    return ner.select(*KEYS, *extra, F.explode(markup.clean_mentions("output")).alias("m")).select(
        *KEYS, *extra, "m.pos", "m.type", "m.text"
    )


def gold_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean gold mention of each NER row."""
    return gold_mention_rows(spark, data_dir)


def entity_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-occurrence offsets of each gold mention in its own input."""
    located = entities.locate_entities(gold_mention_rows(spark, data_dir, ("input",)))
    return located.select(*KEYS, "pos", "type", "text", "start", "end", "rel_start")


def labelled_entity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each NER row's ordered ``type: text`` labels and colours."""
    types = tables.read_table(spark, data_dir, "entity_types")
    return entities.label_entities(ner_rows(spark, data_dir), types)


def untyped_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold mention types missing from the entity type table."""
    types = tables.read_table(spark, data_dir, "entity_types")
    return entities.untyped_mentions(gold_mention_rows(spark, data_dir), types)


def entity_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gold texts per type with mention and record counts."""
    return entities.entity_vocabulary(gold_mention_rows(spark, data_dir))


def misspelt_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare entity names with the frequent name that they may misspell."""
    return misspellings.misspelt(cut_lineage(entity_vocabulary(spark, data_dir).drop("records")))


def usual_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text`` and ``type`` of every annotated entity; of several types the most frequent, then the smallest."""
    return cut_lineage(entity_vocabulary(spark, data_dir).groupBy("text").agg(
        F.min_by("type", F.struct(-F.col("mentions"), "type")).alias("type")))


def annotation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft markup for NER rows without any, from the entities annotated in other rows.

    A text annotated with several types takes the most frequent one.
    """
    unmarked = ner_rows(spark, data_dir).where(F.col("input").isNotNull() & ~has_markup("output"))
    return backfill.draft_markup(unmarked.select(*KEYS, "input").dropDuplicates(KEYS), usual_types(spark, data_dir))


def annotation_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where annotated records contradict the rest of the corpus."""
    return annotation.contradictions(ner_rows(spark, data_dir), usual_types(spark, data_dir))


def sequence_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annotated records with a label for each character; those that can't be labelled are saved apart."""
    labels = annotation.sequence_labels(ner_rows(spark, data_dir)).withColumn("labelled", F.col("tags").isNotNull())
    path = out_dir or fresh_folder(spark, "sequence-labels")
    tables.write_splits(labels, path, "labelled")
    return tables.read_split(spark, path, True, labels.schema, "labelled").drop("labelled")


def gold_markup_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """NER rows whose gold markup does not parse into clean mentions."""
    return entities.markup_errors(ner_rows(spark, data_dir))


def approx_entity_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and estimated distinct texts per gold type."""
    return sketches.approx_distinct_per_group(gold_mention_rows(spark, data_dir), "type", "text")


def approx_frequent_entities(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Gold texts above a ``phi`` share of their type's mentions."""
    return sketches.frequent_items(gold_mention_rows(spark, data_dir), "type", "text", phi)


# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their names; tests compare the jobs above with them.
_RECORDS_SQL = """
SELECT CASE source_split WHEN 'train' THEN 'train' WHEN 'valid' THEN 'validation' ELSE source_split END AS split,
       record_id, shard_file, row_number() OVER () AS row_no,
       CASE WHEN coalesce(contains(output, '{{') AND contains(output, '}}'), false) THEN output
            ELSE '未找到实体标注。原始文本：' || substring(input, 1, 100) || '...' END AS output
FROM task_rows
WHERE task_name_in_eng = 'named_entity_recognition'
  AND (input IS NOT NULL OR coalesce(contains(output, '{{') AND contains(output, '}}'), false))
"""

_LABELS_SQL = f"""
WITH r AS (SELECT split, record_id, shard_file, row_no,
                  regexp_extract_all(output, '\\{{\\{{([^:]+):', 1) AS labels FROM ({_RECORDS_SQL}))
SELECT split, record_id, shard_file, row_no, unnest(range(len(labels)))::INTEGER AS pos, unnest(labels) AS type
FROM r
"""

ENTITY_TYPE_MENTIONS_SQL = f"SELECT split, record_id, shard_file, pos, type FROM ({_LABELS_SQL})"

# Repeated identical rows count as separate records, hence the row number.
ENTITY_TYPE_TOTALS_SQL = f"""
WITH per_row AS (SELECT split, type, count(*) AS n FROM ({_LABELS_SQL}) GROUP BY split, row_no, type)
SELECT split, type, sum(n)::BIGINT AS mentions, count(*)::BIGINT AS records FROM per_row GROUP BY split, type
"""

# White space stripped from mention parts (the str.strip() set), as an RE2 class.
_WS = r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

GOLD_MENTIONS_SQL = rf"""
WITH r AS (
  SELECT record_id, shard_file, row_number() OVER () AS row_no,
         regexp_extract_all(output, '\{{\{{([^:{{}}]+):([^{{}}]*)\}}\}}', 1) AS types,
         regexp_extract_all(output, '\{{\{{([^:{{}}]+):([^{{}}]*)\}}\}}', 2) AS texts
  FROM task_rows WHERE task_name_in_eng = 'named_entity_recognition'),
m AS (SELECT record_id, shard_file, row_no, unnest(range(len(types))) AS i, unnest(types) AS t, unnest(texts) AS x
      FROM r),
s AS (SELECT record_id, shard_file, row_no, i,
             regexp_replace(t, '^{_WS}+|{_WS}+$', '', 'g') AS type,
             regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g') AS text
      FROM m)
SELECT record_id, shard_file, (row_number() OVER (PARTITION BY row_no ORDER BY i) - 1)::INTEGER AS pos, type, text
FROM s WHERE type <> '' AND text <> ''
"""

ENTITY_VOCABULARY_SQL = f"""
SELECT type, text, count(*)::BIGINT AS mentions, count(DISTINCT record_id)::BIGINT AS records
FROM ({GOLD_MENTIONS_SQL}) GROUP BY type, text
"""

UNTYPED_MENTIONS_SQL = f"""
SELECT type, count(*)::BIGINT AS mentions, count(DISTINCT record_id)::BIGINT AS records
FROM ({GOLD_MENTIONS_SQL}) g
WHERE NOT EXISTS (SELECT 1 FROM entity_types e WHERE e.type = g.type)
GROUP BY type
"""

GOLD_MARKUP_ERRORS_SQL = rf"""
WITH r AS (
  SELECT record_id, shard_file,
         ((length(output) - length(replace(output, '{{{{', ''))) // 2)::INTEGER AS loose,
         list_zip(regexp_extract_all(output, '\{{\{{([^:{{}}]+):([^{{}}]*)\}}\}}', 1),
                  regexp_extract_all(output, '\{{\{{([^:{{}}]+):([^{{}}]*)\}}\}}', 2)) AS raw
  FROM task_rows
  WHERE task_name_in_eng = 'named_entity_recognition' AND output IS NOT NULL),
c AS (SELECT record_id, shard_file, loose, len(raw)::INTEGER AS parsed,
             len(list_filter(raw, lambda m: regexp_replace(m[1], '^{_WS}+|{_WS}+$', '', 'g') = ''
                                     OR regexp_replace(m[2], '^{_WS}+|{_WS}+$', '', 'g') = ''))::INTEGER AS dropped
      FROM r)
SELECT record_id, shard_file, loose, parsed, dropped FROM c WHERE loose <> parsed OR dropped > 0
"""

ENTITY_OFFSETS_SQL = f"""
WITH t AS (SELECT DISTINCT record_id, shard_file, input FROM task_rows
           WHERE task_name_in_eng = 'named_entity_recognition')
SELECT m.record_id, m.shard_file, m.pos, m.type, m.text,
       (instr(t.input, m.text) - 1)::INTEGER AS start,
       (instr(t.input, m.text) - 1 + length(m.text))::INTEGER AS "end",
       (instr(t.input, m.text) - 1) / length(t.input) AS rel_start
FROM ({GOLD_MENTIONS_SQL}) m JOIN t ON m.record_id = t.record_id AND m.shard_file = t.shard_file
WHERE instr(t.input, m.text) > 0
"""

TOP_ENTITY_TYPES_SQL = rf"""
WITH r AS (SELECT record_id, shard_file, output FROM ({_RECORDS_SQL}) WHERE split = 'train'
           ORDER BY record_id, shard_file LIMIT 1000),
rr AS (SELECT row_number() OVER (ORDER BY record_id, shard_file) AS rk,
              regexp_extract_all(output, '\{{\{{([^:]+):', 1) AS labels FROM r),
l AS (SELECT rk, unnest(range(len(labels))) AS pos, unnest(labels) AS type FROM rr),
c AS (SELECT type, count(*) AS n, min(rk * 100000000 + pos) AS first_seen FROM l GROUP BY type),
ranked AS (SELECT type, n, row_number() OVER (ORDER BY n DESC, first_seen) AS rank FROM c)
SELECT type, n::BIGINT AS "count", rank::INTEGER AS rank FROM ranked WHERE rank <= 20
"""
