"""Scans and sinks.

* ``read_table``: one named parquet table of a data folder.
* ``scan_shards``: parquet shard files with all their columns, schemas merged.
* ``scan_optional``: a corpus that may not exist yet reads as an empty table.
* ``write_corpus`` / ``write_splits`` / ``read_split``: parquet sinks, splits
  partitioned by name so a split read prunes the others.
* ``export_jsonl`` / ``export_csv``: inspection exports that keep nulls,
  line feeds, leading spaces and non-ASCII text intact on a read back.

Sinks never replace existing data: writing to a path that already exists is
an error, so a caller's folder is never emptied by mistake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_NULL = "\\N"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_shards(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All columns of the shard files at or below ``paths``; a column missing in one is null there."""
    return spark.read.option("mergeSchema", True).option("recursiveFileLookup", True).parquet(*paths)


def _is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err)


def scan_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The parquet table at ``path`` with all its columns, or an empty table of ``schema`` if absent."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def write_corpus(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_splits(df: DataFrame, path: str, split_col: str = "split") -> None:
    """One dataset, partitioned by split name."""
    df.write.mode("errorifexists").partitionBy(split_col).parquet(path)


def read_split(spark: SparkSession, path: str, name: str | bool, schema: StructType, split_col: str = "split") -> DataFrame:
    """One split of a dataset written by ``write_splits``; a missing dataset raises.

    A dataset without rows has no file that tells its columns, so ``schema`` does.
    """
    return spark.read.schema(schema).parquet(path).where(F.col(split_col) == name)


def export_jsonl(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 JSON lines, non-ASCII unescaped, null fields written as null.

    ``single_file`` is for small, already-limited samples only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """CSV with a header; multi-line text, edge spaces and null vs '' survive."""
    out = df.select(*columns) if columns else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "quoteAll"})
        .option("multiLine", True)
        .csv(path)
    )


def file_inventory(spark: SparkSession, paths: Sequence[str], task: str,
                   task_column: str = "task_name_in_eng") -> DataFrame:
    """Per parquet file below ``paths``: path, size in bytes, rows, task rows, any task rows.

    Files without rows are listed too; a file that lacks the task column has no task rows.
    """
    path = F.col("_metadata.file_path").alias("file_path")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(
        list(paths)).select(path, F.col("length").alias("file_size"))
    shards = scan_shards(spark, paths)
    is_task = (F.coalesce(F.col(task_column) == F.lit(task), F.lit(False))
               if task_column in shards.columns else F.lit(False))
    counts = shards.select(path, is_task.alias("_task")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_task").alias("task_rows"))
    return files.join(counts, "file_path", "left").fillna(0, ["rows", "task_rows"]).withColumn("has_task", F.col("task_rows") > 0)
