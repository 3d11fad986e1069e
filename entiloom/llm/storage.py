"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entiloom.llm.bloom import with_possible
from entiloom.sources.workspace import fresh_folder

#: Tells rows apart that share an id or have none.
ROW = "_row"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    Later steps read the files instead of computing the rows again, also after
    an executor is lost.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_in_file() -> Column:
    """A number for each row of a table read from Parquet, the same in every scan.

    It is a hash of the row's file and place there, so nothing has to be written.
    """
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number that no two rows share.

    The rows are written with their numbers, which therefore stay the same
    however often and in whatever portions the rows are read.
    """
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``_row`` doesn't occur in ``dropped``, without that column.

    Texts are shuffled only for the few rows that a Bloom filter can't clear.
    """
    rows = stored(dropped.select(ROW), "dropped")
    flagged = with_possible(keyed, ROW, rows, "_possible")
    rest = flagged.where("_possible").join(rows, ROW, "left_anti")
    return flagged.where("NOT _possible").unionByName(rest).drop("_possible", ROW)
