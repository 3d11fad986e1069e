"""Documents of flat token files, found by their separators.

The files hold token ids end to end, without an index; a separator id ends
each document. Files are read in blocks that are searched independently. A
document may cross blocks: a prefix scan over the blocks of a file, on one
short row for each, tells every block where its first document begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entiloom.llm.storage import stored

BLOCK_TOKENS = 1 << 21


def open_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri)))


def document_lengths(spark: SparkSession, folder: str, separator: int, token_type: str = "<u2",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``document`` (from 0), ``start``, ``n_tokens`` and ``ended`` of each document.

    ``start`` counts tokens from the start of the file and ``n_tokens`` leaves
    the separator out, so two separators in a row enclose a document without
    tokens. Tokens after a file's last separator are a document that hasn't
    ``ended``. An empty file has none; bytes short of a whole token are left out.
    """
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0")
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (path, block) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                system, name = open_path(path)
                with system.open_input_file(name) as f:
                    f.seek(block * block_tokens * width)
                    data = f.read(block_tokens * width)
                tokens = np.frombuffer(data, token_type, len(data) // width)
                ends = np.flatnonzero(tokens == separator) + block * block_tokens
                before = np.append(-1, ends[:-1])[: len(ends)]
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns, *[pa.array([v], pa.list_(pa.int64())) for v in (before, ends)]],
                                                 ["file", "block", "before", "ends"])

    found = stored(blocks.repartition("file", "block").mapInArrow(search, "file string, block long, before array<long>, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("end_before"))
    # Within a block, a document starts after the end before it; only the first start comes from the scan.
    ended = found.join(scan, ["file", "block"]).select(
        "file", "documents", "end_before", F.posexplode(F.arrays_zip("before", "ends")).alias("k", "at")).select(
        "file", (F.col("documents") + F.col("k")).alias("document"),
        (F.when(F.col("k") == 0, F.col("end_before")).otherwise(F.col("at.before")) + 1).alias("start"), F.col("at.ends").alias("end"))
    whole = found.groupBy("file").agg(F.sum(F.size("ends")).alias("document"), F.coalesce(
        F.max(F.array_max("ends")), F.lit(-1)).alias("last"))
    tails = whole.join(files, "file").where("last + 1 < tokens").select(
        "file", "document", (F.col("last") + 1).alias("start"), F.col("tokens").alias("end"))
    return ended.withColumn("ended", F.lit(True)).unionByName(tails.withColumn("ended", F.lit(False))).select(
        "file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended")
