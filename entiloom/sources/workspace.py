"""Output folders for jobs that write files.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a
local-mode session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only for local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="entiloom-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/entiloom-{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once into the checkpoint folder and return it.

    The rows are persisted while the reliable checkpoint is written, so the
    plan runs once instead of once for the count and again for the write;
    the persisted copy is released afterwards.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
