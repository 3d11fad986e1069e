"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of the documents.
"""

from pyspark.sql import DataFrame, SparkSession

from entiloom.llm.mixing import take_copies
from entiloom.llm.near_duplicates import keep_one_of_each
from entiloom.llm.packing import pack_corpus
from entiloom.llm.quality import keep_good
from entiloom.llm.storage import stored
from entiloom.llm.toxicity import drop_toxic
from entiloom.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("source mix", take_copies),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
