"""entiloom: Spark DataFrame jobs for instruction-tuned named-entity recognition data.

The package covers the data work around an entity-recognition chat model:
filtering multi-task instruction shards to the NER task, building
instruction records and chat texts, profiling data quality, parsing and
locating annotated entities, scoring model answers against gold
annotations, tokenising and packing training sequences, and summarising
trainer logs, in batch or as files arrive.

Every operator is a ``DataFrame -> DataFrame`` function; the named jobs in
:mod:`entiloom.plans` wire them to tables read from a data folder.
"""

__version__ = "0.1.0"
